"""Test baseline forecasts and their error metrics against hand-calculated results."""

import pytest

from loadlens.operators import forecast, reports
from tests.rows import make_daily_table, day, values


@pytest.fixture(scope="module")
def daily(spark):
    rising_loads = {n: 100 + 10 * n for n in range(10)}
    return make_daily_table(
        spark,
        {
            "AAA": rising_loads,
            "BBB": dict.fromkeys(rising_loads, 50),
            "CCC": rising_loads,
        },
        {("CCC", 7): 19},
    )


@pytest.fixture(scope="module")
def scores(daily):
    return forecast.backtest(daily, window_days=3)


def test_lags_count_qualified_days_not_calendar_days(scores):
    assert values(scores.drop("region_name")) == [
        ("AAA", "last_week", 38.97, 70.0, 3),
        ("AAA", "ma7", 22.27, 40.0, 3),
        ("AAA", "yesterday", 5.57, 10.0, 3),
        ("BBB", "last_week", 0.0, 0.0, 3),
        ("BBB", "ma7", 0.0, 0.0, 3),
        ("BBB", "yesterday", 0.0, 0.0, 3),
        ("CCC", "last_week", 43.27, 80.0, 2),
        ("CCC", "ma7", 26.67, 49.3, 2),
        ("CCC", "yesterday", 8.19, 15.0, 2),
    ]


def test_min_hours_is_configurable(daily):
    assert set(
        values(forecast.backtest(daily, window_days=3, min_hours=19), "days_scored")
    ) == {3}


def test_best_method_reports_include_ties(scores):
    assert reports.best_methods(scores).count() == 5
    assert reports.count_method_wins(scores).collect() == [
        ("yesterday", 3),
        ("last_week", 1),
        ("ma7", 1),
    ]
    assert values(
        forecast.select_best_method(scores).filter("region_code = 'BBB'"), "method"
    ) == ["last_week"]


def test_error_summary_uses_unweighted_mean(scores):
    summary_df = reports.summarize_method_errors(scores).select(
        "method", "avg_mape_pct"
    )
    assert summary_df.collect() == [
        ("yesterday", 4.59),
        ("ma7", 16.31),
        ("last_week", 27.41),
    ]


def test_calendar_backtest_skips_day_after_gap(daily):
    scores_df = forecast.run_calendar_backtest(
        forecast.filter_qualified_days(daily), window_days=3
    )
    assert values(
        scores_df.filter("region_code = 'CCC'"), "method", "mae_mw", "days_scored"
    ) == [
        ("last_week", 70.0, 1),
        ("ma7", pytest.approx(190 - 880 / 6), 1),
        ("yesterday", 10.0, 1),
    ]


def test_next_day_forecast_uses_best_method_and_its_backtest_errors(daily):
    assert values(
        forecast.forecast_next_day(forecast.filter_qualified_days(daily), window_days=3)
    ) == [
        ("AAA", day(10), "yesterday", 190.0, 10.0, 3),
        ("BBB", day(10), "last_week", 50.0, 0.0, 3),
        ("CCC", day(10), "yesterday", 190.0, 20.0, 2),
    ]
