"""Test type casting, deduplication, quality flags, coverage and rollups against hand-calculated results."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from loadlens.operators import cleaning, quality, rollups, runs
from loadlens.settings import Settings
from tests.rows import hour, raw_row, make_raw_table_from_series, make_raw_table, values


@pytest.fixture(scope="module")
def raw(spark):
    edge_case_readings = {3: 300, 4: 301, 5: 20, 6: 19, 7: 0, 8: -5, 9: None, 12: "n/a"}
    rows = [
        raw_row("AAA", 0, 100),
        raw_row("AAA", 1, 90, file="b"),
        raw_row("AAA", 1, 100, load=2),
        raw_row("AAA", 2, 95),
        raw_row("AAA", 2, 100, file="b"),
        *[raw_row("AAA", *reading) for reading in edge_case_readings.items()],
        raw_row("AAA", 13, 100, kind="DF"),
        raw_row("BBB", 0, 0),
    ]
    return make_raw_table(spark, rows)


def test_deduplicates_by_load_time_then_file_and_thresholds_are_inclusive(raw):
    cleaned_df = cleaning.clean_hourly(raw).filter("region_code = 'AAA'")
    assert values(cleaned_df, "hour_utc", "demand_raw", "quality_flag") == [
        (hour(0), "100", "ok"),
        (hour(1), "100", "ok"),
        (hour(2), "100", "ok"),
        (hour(3), "300", "ok"),
        (hour(4), "301", "spike"),
        (hour(5), "20", "ok"),
        (hour(6), "19", "drop"),
        (hour(7), "0", "non_positive"),
        (hour(8), "-5", "non_positive"),
        (hour(9), None, "missing"),
        (hour(12), "n/a", "missing"),
    ]


def test_thresholds_are_configurable(raw):
    flags = values(
        cleaning.clean_hourly(raw, spike_factor=2, drop_factor=0.1), "quality_flag"
    )
    assert (flags.count("spike"), flags.count("drop")) == (2, 0)


def test_region_without_positive_value_has_no_median_but_keeps_its_rows(raw):
    readings_df = cleaning.get_latest_readings(raw)
    medians_df = cleaning.compute_positive_medians(readings_df)
    assert values(medians_df) == [("AAA", 7, 100.0)]
    assert values(
        cleaning.attach_median(readings_df, medians_df).filter("region_code = 'BBB'"),
        "median_mwh",
    ) == [None]


def test_audit_coverage_and_rollups(raw):
    hourly_df = cleaning.clean_hourly(raw)
    assert values(quality.audit_cleaning(raw, hourly_df)) == [(14, 0, 12, 2, 1)]
    assert values(quality.coverage_report(quality.coverage(hourly_df))) == [
        ("AAA", hour(0), hour(12), 13, 11, 5, 2, 38.46),
        ("BBB", hour(0), hour(0), 1, 1, 0, 0, 0.0),
    ]
    first_day = date(2024, 1, 1)
    assert values(rollups.daily_rollup(hourly_df)) == [
        ("AAA", "Alpha", first_day, 124.0, 300.0, 5)
    ]
    expected_monthly = [("AAA", "Alpha", first_day, 620.0, 124.0, 300.0, 5, 0.0067)]
    assert values(rollups.monthly_rollup(hourly_df)) == expected_monthly
    assert (
        values(
            rollups.monthly_rollup_from_summary(rollups.build_daily_summary(hourly_df))
        )
        == expected_monthly
    )


def test_leap_february_is_complete_at_696_hours(spark):
    february_readings = {hour(n, datetime(2024, 2, 1)): 10 for n in range(696)}
    monthly_df = rollups.monthly_rollup(
        cleaning.clean_hourly(
            make_raw_table_from_series(spark, {"A": february_readings})
        )
    )
    assert values(monthly_df, "hours_ok", "completeness") == [(696, 1.0)]


def test_deduplication_breaks_ties_lexicographically_with_nulls_last(spark):
    rows = [
        raw_row("A", 0, value, name=name)
        for value in (None, "100", "99")
        for name in (None, "X", "a")
    ]
    latest_df = cleaning.get_latest_readings(make_raw_table(spark, rows))
    assert values(latest_df, "demand_raw", "region_name", "deliveries") == [
        ("99", "a", 9)
    ]


def test_uses_lower_median_with_nan_sorted_last(spark):
    series = {
        "EVEN": [1, 2, 3, 4],
        "NAN": [1, 2, "NaN", "NaN", "Infinity", 3],
        "MOSTLY": [1, "NaN", "NaN"],
    }
    readings_df = cleaning.get_latest_readings(
        make_raw_table_from_series(
            spark, {k: dict(enumerate(v)) for k, v in series.items()}
        )
    )
    for exact in (True, False):
        medians = dict(
            values(
                cleaning.compute_positive_medians(readings_df, exact),
                "region_code",
                "median_mwh",
            )
        )
        assert (medians["EVEN"], medians["NAN"]) == (2, 3)
        assert math.isnan(medians["MOSTLY"])


def test_parses_only_standard_numeric_formats(spark):
    expected = {" 12 ": 12, "+1.5e2": 150, ".5": 0.5, "7.": 7, "-Infinity": -math.inf}
    expected |= dict.fromkeys(
        ["", "12d", "0x1p3", "1_000", "1,234", "inf", "12 MWh", "12\n", "1e"]
    )
    parsed_df = cleaning.parse_readings(
        make_raw_table_from_series(spark, {"A": dict(enumerate(expected))})
    )
    assert dict(values(parsed_df, "demand_raw", "demand_mwh")) == expected


def test_rejected_rows_include_reason(spark):
    malformed_periods = [
        "",
        "2023-02-29T05",
        "2024-01-01 05",
        "2024-01-01T05\n",
        "2024-01-01T05:00",
        "2024-01-01T24",
    ]
    rows = [
        raw_row("A", text, 1) for text in [None, *malformed_periods, "2024-02-29T23"]
    ] + [raw_row(None, 0, 1)]
    raw_df = make_raw_table(spark, rows)
    assert values(cleaning.get_rejected_rows(raw_df), "reason", "period") == [
        *[("malformed_period", text) for text in malformed_periods],
        ("missing_period", None),
        ("missing_region", "2024-01-01T00"),
    ]
    assert values(cleaning.parse_readings(raw_df), "hour_utc") == [
        datetime(2024, 2, 29, 23)
    ]


def test_strict_cleaning_fails_only_on_malformed_period(spark):
    tolerated_rows = [
        raw_row("A", 0, 1),
        raw_row("A", None, 1),
        raw_row("A", "bad", 1, kind="DF"),
    ]
    assert (
        cleaning.clean_hourly(
            make_raw_table(spark, tolerated_rows), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="malformed period '2024-01-01T24' in a"):
        cleaning.clean_hourly(
            make_raw_table(spark, [raw_row("A", "2024-01-01T24", 1)]), strict=True
        ).collect()


def test_select_series_by_type_region_and_lookback(spark):
    rows = [
        raw_row(code, text, 1, kind=kind)
        for code in ("A", "B")
        for kind in ("D", "DF")
        for text in ("2022-01-31T23", "2022-02-01T00", None)
    ]
    selected_df = cleaning.select_series(
        make_raw_table(spark, rows), "DF", ["B"], date(2024, 2, 29), years=2
    )
    assert values(selected_df, "respondent", "type", "period") == [
        ("B", "DF", "2022-02-01T00")
    ]


def test_gaps_of_up_to_six_hours_are_interpolated(spark):
    readings = {-1: 0, 0: 100, 2: "n/a", 7: 170, 15: 100, 16: 0}
    filled_df = runs.fill_short_gaps(
        cleaning.clean_hourly(make_raw_table_from_series(spark, {"A": readings}))
    )
    expected_origins = [
        "observed",
        "filled",
        "replaced",
        "filled",
        "filled",
        "filled",
        "filled",
        "observed",
    ]
    assert values(filled_df, "hour_utc", "demand_mwh", "origin") == [
        *[
            (hour(n), 100.0 + 10 * n, origin)
            for n, origin in enumerate(expected_origins)
        ],
        (hour(15), 100.0, "observed"),
    ]


def test_missing_or_flagged_hour_ends_stuck_value_run(spark):
    readings = {n: "1e2" if n % 2 else "100" for n in range(19) if n != 6} | {12: 0}
    stuck_runs_df = runs.stuck_value_runs(
        cleaning.clean_hourly(make_raw_table_from_series(spark, {"A": readings}))
    )
    assert values(stuck_runs_df) == [
        ("A", hour(0), hour(5), 6, 100.0),
        ("A", hour(13), hour(18), 6, 100.0),
    ]


@pytest.mark.parametrize(
    "wrong", [{"spike_factor": 0.5}, {"min_hours": 25}, {"window_days": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
