"""Test growth rates and ranks against hand-calculated results."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from loadlens.operators import growth, reports
from loadlens.operators.ranking import rank_descending
from loadlens.settings import Settings
from tests.rows import raw_row, make_raw_table, values

RUN_DATE = date(2025, 1, 15)
YEARLY_LOADS = {
    "TOT": {2020: 1000, 2021: 1000, 2022: 1000, 2023: 1000, 2024: 1020},
    "AAA": {2020: 100, 2021: 110, 2022: 121, 2023: 133.1, 2024: 146.41},
    "BBB": {2020: 200, 2021: 200, 2022: 200, 2023: 200, 2024: 190},
    "CCC": {2020: 400, 2021: 400, 2022: 400, 2023: 400, 2024: 380},
    "DDD": {2024: 50},
}


def make_monthly_table(spark, monthly_loads):
    rows = [
        (code, None, month, float(load * hours), hours, 1.0)
        for code, month, load, hours in monthly_loads
    ]
    columns_ddl = (
        "month_utc date, energy_mwh double, hours_ok long, completeness double"
    )
    return spark.createDataFrame(
        rows, f"region_code string, region_name string, {columns_ddl}"
    )


@pytest.fixture(scope="module")
def report(spark):
    complete_months = [
        (code, date(year, month, 1), load, 720)
        for code, loads_by_year in YEARLY_LOADS.items()
        for year, load in loads_by_year.items()
        for month in range(1, 13)
    ]
    partial_months = [(code, date(2025, 1, 1), 9999, 300) for code in YEARLY_LOADS]
    return growth.growth_report(
        make_monthly_table(spark, complete_months + partial_months),
        RUN_DATE,
        total_code="TOT",
    )


def test_leaderboard_lists_total_first_and_skips_ranks_after_ties(report):
    leaderboard_df = reports.build_growth_leaderboard(report).drop(
        "region_name", "worst_month_completeness_last_12"
    )
    assert leaderboard_df.collect() == [
        ("TOT", 1, 2.0, 0.5, 1020.0),
        ("AAA", 1, 10.0, 10.0, 146.0),
        ("BBB", 2, -5.0, -1.27, 190.0),
        ("CCC", 2, -5.0, -1.27, 380.0),
        ("DDD", 4, None, None, 50.0),
    ]


def test_reports_derived_from_growth_table(report):
    assert values(reports.get_fastest_growing_regions(report), "region_code") == ["AAA"]
    assert values(
        reports.get_growth_extremes(report, n=2), "side", "place", "region_code"
    ) == [
        ("fastest", 1, "AAA"),
        ("fastest", 2, "BBB"),
        ("slowest", 1, "BBB"),
        ("slowest", 2, "CCC"),
    ]
    comparison_df = reports.compare_growth_to_total(report, regions=["AAA", "DDD"])
    assert values(comparison_df, "total_yoy_growth_pct", "gap_points") == [
        (2.0, None),
        (2.0, 8.0),
    ]


def test_average_load_is_weighted_by_hours(spark):
    monthly_df = make_monthly_table(
        spark, [("A", date(2024, 1, 1), 10, 100), ("A", date(2024, 2, 1), 20, 300)]
    )
    assert values(
        growth.growth_report(monthly_df, RUN_DATE), "avg_load_last_12_mw"
    ) == [17.5]


def test_floating_point_error_does_not_break_rank_ties(spark):
    loads = {"A": (0.1, 0.3), "B": (1, 3)}
    monthly_loads = [
        (code, date(2023 + i, 1, 1), pair[i], 1)
        for code, pair in loads.items()
        for i in (0, 1)
    ]
    assert values(
        growth.growth_report(make_monthly_table(spark, monthly_loads), RUN_DATE),
        "yoy_rank",
    ) == [1, 1]


def test_point_in_time_growth_ignores_later_revisions(spark):
    rows = [
        raw_row("A", datetime(2023, 1, 5), 100, load=datetime(2023, 1, 6)),
        raw_row(
            "A",
            datetime(2024, 1, 5),
            110,
            load=datetime(2024, 1, 31, 23, 59, 59, 999999),
        ),
        raw_row("A", datetime(2024, 1, 5), 150, load=datetime(2024, 3, 1)),
    ]
    as_of_dates = [
        date(2022, 1, 1),
        date(2024, 2, 1),
        date(2024, 3, 1),
        date(2024, 4, 1),
    ]
    growth_df = growth.compute_growth_as_of(
        make_raw_table(spark, rows), as_of_dates, Settings()
    )
    assert values(growth_df, "as_of", "yoy_growth_pct") == [
        (as_of_dates[1], 10.0),
        (as_of_dates[2], 10.0),
        (as_of_dates[3], 50.0),
    ]


@pytest.mark.parametrize("bands", [1, 10])
@pytest.mark.parametrize("by", [["group"], []])
def test_bucketed_rank_matches_brute_force_rank(spark, bands, by):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", bands)
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["x", None]),
            rng.choice([None, 1.0, round(rng.gauss(1, 0.5), 2)]),
        )
        for n in range(400)
    ]

    def compute_expected_rank(group, value):
        partition_values = [
            other
            for _, g, other in rows
            if (g == group or not by) and other is not None
        ]
        return 1 + sum(value is None or other > value for other in partition_values)

    df = spark.createDataFrame(rows, "id int, group string, value double")
    ranked_df = rank_descending(df, col("value"), "place", by)
    assert values(ranked_df) == [
        (*row, compute_expected_rank(*row[1:])) for row in rows
    ]


def test_bucketed_rank_handles_all_null_values(spark):
    ranked_df = rank_descending(spark.range(9), lit(None), "place")
    assert values(ranked_df, "place") == [1] * 9
