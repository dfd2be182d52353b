"""Check physical plans for scalability regressions in shuffles, joins and pushdown."""

import subprocess
import sys

import pytest
from pyspark.sql.functions import col, lit

from loadlens.operators import cleaning, forecast, growth, quality, rollups, runs
from loadlens.plans import layers
from tests.rows import raw_row, make_raw_table

PER_REGION_STEPS = [
    rollups.daily_rollup,
    rollups.monthly_rollup,
    quality.coverage,
    quality.flag_counts,
    quality.threshold_sweep,
    runs.stuck_value_runs,
    runs.fill_short_gaps,
    growth.with_year_earlier,
    lambda hourly_df: forecast.add_baseline_forecasts(rollups.daily_rollup(hourly_df)),
]


@pytest.fixture
def hourly(spark, sample_dir):
    return layers.build_hourly(spark, sample_dir, layers.DEFAULT_SETTINGS)


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("step", PER_REGION_STEPS)
def test_per_region_steps_add_no_shuffles_joins_python_udfs_or_jobs(
    spark, hourly, explain, step
):
    job_ids_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    plan = explain(step(hourly))
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 1
    assert not any(operator in plan for operator in ("Join", "Python", "Pandas"))
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= job_ids_before


def test_scan_uses_predicate_pushdown_and_column_pruning(hourly, explain):
    plan = explain(
        rollups.daily_rollup(hourly).where("region_code = 'TOTAL'"), "formatted"
    )
    assert "EqualTo(type,D)" in plan and "EqualTo(respondent,TOTAL)" in plan
    assert "rescued_data" not in plan


def test_global_bounds_require_no_join(hourly, explain):
    assert "Join" not in explain(
        growth.with_month_bounds(rollups.monthly_rollup(hourly))
    )
    assert "Join" not in explain(forecast.backtest(rollups.daily_rollup(hourly)))


def test_duplicates_are_partially_aggregated_before_shuffle(spark, explain):
    base_row = make_raw_table(spark, [raw_row("A", 0, 100)]).first()
    duplicates_df = spark.range(400_000, numPartitions=4).withColumns(
        {k: lit(v) for k, v in base_row.asDict().items()}
    )
    latest_df = cleaning.get_latest_readings(
        duplicates_df.withColumn("value", col("id").cast("string"))
    )
    assert [(row.demand_raw, row.deliveries) for row in latest_df.collect()] == [
        ("99999", 400_000)
    ]
    assert "rowCount=4)" in explain(latest_df, "formatted")
