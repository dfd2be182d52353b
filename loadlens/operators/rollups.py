"""Daily and monthly load aggregates over usable hours, using UTC day boundaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    lit,
    trunc,
    try_divide,
    when,
)

from loadlens.functions.clock import HOURS_PER_DAY, utc_day, utc_month
from loadlens.functions.expressions import join_null_safe
from loadlens.operators.cleaning import is_usable, usable_readings

# Grouping keys: BY_NAME reports a renamed region once under each name, while BY_REGION merges them.
BY_NAME = ("region_code", "region_name")
BY_REGION = ("region_code",)
# Smaller differences in monthly energy are floating-point error from summation order, not data changes.
ENERGY_TOLERANCE_MWH = 0.005


def build_daily_summary(hourly: DataFrame, by: Sequence[str] = BY_NAME) -> DataFrame:
    """Aggregate load and data quality metrics for each day with cleaned rows, regardless of quality flag.

    Reports that need both read this table instead of the hourly table, which is 24 times larger.
    """
    usable_demand = when(is_usable(), col("demand_mwh"))
    return hourly.groupBy(*by, utc_day("hour_utc").alias("day_utc")).agg(
        F.min("hour_utc").alias("first_hour_utc"),
        F.max("hour_utc").alias("last_hour_utc"),
        count("*").alias("hours_present"),
        count(usable_demand).alias("hours_ok"),
        F.sum(usable_demand).alias("energy_mwh"),
        try_divide(F.sum(usable_demand), count(usable_demand)).alias("avg_load_mw"),
        F.min(usable_demand).alias("base_load_mw"),
        F.max(usable_demand).alias("peak_load_mw"),
    )


def daily_rollup(hourly: DataFrame, by: Sequence[str] = BY_NAME) -> DataFrame:
    """Compute average load, peak load and usable hour count for each day with at least one usable hour."""
    return daily_rollup_from_summary(build_daily_summary(hourly, by), by)


def daily_rollup_from_summary(
    daily_summary: DataFrame, by: Sequence[str] = BY_NAME
) -> DataFrame:
    """Derive :func:`daily_rollup` from the output of :func:`build_daily_summary`."""
    return daily_summary.filter(col("hours_ok") > 0).select(
        *by, "day_utc", "avg_load_mw", "peak_load_mw", "hours_ok"
    )


def _aggregate_by_month(df: DataFrame, by: Sequence[str]) -> DataFrame:
    energy = F.sum("energy_mwh")
    hours = F.sum("hours_ok")
    hours_in_month = datediff(add_months("month_utc", 1), "month_utc") * HOURS_PER_DAY
    return df.groupBy(*by, "month_utc").agg(
        energy.alias("energy_mwh"),
        (energy / hours).alias("avg_load_mw"),
        F.max("peak_load_mw").alias("peak_load_mw"),
        hours.alias("hours_ok"),
        F.round(hours / hours_in_month, 4).alias("completeness"),
    )


def monthly_rollup(hourly: DataFrame, by: Sequence[str] = BY_NAME) -> DataFrame:
    """Compute energy, average load, peak load and completeness for each month with at least one usable hour."""
    usable_hours = usable_readings(hourly).withColumns(
        {
            "month_utc": utc_month("hour_utc"),
            "energy_mwh": col("demand_mwh"),
            "peak_load_mw": col("demand_mwh"),
            "hours_ok": lit(1),
        }
    )
    return _aggregate_by_month(usable_hours, by)


def monthly_rollup_from_summary(
    daily_summary: DataFrame, by: Sequence[str] = BY_NAME
) -> DataFrame:
    """Derive :func:`monthly_rollup` from the output of :func:`build_daily_summary`."""
    usable_days = daily_summary.filter(col("hours_ok") > 0)
    return _aggregate_by_month(
        usable_days.withColumn("month_utc", trunc("day_utc", "month")), by
    )


def find_restated_months(old: DataFrame, new: DataFrame, run_date: date) -> DataFrame:
    """Return the months that were added, removed or restated between two versions of the monthly table."""
    join_keys = (*BY_NAME, "month_utc")

    def prefix_metrics(monthly: DataFrame, prefix: str) -> DataFrame:
        return monthly.select(
            *join_keys,
            *[col(c).alias(f"{prefix}_{c}") for c in ("hours_ok", "energy_mwh")],
        )

    metric_columns = [
        "old_hours_ok",
        "new_hours_ok",
        "old_energy_mwh",
        "new_energy_mwh",
    ]
    old_hours, new_hours, old_energy, new_energy = map(col, metric_columns)
    change_type = (
        when(old_hours == 0, "added")
        .when(new_hours == 0, "removed")
        .otherwise("restated")
    )
    return (
        join_null_safe(
            prefix_metrics(old, "old"), prefix_metrics(new, "new"), join_keys, "full"
        )
        .fillna(0, metric_columns)
        .filter(
            (old_hours != new_hours)
            | (F.abs(old_energy - new_energy) > ENERGY_TOLERANCE_MWH)
        )
        .select(
            *join_keys,
            change_type.alias("change_type"),
            (col("month_utc") < run_date.replace(day=1)).alias("closed_month"),
            *metric_columns,
        )
    )
