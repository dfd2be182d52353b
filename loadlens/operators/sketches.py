"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lpad,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
    year,
)

from loadlens.functions.clock import utc_day, utc_month
from loadlens.operators.cleaning import HOUR_KEY, usable_readings

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**14 values; beyond that the standard error is 0.8 percent.
DISTINCT_SKETCH_BITS = 14


def estimate_load_quantiles(
    hourly: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each region's usable load per UTC year and overall (span ``all``)."""
    spans = array(year(utc_day("hour_utc")), lit(None))
    quantiles = percentile_approx(
        "demand_mwh", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        usable_readings(hourly)
        .select("region_code", "demand_mwh", explode(spans).alias("year"))
        .groupBy("region_code", "year")
        .agg(count("*").alias("hours_ok"), quantiles.alias("loads"))
        .select("*", posexplode("loads").alias("position", "load_mw"))
        .select(
            "region_code",
            coalesce(lpad(col("year").cast("string"), 4, "0"), lit("all")).alias(
                "span"
            ),
            get(lit(list(percentiles)), "position").alias("percentile"),
            "hours_ok",
            "load_mw",
        )
    )


def _approx_distinct_count(*columns: str) -> Column:
    # A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    return theta_sketch_estimate(
        theta_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
    )


def estimate_distinct_hours(readings: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of region-hours and regions per month.

    Shows how many duplicates to expect during cleaning, without shuffling individual readings.
    """
    return readings.groupBy(utc_month("hour_utc").alias("month_utc")).agg(
        count("*").alias("raw_rows"),
        _approx_distinct_count(*HOUR_KEY).alias("region_hours"),
        _approx_distinct_count("region_code").alias("regions"),
    )
