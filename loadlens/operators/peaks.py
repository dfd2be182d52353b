"""Daily peak load in local time, and regional load coincident with the grid peak."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    from_utc_timestamp,
    lit,
    struct,
    try_reflect,
    when,
)

from loadlens.functions.clock import utc_hour_of_day, to_epoch_hour, utc_day, utc_month
from loadlens.functions.parsing import extract_area
from loadlens.operators.cleaning import usable_readings
from loadlens.settings import TOTAL_CODE


def with_local_time(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``time_zone``, ``day_local`` and ``hour_local`` using the time zone of each region's area.

    Falls back to UTC if the area is not listed, or its time zone is null or not recognized by the JVM.
    """
    validated_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), "time_zone")
    zones = areas.select("area_code", validated_zone.alias("time_zone"))
    return (
        hourly.withColumn("area_code", extract_area("region_code"))
        .join(zones, "area_code", "left")
        .fillna({"time_zone": "UTC"})
        .withColumn("_wall_clock", from_utc_timestamp("hour_utc", col("time_zone")))
        .withColumns(
            {
                "day_local": utc_day("_wall_clock"),
                "hour_local": utc_hour_of_day("_wall_clock"),
            }
        )
        .drop("_wall_clock")
    )


def _at_peak(*columns: str) -> Column:
    """Return a struct of the group's peak demand and ``columns`` at that hour, breaking ties by earliest hour."""
    return F.max(struct("demand_mwh", -to_epoch_hour("hour_utc"), *columns))


def compute_local_daily_peaks(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute average load, peak load and peak hour per local day. A day has 25 hours when DST ends."""
    peak = _at_peak("hour_utc", "hour_local")
    return (
        with_local_time(usable_readings(hourly), areas)
        .groupBy("region_code", "day_local", "time_zone")
        .agg(
            count("*").alias("hours_ok"),
            avg("demand_mwh").alias("avg_load_mw"),
            peak["demand_mwh"].alias("peak_load_mw"),
            peak["hour_utc"].alias("peak_hour_utc"),
            peak["hour_local"].alias("peak_hour_local"),
        )
    )


def compute_coincident_peaks(
    hourly: DataFrame, total_code: str = TOTAL_CODE
) -> DataFrame:
    """Compute each region's load at the grid's monthly peak hour and its ratio to the region's own peak."""
    usable = usable_readings(hourly).withColumn("month_utc", utc_month("hour_utc"))
    is_total = col("region_code") == total_code
    peak = _at_peak("hour_utc")
    # Safe to broadcast: 12 rows per year, regardless of the number of regions.
    grid_peaks = (
        usable.filter(is_total)
        .groupBy("month_utc")
        .agg(
            peak["hour_utc"].alias("total_peak_hour_utc"),
            peak["demand_mwh"].alias("total_peak_mw"),
        )
    )
    coincident_load = when(
        col("hour_utc") == col("total_peak_hour_utc"), col("demand_mwh")
    )
    return (
        usable.filter(~is_total)
        .join(broadcast(grid_peaks), "month_utc")
        .groupBy("region_code", *grid_peaks.columns)
        .agg(
            F.max("demand_mwh").alias("own_peak_mw"),
            F.max(coincident_load).alias("coincident_load_mw"),
        )
        .withColumn(
            "coincidence_factor", col("coincident_load_mw") / col("own_peak_mw")
        )
    )
