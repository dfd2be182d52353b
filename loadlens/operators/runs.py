"""Per-region hourly time series operators: flag episodes, gaps, stuck values, name history and interpolation.

All of these window over the cleaned hourly data by region, so partition size is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from loadlens.functions.clock import from_epoch_hour, to_epoch_hour, hours_between
from loadlens.functions.parsing import extract_area
from loadlens.operators.cleaning import HOUR_KEY, is_usable, usable_readings
from loadlens.storage import materialize


def region_time_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by hour."""
    return Window.partitionBy("region_code").orderBy("hour_utc")


def find_constant_runs(hourly: DataFrame, column: str, min_hours: int = 1) -> DataFrame:
    """Find each region's maximal runs of consecutive hours with the same value in ``column``.

    Keeps only the first and last row of each run and pairs them up, which avoids a group-by.
    """

    def continues_run(offset: int) -> Column:
        is_adjacent = hours_between(
            "hour_utc", lead("hour_utc", offset).over(region_time_window())
        ).eqNullSafe(offset)
        return is_adjacent & lead(column, offset).over(region_time_window()).eqNullSafe(
            col(column)
        )

    marked = hourly.select(
        *HOUR_KEY,
        column,
        (~continues_run(-1)).alias("opens"),
        (~continues_run(1)).alias("closes"),
    )
    is_start, is_end = col("opens"), col("closes")
    boundaries = marked.filter(
        is_start | is_end if min_hours <= 1 else is_start != is_end
    )
    end_hour = when(is_end, col("hour_utc")).otherwise(
        lead("hour_utc").over(region_time_window())
    )
    return (
        boundaries.withColumn("end_hour_utc", end_hour)
        .withColumn("hours", hours_between("hour_utc", "end_hour_utc") + 1)
        .filter(is_start & (col("hours") >= min_hours))
        .select(
            "region_code",
            col("hour_utc").alias("start_hour_utc"),
            "end_hour_utc",
            "hours",
            column,
        )
    )


def with_concurrent_region_count(flagged: DataFrame) -> DataFrame:
    """Add ``regions_alongside``: the number of other regions in the area with the same flag in the same hour."""
    join_keys = ["area_code", "hour_utc", "quality_flag"]
    with_area = flagged.withColumn("area_code", extract_area("region_code"))
    concurrent_counts = with_area.groupBy(*join_keys).agg(
        (count("*") - 1).alias("regions_alongside")
    )
    return with_area.join(concurrent_counts, join_keys)


def find_flag_episodes(hourly: DataFrame) -> DataFrame:
    """Find runs of consecutive unusable hours with the same quality flag.

    An episode shared with other regions in the area suggests a storm; an isolated one suggests a fault.
    """
    flagged = materialize(hourly.filter(~is_usable()).select(*HOUR_KEY, "quality_flag"))
    concurrent_counts = with_concurrent_region_count(flagged).select(
        "region_code", col("hour_utc").alias("start_hour_utc"), "regions_alongside"
    )
    return (
        find_constant_runs(flagged, "quality_flag")
        .join(concurrent_counts, ["region_code", "start_hour_utc"])
        .select(
            "region_code",
            "start_hour_utc",
            "end_hour_utc",
            "quality_flag",
            "hours",
            "regions_alongside",
        )
    )


def stuck_value_runs(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of identical usable readings.

    These indicate stuck meters, which pass the quality checks and understate forecast error.
    """
    return find_constant_runs(usable_readings(hourly), "demand_mwh", min_hours)


def find_missing_hour_gaps(hourly: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each region's consecutive readings."""
    hour_pairs = hourly.select(
        "region_code",
        to_epoch_hour("hour_utc").alias("before"),
        to_epoch_hour(lead("hour_utc").over(region_time_window())).alias("after"),
    )
    before, after = col("before"), col("after")
    return hour_pairs.filter(after - before > 1).select(
        "region_code",
        from_epoch_hour(before + 1).alias("gap_start_utc"),
        from_epoch_hour(after - 1).alias("gap_end_utc"),
        (after - before - 1).alias("hours_missing"),
    )


def build_region_name_history(hourly: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of region names, each version valid from its first hour until the next starts."""
    full_window = region_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = hourly.select(
        *HOUR_KEY,
        "region_name",
        row_number().over(region_time_window()).alias("position"),
        count("*").over(full_window).alias("region_hours"),
        lag("region_name")
        .over(region_time_window())
        .eqNullSafe(col("region_name"))
        .alias("same_name"),
    )
    next_position = coalesce(
        lead("position").over(region_time_window()), col("region_hours") + 1
    )
    return numbered.filter((col("position") == 1) | ~col("same_name")).select(
        "region_code",
        row_number().over(region_time_window()).alias("name_no"),
        "region_name",
        col("hour_utc").alias("valid_from_utc"),
        lead("hour_utc").over(region_time_window()).alias("valid_to_utc"),
        (next_position - col("position")).alias("hours"),
    )


def fill_short_gaps(hourly: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return the usable readings, linearly interpolating gaps of up to ``max_hours`` between them.

    ``origin`` is observed, replaced (the hour was flagged) or filled (it was missing). Each cleaned row is
    exploded into its own hour and the missing hours after it, which avoids a join against a calendar table.
    """
    point = struct(col("own_hour").alias("hour"), col("demand_mwh").alias("mwh"))
    with_epoch_hour = hourly.withColumn("own_hour", to_epoch_hour("hour_utc"))
    over_prefix = "OVER (PARTITION BY region_code ORDER BY own_hour"
    with_endpoints = with_epoch_hour.withColumn(
        "point", when(is_usable(), point)
    ).selectExpr(
        "region_code",
        "own_hour",
        f"lead(own_hour) {over_prefix}) AS next_hour",
        f"last(point) IGNORE NULLS {over_prefix} ROWS UNBOUNDED PRECEDING) AS before",
        f"lead(point) IGNORE NULLS {over_prefix}) AS after",
    )
    source_hour = col("own_hour")
    hour = col("hour")
    span_hours = col("after.hour") - col("before.hour")
    output_hours = when(
        span_hours <= max_hours + 1, sequence(source_hour, col("next_hour") - 1)
    ).when(source_hour == col("before.hour"), array(source_hour))
    elapsed = hour - col("before.hour")
    delta_mwh = when(elapsed == 0, 0.0).otherwise(
        (col("after.mwh") - col("before.mwh")) * elapsed / span_hours
    )
    return with_endpoints.withColumn("hour", explode(output_hours)).select(
        "region_code",
        from_epoch_hour(hour).alias("hour_utc"),
        (col("before.mwh") + delta_mwh).alias("demand_mwh"),
        when(elapsed == 0, "observed")
        .when(hour == source_hour, "replaced")
        .otherwise("filled")
        .alias("origin"),
    )
