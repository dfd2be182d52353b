"""Data quality reports: flag counts, coverage, freshness, revisions and threshold sensitivity."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    map_from_arrays,
    struct,
    trim,
    try_element_at,
    when,
)

from loadlens.functions.clock import hours_between, utc_day
from loadlens.functions.day_rows import aggregate_hours, explode_hours
from loadlens.functions.expressions import global_aggregate, cross_join_single_row
from loadlens.functions.parsing import parse_number
from loadlens.operators import cleaning
from loadlens.operators.cleaning import HOUR_KEY, DEDUP_ORDER_COLUMNS, is_usable
from loadlens.operators.tallies import total
from loadlens.settings import DROP_FACTOR, SPIKE_FACTOR, TOTAL_CODE
from loadlens.storage import materialize

MWH_PER_UNIT = {"kwh": 0.001, "mwh": 1.0, "megawatthours": 1.0, "gwh": 1000.0}


def audit_cleaning(raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row reconciling the raw demand row count with the rejected, duplicate and cleaned counts.

    Either input may be the full table or its pre-aggregated counts.
    """
    raw_counts = cleaning.select_series(raw).agg(
        total(raw, "rows").alias("raw_rows"),
        total(raw, "rejected").alias("rejected_rows"),
    )
    cleaned_counts = hourly.agg(
        total(hourly, "rows").alias("cleaned_rows"),
        total(hourly, "non_numeric").alias("non_numeric_values"),
    )
    duplicate_count = col("raw_rows") - col("rejected_rows") - col("cleaned_rows")
    return cross_join_single_row(cleaned_counts, raw_counts).select(
        *raw_counts.columns,
        "cleaned_rows",
        duplicate_count.alias("duplicates_removed"),
        "non_numeric_values",
    )


def flag_counts(hourly: DataFrame) -> DataFrame:
    """Count cleaned hours per observed region and flag pair, from the full table or its pre-aggregated counts."""
    return hourly.groupBy("region_code", "quality_flag").agg(
        total(hourly, "rows").alias("hours")
    )


def flagged_sample(hourly: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` flagged hours, ordered by region and time, for manual review."""
    flagged = hourly.filter(~is_usable()).select(
        *HOUR_KEY, "demand_mwh", "demand_raw", "quality_flag"
    )
    return flagged.orderBy(*HOUR_KEY).limit(n)


def build_quality_alerts(
    deliveries: DataFrame,
    medians: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    drop_factor: float = DROP_FACTOR,
) -> DataFrame:
    """Return the distinct non-ok flags raised by any delivery of each hour, using the given region medians.

    Any flag raised is also raised by the minimum or maximum value of the same sign, so each hour is reduced
    to those values before the join, regardless of its number of deliveries.
    """
    extremes = (
        deliveries.groupBy(*HOUR_KEY, col("demand_mwh") > 0)
        .agg(array(F.min("demand_mwh"), F.max("demand_mwh")).alias("extremes"))
        .select(*HOUR_KEY, explode("extremes").alias("demand_mwh"))
    )
    flagged = cleaning.flag_quality(
        cleaning.attach_median(extremes, medians), spike_factor, drop_factor
    )
    return (
        flagged.filter(~is_usable())
        .select(*HOUR_KEY, "quality_flag", "median_mwh")
        .distinct()
    )


def hours_spanned(first_hour: Column, last_hour: Column) -> Column:
    """Return the number of hours from ``first_hour`` to ``last_hour``, inclusive."""
    return hours_between(first_hour, last_hour) + 1


def pct_usable() -> Column:
    """Return ``hours_ok`` as a percentage of ``hours_expected``, rounded to two decimal places."""
    return F.round(col("hours_ok") * 100 / col("hours_expected"), 2)


def coverage(hourly: DataFrame) -> DataFrame:
    """Count expected, present and usable hours between each region's own first and last hour."""
    first_hour = F.min("hour_utc")
    last_hour = F.max("hour_utc")
    return hourly.groupBy("region_code").agg(
        first_hour.alias("first_hour_utc"),
        last_hour.alias("last_hour_utc"),
        hours_spanned(first_hour, last_hour).alias("hours_expected"),
        count("*").alias("hours_present"),
        count_if(is_usable()).alias("hours_ok"),
    )


def coverage_report(coverage_counts: DataFrame) -> DataFrame:
    """Add the missing hour count and usable percentage to the output of :func:`coverage`."""
    hours_missing = col("hours_expected") - col("hours_present")
    return coverage_counts.withColumns(
        {"hours_missing": hours_missing, "pct_usable": pct_usable()}
    )


def threshold_sweep(
    hourly: DataFrame,
    spike_factors: Sequence[float] = (2.0, 3.0, 5.0),
    drop_factors: Sequence[float] = (0.1, 0.2, 0.5),
) -> DataFrame:
    """Count the flags each threshold pair would produce per region. ``hourly`` must include ``median_mwh``.

    All pairs are evaluated as separate columns in one aggregation to avoid duplicating the hourly rows.
    """
    thresholds = {
        f"flag_{i}": pair for i, pair in enumerate(product(spike_factors, drop_factors))
    }
    flagged = hourly.withColumns(
        {
            flag_col: cleaning.quality_flag(*pair)
            for flag_col, pair in thresholds.items()
        }
    )
    outcomes = [
        struct(
            lit(float(spike_factor)).alias("spike_factor"),
            lit(float(drop_factor)).alias("drop_factor"),
            *[
                count_if(col(flag_col) == name).alias(f"hours_{name}")
                for name in ("spike", "drop", "ok")
            ],
            avg(when(col(flag_col) == "ok", col("demand_mwh"))).alias("avg_load_mw"),
        )
        for flag_col, (spike_factor, drop_factor) in thresholds.items()
    ]
    region_outcomes = flagged.groupBy("region_code").agg(
        array(*outcomes).alias("outcomes")
    )
    return region_outcomes.select("region_code", inline("outcomes"))


def audit_units(
    hourly: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    drop_factor: float = DROP_FACTOR,
) -> DataFrame:
    """Count each region's hours by source unit, and how many would be ok after conversion to MWh.

    Cleaning does not convert units, so a meter that switches to kWh looks like a run of spikes. The count after
    conversion is null for unknown units.
    """
    conversion_factors = map_from_arrays(
        lit(list(MWH_PER_UNIT)), lit(list(MWH_PER_UNIT.values()))
    )
    conversion_factor = try_element_at(conversion_factors, lower(trim("units")))
    is_ok = cleaning.quality_flag(spike_factor, drop_factor) == "ok"
    return (
        hourly.withColumn("mwh_per_unit", conversion_factor)
        .withColumn("demand_mwh", col("demand_mwh") * col("mwh_per_unit"))
        .groupBy("region_code", "units", "mwh_per_unit")
        .agg(
            count("*").alias("hours"),
            count_if(is_usable()).alias("hours_ok"),
            when(col("mwh_per_unit").isNotNull(), count_if(is_ok)).alias(
                "hours_ok_if_converted"
            ),
        )
    )


def reconcile_grid_total(hourly: DataFrame, total_code: str = TOTAL_CODE) -> DataFrame:
    """Compare the grid total with the sum of its regions per UTC day, over hours where the total is usable.

    The total is reported independently, so a sudden change in ``regions_share`` indicates a region that is missing,
    double-counted or has an error too small to trigger a quality flag.
    """
    is_total = col("region_code") == total_code
    demand = col("demand_mwh")
    return (
        cleaning.usable_readings(hourly)
        .groupBy("hour_utc")
        .agg(
            F.max(when(is_total, demand)).alias("total"),
            F.sum(when(is_total, 0.0).otherwise(demand)).alias("summed"),
            count_if(~is_total).alias("regions"),
        )
        .dropna(subset="total")
        .groupBy(utc_day("hour_utc").alias("day_utc"))
        .agg(
            count("*").alias("hours_compared"),
            F.min("regions").alias("fewest_regions"),
            F.max("regions").alias("most_regions"),
            avg("total").alias("total_load_mw"),
            avg("summed").alias("regions_load_mw"),
            (F.sum("summed") / F.sum("total")).alias("regions_share"),
        )
    )


def compute_region_freshness(
    hourly: DataFrame, requested_regions: DataFrame, stale_after_hours: int = 24
) -> DataFrame:
    """Compute each region's lag behind the freshest region and its status: current, stale, unusable or absent.

    ``requested_regions`` lists every expected ``region_code``, so that regions with no data
    are reported as absent.
    """
    latest_hours = materialize(
        hourly.groupBy("region_code").agg(
            F.max("hour_utc").alias("last_hour_utc"),
            F.max(when(is_usable(), col("hour_utc"))).alias("last_ok_hour_utc"),
        )
    )
    latest_ok_hour = global_aggregate(latest_hours, F.max("last_ok_hour_utc"))
    status = (
        when(col("last_hour_utc").isNull(), "absent")
        .when(col("last_ok_hour_utc").isNull(), "unusable")
        .when(col("hours_behind") > stale_after_hours, "stale")
        .otherwise("current")
    )
    return (
        latest_hours.join(
            requested_regions.select("region_code").distinct(), "region_code", "full"
        )
        .withColumn("hours_behind", hours_between("last_ok_hour_utc", latest_ok_hour))
        .withColumn("status", status)
    )


def audit_revisions(
    deliveries: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    drop_factor: float = DROP_FACTOR,
) -> DataFrame:
    """Return hours delivered with conflicting values, and whether an unusable value replaced a usable one.

    An hour can have an unbounded number of values, so they are never collected into a list. Instead, deliveries
    are joined to revised hours by day, which preserves data locality, and their distinct values are counted.
    """
    # Wrap the raw value in a struct so that nulls are compared like any other value.
    with_structs = deliveries.withColumns(
        {"delivery": struct(*DEDUP_ORDER_COLUMNS), "text": struct("demand_raw")}
    )
    day_rows = aggregate_hours(
        with_structs,
        ["region_code"],
        kept=("max", "delivery"),
        original=("min", "delivery"),
        least=("min", "text"),
        greatest=("max", "text"),
        deliveries=("sum", "deliveries"),
    )
    hour_rows = explode_hours(day_rows, ["region_code"]).withColumns(
        {
            "original_value": col("original.demand_raw"),
            "original_file": col("original.source_file"),
            "kept_value": col("kept.demand_raw"),
            "kept_file": col("kept.source_file"),
            "revised": col("least") != col("greatest"),
        }
    )
    audit_trail = struct(
        "deliveries", "original_value", "original_file", "kept_value", "kept_file"
    )
    # Unrevised hours are only needed for the median, so omit their raw values and file names.
    latest_readings = hour_rows.select(
        *HOUR_KEY,
        parse_number(col("kept_value")).alias("demand_mwh"),
        when(col("revised"), audit_trail).alias("trail"),
    )
    flagged = cleaning.flag_quality(
        cleaning.with_exact_median(latest_readings), spike_factor, drop_factor
    )
    revised_hours = materialize(
        flagged.filter(col("trail").isNotNull()).drop("demand_mwh")
    )

    is_ok = col("median_mwh").isNotNull() & (
        cleaning.quality_flag(spike_factor, drop_factor) == "ok"
    )
    day = utc_day("hour_utc").alias("day_utc")
    revised_days = revised_hours.groupBy("region_code", day, "median_mwh").agg(
        collect_list("hour_utc").alias("hours")
    )
    version_stats = (
        deliveries.select(*HOUR_KEY, day, "demand_raw")
        .join(revised_days.hint("merge"), ["region_code", "day_utc"])
        .filter(array_contains("hours", col("hour_utc")))
        .select(*HOUR_KEY, "demand_raw", "median_mwh")
        .distinct()
        .withColumn("demand_mwh", parse_number(col("demand_raw")))
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("distinct_values"), bool_or(is_ok).alias("had_good"))
    )
    return revised_hours.join(version_stats.hint("merge"), list(HOUR_KEY)).select(
        *HOUR_KEY,
        "trail.deliveries",
        "distinct_values",
        *[
            f"trail.{name}"
            for name in ("original_value", "original_file", "kept_value", "kept_file")
        ],
        "quality_flag",
        (~is_usable() & col("had_good")).alias("displaced_good"),
    )
