"""Track each region's delivered hours as contiguous spans for gap detection.

Spans are merged by union, so duplicate and out-of-order deliveries do not affect the result. Monitoring state
grows with the number of open gaps, not with the length of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    getbit,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from loadlens.functions.clock import (
    HOURS_PER_DAY,
    utc_hour_of_day,
    from_epoch_hour,
    utc_day,
)

_FULL_DAY_MASK = (1 << HOURS_PER_DAY) - 1


def compute_delivered_spans(deliveries: DataFrame) -> DataFrame:
    """Return the unmerged ``spans`` of delivered epoch hours for each region and UTC day."""
    hour_bit = call_function("shiftleft", lit(1), utc_hour_of_day("hour_utc"))
    midnight = unix_date(utc_day("hour_utc")).cast("long") * HOURS_PER_DAY
    daily_masks = deliveries.groupBy("region_code", midnight.alias("midnight")).agg(
        bit_or(hour_bit).alias("mask")
    )

    def make_span(first: Column | int, last: Column | int) -> Column:
        return struct(
            (col("midnight") + first).alias("first"),
            (col("midnight") + last).alias("last"),
        )

    # A complete day is one span; only the few incomplete days are split into single-hour spans.
    present_hours = F.filter(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)), lambda hour: getbit("mask", hour) == 1
    )
    spans = when(col("mask") == _FULL_DAY_MASK, array(make_span(0, HOURS_PER_DAY - 1)))
    spans = spans.otherwise(
        transform(present_hours, lambda hour: make_span(hour, hour))
    )
    return daily_masks.select("region_code", spans.alias("spans"))


def unite_spans(seen: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted ``spans`` array per region."""
    region_window = Window.partitionBy("region_code").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        seen.select("region_code", inline("spans"))
        .withColumn("after_gap", col("first") > max_previous_end + 1)
        .withColumn("gaps_before", count_if("after_gap").over(region_window))
        .groupBy("region_code", "gaps_before")
        .agg(
            struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "span"
            )
        )
        .groupBy("region_code")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def open_gaps(merged_spans: DataFrame) -> DataFrame:
    """Return each region's first and last hour, gap count, total missing hours and longest gap."""
    spans = col("spans")
    first_hour = spans[0]["first"]
    last_hour = element_at(spans, -1)["last"]
    gap_lengths = transform(
        spans, lambda span, i: zeroifnull(span["first"] - get(spans, i - 1)["last"] - 1)
    )
    hours_missing = aggregate(
        gap_lengths, lit(0).cast("long"), lambda acc, gap: acc + gap
    )
    return merged_spans.select(
        "region_code",
        from_epoch_hour(first_hour).alias("first_hour_utc"),
        from_epoch_hour(last_hour).alias("last_hour_utc"),
        (last_hour - first_hour + 1 - hours_missing).alias("hours_present"),
        hours_missing.alias("hours_missing"),
        (size(spans) - 1).cast("long").alias("open_gaps"),
        array_max(gap_lengths).alias("longest_gap_hours"),
    )
