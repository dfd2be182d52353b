"""Pack hourly metrics into one row per UTC day, with a 24-element array per metric.

Shuffling by hour scatters adjacent hours across partitions, so every row repeats its region, file and load time.
Packed into a daily row, these values compress very well, and there are 24 times fewer rows to sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    expr,
    posexplode,
    size,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from loadlens.functions.clock import HOURS_PER_DAY, SECONDS_PER_HOUR, utc_hour_of_day


def _add_hours(timestamp_col: str, hours: Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp_col) + hours.cast("long") * (SECONDS_PER_HOUR * 1_000_000)
    )


def aggregate_hours(
    df: DataFrame, keys: Sequence[str], **metrics: tuple[str, str]
) -> DataFrame:
    """Aggregate by ``keys`` and ``hour_utc`` into daily rows. Each metric is a (SQL aggregate, column) pair.

    Aggregates must ignore nulls. Each hour is combined map-side, so duplicates do not increase a daily row's size.
    """

    def build_hourly_array(agg_func: str, column: str) -> Column:
        hourly_exprs = (
            f"{agg_func}(IF(_slot = {hour}, `{column}`, NULL))"
            for hour in range(HOURS_PER_DAY)
        )
        return expr(f"array({', '.join(hourly_exprs)})")

    return (
        df.withColumn("_slot", zeroifnull(utc_hour_of_day("hour_utc")))
        .withColumn("_midnight", _add_hours("hour_utc", -col("_slot")))
        .groupBy(*keys, "_midnight")
        .agg(
            *[
                build_hourly_array(*agg_spec).alias(name)
                for name, agg_spec in metrics.items()
            ]
        )
    )


def compact_metric(daily_df: DataFrame, metric: str) -> DataFrame:
    """Flatten a struct ``metric`` into one array per field, storing a single element if all 24 hours are equal.

    The ``metric`` column becomes a presence mask marking the hours that had a value.
    """

    def collapse_if_constant(values: Column) -> Column:
        return when(
            values == array_repeat(values[0], HOURS_PER_DAY), array(values[0])
        ).otherwise(values)

    metric_col = col(metric)
    presence_mask = array(
        *[when(metric_col[hour].isNotNull(), True) for hour in range(HOURS_PER_DAY)]
    )
    field_names = daily_df.schema[metric].dataType.elementType.names
    flattened_df = daily_df.withColumns(
        {metric: presence_mask} | {name: metric_col[name] for name in field_names}
    )
    return flattened_df.withColumns(
        {name: collapse_if_constant(col(name)) for name in field_names}
    )


def metric_at_hour(metric: str, hour: Column) -> Column:
    """Return a daily row's metric at ``hour`` (0 to 23), whether or not :func:`compact_metric` was applied."""
    return col(metric)[hour % size(metric)]


def explode_hours(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode :func:`aggregate_hours` rows to ``keys``, ``hour_utc`` and metrics where the first metric is not null."""
    first_metric, *other_metrics = (
        name for name in daily_df.columns if name not in (*keys, "_midnight")
    )
    hour = col("_slot")
    metric_cols = [metric_at_hour(name, hour).alias(name) for name in other_metrics]
    return (
        daily_df.select(
            *keys,
            "_midnight",
            *other_metrics,
            posexplode(first_metric).alias("_slot", first_metric),
        )
        .filter(col(first_metric).isNotNull())
        .select(
            *keys,
            _add_hours("_midnight", hour).alias("hour_utc"),
            first_metric,
            *metric_cols,
        )
    )
