"""Exact ranking across all regions, without sorting an unbounded number of rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size, when

from loadlens.functions.expressions import join_null_safe
from loadlens.operators.skew import get_shuffle_partitions
from loadlens.storage import materialize


def rank_descending(
    df: DataFrame, value: Column, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col`` with the descending rank of ``value`` within each ``by`` group, nulls last.

    Ties share a rank and leave gaps. Values are split into one bucket per shuffle partition and ranked in parallel.
    """
    with_value = materialize(df.withColumn("_value", value.cast("double")))
    ranked = join_null_safe(
        with_value,
        _rank_distinct_values(with_value, by, get_shuffle_partitions(df)),
        [*by, "_value"],
    )
    return ranked.select(*df.columns, col("_rank").cast("int").alias(rank_col))


def _rank_distinct_values(
    df: DataFrame, by: Sequence[str], num_buckets: int
) -> DataFrame:
    """Rank each distinct value as one plus the rows in preceding range buckets and preceding rows in its own."""
    # Aggregate ties first so that a very frequent value does not skew the buckets.
    value_counts = df.groupBy(*by, "_value").agg(count("*").alias("_rows"))
    bounds = value_counts.approxQuantile(
        "_value", [(i + 1) / num_buckets for i in range(num_buckets)], 0.1 / num_buckets
    )
    bounds_above = F.filter(
        lit(sorted(set(bounds))).cast("array<double>"),
        lambda bound: bound > col("_value"),
    )
    bucketed = value_counts.withColumn(
        "_band", when(col("_value").isNull(), num_buckets).otherwise(size(bounds_above))
    )

    offsets = (
        bucketed.groupBy(*by, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *by,
            "_band",
            _preceding_row_count(Window.partitionBy(*by).orderBy("_band")).alias(
                "_offset"
            )
        )
    )
    bucket_window = Window.partitionBy(*by, "_band").orderBy(desc("_value"))
    with_offsets = join_null_safe(
        bucketed.withColumn("_before", _preceding_row_count(bucket_window)),
        offsets,
        [*by, "_band"],
    )
    return with_offsets.select(
        *by, "_value", (col("_offset") + col("_before") + 1).alias("_rank")
    )


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window) - col("_rows")
