"""Avoid shuffling all of a large table when a join affects only a subset of its rows.

Readings compress so well that Spark's estimates, based on file size, treat millions of keys as small enough to
broadcast. These helpers broadcast only the affected hash bucket IDs, whose count has a fixed upper bound.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

BUCKETS = 2**20


def split_by_possible_match(
    rows: DataFrame, other_df: DataFrame, by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that may match ``other_df`` on ``by`` and rows that definitely do not."""
    string_keys = [
        (col(key) if isinstance(key, str) else key).cast("string") for key in by
    ]
    bucket = pmod(xxhash64(*string_keys), lit(BUCKETS))
    buckets_df = broadcast(other_df.select(bucket.alias("_bucket")).distinct())
    join_condition = bucket == col("_bucket")
    return rows.join(buckets_df, join_condition, "left_semi"), rows.join(
        buckets_df, join_condition, "left_anti"
    )


def join_changes(
    rows: DataFrame,
    changes: DataFrame,
    join_keys: Sequence[str],
    by: Sequence[Column],
    how: str,
) -> DataFrame:
    """Left or full join, shuffling only the ``rows`` that may match a change. ``join_keys`` must determine ``by``."""
    candidates_df, unmatched_df = split_by_possible_match(rows, changes, by)
    return candidates_df.join(changes.hint("merge"), list(join_keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
