"""Add group-level aggregates to each row, using a salted join to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: Sequence[str],
    having: Column | None = None
) -> DataFrame:
    """Add ``aggregates`` over the rows with the same non-null ``keys``; keep the groups that satisfy ``having``.

    A window would shuffle each group into one task. Instead, groups are aggregated map-side and each summary is
    replicated only for the salts present in its group. This spreads a large group's join across many tasks without
    needless copies for small groups. The salt is hashed from ``spread_by``, whose columns should vary within a
    group. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df)))
    )
    summary = salted.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    if having is not None:
        summary = summary.filter(having)
    return salted.join(
        summary.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")
