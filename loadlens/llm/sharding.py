"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing the record key with the shard id, and the lowest score is selected. Scores are
independent of other shards, so adding or removing a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from loadlens.operators.skew import get_shuffle_partitions

Weights = Mapping[int, float]


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards`` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def select_shard(key: Column, weights: Weights) -> Column:
    """Select the shard for ``key``, with probability proportional to ``weights``.

    Keys are hashed as strings, so widening the column type does not change the assignment. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "at least one shard is needed, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / float(1 << 52)
        return struct((-log(uniform) / weight).alias("wait"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)),
        lit([float(weight) for weight in weights.values()]),
        score_shard,
    )
    return array_min(scores)["shard"]


def assign_shards(df: DataFrame, weights: Weights, key: str = "doc_id") -> DataFrame:
    """Return ``row`` (a struct of all input columns), ``shard`` and ``slot`` for each input row.

    Slots number each shard's rows consecutively from 0, ordered by a hash of the full row for a deterministic
    pseudorandom order. Rows with the same key, including null, share a shard, and duplicate rows get adjacent
    slots. Empty input returns no rows.

    No task sorts an entire shard or all rows of a hot key. The hash range is split into buckets, whose rows are
    numbered in parallel and then offset by the cumulative row count of the preceding buckets.
    """
    bucket_bits = get_shuffle_partitions(df).bit_length() + 1
    sharded_df = df.select(
        struct("*").alias("row"), select_shard(col(key), weights).alias("shard")
    )
    # Spark cannot hash maps, so cast the row to a string, which works for any type.
    sharded_df = sharded_df.withColumn("order", xxhash64(col("row").cast("string")))
    sharded_df = sharded_df.withColumn("stretch", shiftright("order", 64 - bucket_bits))

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch")) - col(
        "count"
    )
    offsets_df = (
        sharded_df.groupBy("shard", "stretch")
        .count()
        .select("shard", "stretch", offset.alias("start"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("order")
    )
    numbered_df = sharded_df.withColumn("within", bucket_row_number).join(
        offsets_df, ["shard", "stretch"]
    )
    return numbered_df.select(
        "row", "shard", (col("start") + col("within") - 1).alias("slot")
    )


def plan_shard_moves(
    df: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for the rows that must move when resharding."""
    shards_df = df.select(
        col(key),
        select_shard(col(key), old_weights),
        select_shard(col(key), new_weights),
    )
    return shards_df.toDF("key", "from_shard", "to_shard").filter(
        col("from_shard") != col("to_shard")
    )


def write_shards(
    df: DataFrame, path: str, weights: Weights, key: str = "doc_id"
) -> None:
    """Write one Parquet partition ``shard=N`` per shard under ``path``, which must not already exist.

    Each row includes its ``slot``; input columns named ``shard`` or ``slot`` are overwritten.
    """
    sharded_df = assign_shards(df, weights, key)
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    sharded_df.select(row.alias("row")).select("row.*").write.partitionBy(
        "shard"
    ).parquet(path)
