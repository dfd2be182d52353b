"""Tests for rendezvous sharding: load balance, assignment stability and contiguous slots."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadlens.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    plan_shard_moves,
    select_shard,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
    has_python_operator,
)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 5: 3, 9: 0.5, 11: 5.5}
    counts = dict(
        spark.range(50_000).groupBy(select_shard(col("id"), weights)).count().collect()
    )
    assert counts == {
        shard: pytest.approx(5_000 * weight, rel=0.06)
        for shard, weight in weights.items()
    }


def test_rebalancing_moves_rows_only_to_or_from_changed_shard(spark):
    keys = spark.range(18_000)
    base_weights = equal_shard_weights(8)
    scale_out_moves = plan_shard_moves(
        keys, base_weights, equal_shard_weights(9), "id"
    ).collect()
    assert {move.to_shard for move in scale_out_moves} == {8} and len(
        scale_out_moves
    ) == pytest.approx(2_000, rel=0.08)
    weights_without_shard_3 = {shard: 1.0 for shard in base_weights if shard != 3}
    assert {
        move.from_shard
        for move in plan_shard_moves(
            keys, base_weights, weights_without_shard_3, "id"
        ).collect()
    } == {3}
    assert {
        move.to_shard
        for move in plan_shard_moves(
            keys, base_weights, base_weights | {2: 2.0}, "id"
        ).collect()
    } == {2}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "text") for n in range(300)),
        *((77, f"a hot key {n}") for n in range(200)),
    ]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assignments = assign_shards(
        make_corpus(spark, rows, clashing=True), equal_shard_weights(4)
    )
    repartitioned_assignments = assign_shards(
        make_corpus(other_session, rows[::-1], clashing=True).repartition(5),
        equal_shard_weights(4),
    )

    result = collect_sorted_rows(assignments)
    assert result == collect_sorted_rows(
        repartitioned_assignments
    ) and not has_python_operator(assignments)
    assert sort_rows((row.doc_id, row.text) for row, _, _ in result) == sort_rows(rows)
    assert len({(row.doc_id, shard) for row, shard, _ in result}) == len(dict(rows))
    for shard, size in Counter(shard for _, shard, _ in result).items():
        assert sorted(
            slot for _, row_shard, slot in result if row_shard == shard
        ) == list(range(size))


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = make_corpus(spark, [f"text {n}" for n in range(40)], clashing=True)
    write_shards(docs, str(tmp_path / "shards"), equal_shard_weights(3))
    written = spark.read.parquet(str(tmp_path / "shards"))
    expected = collect_sorted_rows(
        assign_shards(docs, equal_shard_weights(3)), "row.doc_id", "shard", "slot"
    )
    assert collect_sorted_rows(written, "doc_id", "shard", "slot") == expected


def test_empty_table_has_no_shard_assignments(spark):
    assert assign_shards(make_corpus(spark, []), equal_shard_weights(2)).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        select_shard(lit(1), weights)
