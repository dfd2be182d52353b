"""Tests for exact deduplication against in-memory grouping and the reference SQL."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

from loadlens.llm import queries
from loadlens.llm.exact_dedup import (
    drop_exact_duplicates,
    hash_128,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "content_hash",
    [hash_128, lambda content: length(content) % 2],
    ids=["md5", "colliding"],
)
def test_groups_by_exact_content_despite_hash_collisions(spark, content_hash):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "same"),
        (3, "same"),
        (None, "same"),
        (5, "Same"),
        *((1000 + n, "hot") for n in range(300)),
    ]
    marked = collect_sorted_rows(
        mark_exact_duplicates(
            make_corpus(spark, rows),
            carry=["doc_id", "text"],
            content_hash=content_hash,
        )
    )

    group_sizes = Counter(text or "" for _, text in rows)
    assert sort_rows(tuple(row) for row, *_ in marked) == sort_rows(rows)
    assert Counter(row.text or "" for row, *_, is_kept in marked if is_kept) == Counter(
        group_sizes.keys()
    )
    for row, keep_id, group_size, is_kept in marked:
        doc_ids = [
            doc_id
            for doc_id, text in rows
            if (text or "") == (row.text or "") and doc_id is not None
        ]
        assert (keep_id, group_size) == (
            min(doc_ids, default=None),
            group_sizes[row.text or ""],
        )
        assert not is_kept or row.doc_id == keep_id


def test_dropping_duplicates_preserves_all_columns(spark):
    docs = make_corpus(spark, ["a", "b", "a"], clashing=True)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        docs.filter("doc_id < 2")
    )


def test_empty_corpus_has_no_groups(spark):
    assert mark_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_ignores_whitespace_and_keeps_longest_text(spark, tmp_path):
    texts = ["a b", "a\x0b\x0c b", "ab \t\n", "a\xa0b", None, " "]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_sorted_rows(
        queries.exact_duplicates(spark, str(tmp_path)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert result == [(0, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 5, 2), (5, 5, 2)]


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    result = queries.exact_duplicates(spark, sample_dir)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sort_rows(expected.fetchall())
