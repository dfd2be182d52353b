"""Tests for the corpus pipeline on synthetic data, and for the output schemas of the predefined queries."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from loadlens.llm import queries
from loadlens.storage import materialize
from tests.llm.corpora import make_corpus, items, random_text, collect_sorted_rows

OTHER_LANGUAGE_SYLLABLES = "sch ung ich ter pf au ös ch"
FOOTER = "\n".join(random_text(n, 6) for n in (201, 202, 203))
ITEM = random_text(204, 20)
LONG = random_text(205, 4_000)
DIRTY_ROWS = [
    (100, "12345 !!!", "aa"),
    (101, None, None),
    (102, f"{random_text(102, 30)}\n{FOOTER}", "aa"),
    (103, f"{random_text(103, 30)}\n{FOOTER}", None),
    (104, FOOTER, "aa"),
    (105, LONG, "aa"),
    (106, LONG.upper(), "aa"),
    (107, f"{random_text(107, 30)} {ITEM}", "aa"),
    (None, random_text(108, 30), "aa"),
    (None, random_text(108, 30), "aa"),
]
CLEAN_ROWS = [
    *((n, random_text(n, 80), "aa") for n in range(10)),
    *(
        (n, random_text(n, 80, syllables=OTHER_LANGUAGE_SYLLABLES), "bb")
        for n in range(10, 20)
    ),
]


def write_tables(spark, data_dir, rows):
    docs = make_corpus(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    items(spark, ITEM).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs


def test_each_stage_drops_expected_rows(spark, tmp_path):
    docs = original_docs = write_tables(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    remaining_ids = [doc_id for doc_id, *_ in CLEAN_ROWS + DIRTY_ROWS]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [[100, 101], [104], [106, None], [107]], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == original_docs.dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        ), name

    text_without_footer = random_text(103, 30)
    assert collect_sorted_rows(docs.filter("doc_id = 103"), "text", "n_chars") == [
        (text_without_footer, len(text_without_footer))
    ]
    tokenized_rows = collect_sorted_rows(tokenize(spark, docs, str(tmp_path)))
    assert {doc_id: decoded for doc_id, _, _, decoded in tokenized_rows}[
        103
    ] == text_without_footer
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == tokenized_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.deduplicated_lines,
            "text string, n_removed bigint, removed_lines array<int>",
        ),
        (
            queries.document_likelihoods,
            "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        ),
        (queries.near_copies, "fingerprint string, component_id bigint"),
        (queries.document_token_counts, "n_bytes bigint, n_tokens bigint"),
        (
            queries.shard_assignments,
            "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
        ),
        (
            queries.token_digests,
            "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "columns"),
)
def test_queries_return_one_row_per_document(spark, data_root, query, columns):
    result = query(spark, f"{data_root}/sf0.001")
    assert ", ".join(map(" ".join, result.dtypes)) == f"doc_id bigint, {columns}"
    assert collect_sorted_rows(result, "doc_id") == collect_sorted_rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), "doc_id"
    )
