"""Tests for line deduplication against a brute-force search over all runs of lines."""

import random

import pytest

import corpus_pipeline
from loadlens.llm import queries
from loadlens.llm.line_dedup import remove_repeated_runs, winnow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    has_python_operator,
)


def reference_line_dedup(texts, min_lines, min_words):
    """Remove every previously seen run with at least ``min_lines`` non-blank lines or ``min_words`` words."""
    seen_runs, cleaned_texts = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, tuple(line.split()))
            for index, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                indices, run = zip(*non_blank_lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen_runs.add(run)
        cleaned_texts.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return cleaned_texts


def run_line_dedup(spark, texts, **options):
    result = dict(
        collect_sorted_rows(
            remove_repeated_runs(make_corpus(spark, texts), **options),
            "row.doc_id",
            "text",
        )
    )
    return [result[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_winnowing_finds_all_repeated_runs(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c d", "c \t d", "", "e f g h", "i j k l m n", "o", "p"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(80)]
    expected = reference_line_dedup(texts, min_lines, min_words)
    assert (
        run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
        == expected
        != texts
    )


def test_removes_long_repeated_runs_and_keeps_short_ones(spark):
    passage = random_text(3, 50)
    texts = [
        f"a\nb\nc\n{passage}",
        f"x\n{passage}\ny\na\nb",
        "z\na\n\nb\nc\nend",
        "again\n" * 5_000 + "stop",
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        "x\ny\na\nb",
        "z\nend",
        "again\nstop",
    ]


def test_keeps_only_first_occurrence_of_boilerplate_line(spark, tmp_path):
    # The notice is synthetic test data.
    notice = "All rights reserved."
    min_documents = queries.BOILERPLATE_DOCS
    bodies = [f"title {n}\nthanks\nbody {n}" for n in range(min_documents - 1)] + [
        "one line"
    ]
    texts = [
        f"{notice}\n{text}" if n % 2 else f"{text}\n{notice}"
        for n, text in enumerate(bodies)
    ]
    docs = make_corpus(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = sort_rows(enumerate([texts[0], *bodies[1:]]))
    assert (
        collect_sorted_rows(
            queries.deduplicated_lines(spark, str(tmp_path)), "doc_id", "text"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_boilerplate_is_counted_by_distinct_documents(spark):
    unchanged_rows = [(1, "copy")] * 3 + [(2, "echo\na\necho\nb\necho")]
    docs = make_corpus(
        spark,
        [*unchanged_rows, (None, "menu"), (3, "menu\nc\nmenu"), (4, "d\n menu\r")],
        clashing=True,
    )
    result = collect_sorted_rows(
        remove_repeated_runs(docs, min_documents=3), "row.doc_id", "text"
    )
    assert result == sort_rows([*unchanged_rows, (None, ""), (3, "menu\nc"), (4, "d")])


def test_preserves_columns_of_edge_case_rows_and_orders_null_ids_last(spark):
    run = "first\nsecond\nthird"
    docs = make_corpus(
        spark,
        [*EDGE_CASE_ROWS, (None, f"{run}\nown"), (5, run), (5, run)],
        clashing=True,
    )
    result = remove_repeated_runs(docs)
    assert collect_sorted_rows(result, "row.*") == collect_sorted_rows(docs)
    assert collect_sorted_rows(result, "row.doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (None, "own"), (5, run), (5, run)]
    )


def test_winnowing_has_expected_fingerprint_density(spark):
    fingerprints = winnow(
        make_corpus(spark, ["\n".join(map(str, range(3_000)))]),
        min_lines=9,
        min_words=50,
    )
    assert fingerprints.count() == pytest.approx(3_000 * 2 / (9 + 1), rel=0.1)
    assert not has_python_operator(fingerprints)


def test_empty_corpus_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
