"""Tests for decontamination, using synthetic questions and a substring search of the sample data."""

import re

import pytest

from loadlens.llm import decontamination, queries
from loadlens.llm.corpus import document_key, read_benchmark, read_documents
from loadlens.llm.decontamination import (
    drop_contaminated,
    mark_contaminated,
    with_template,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    items,
    random_text,
    collect_sorted_rows,
    has_python_operator,
)

QUESTION_TEMPLATE = "{0} walks {1} to see {2}, and then {3} walks {4} back with {5}. How far does {6} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12 km", "Ann", "Tom", "3 km", "Ann", "Tom"
)
SHORT = "What is the capital of Peru?"
FIGURES = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"

CASES = {
    "verbatim": (
        f"{random_text(1, 30_000)} {ORIGINAL_QUESTION} {random_text(2, 30)}",
        [0],
    ),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!! "), [0]),
    "lower case and wrapped": (ORIGINAL_QUESTION.lower().replace(" ", "\n"), [0]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5 miles", "Lee", "Zoë", "40miles", "Lee", "Zoë"
        ),
        [0],
    ),
    "its first fourteen tokens": (" ".join(ORIGINAL_QUESTION.split()[:14]), [0]),
    "short item": (f"Quiz. {SHORT} Lima.", [1]),
    "figures": (f"as in {FIGURES} and so on", [2]),
    "two items": (f"{SHORT} {ORIGINAL_QUESTION}", [1, 0]),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Zoë", "5 km", "Lee", "Max", "7 km", "Kim", "Sam"),
        [],
    ),
    "its first nine tokens": (" ".join(ORIGINAL_QUESTION.split()[:9]), []),
    "short item, other name": ("Berlin is the capital of Germany", []),
    "other figures": (" ".join(map(str, range(100, 140))), []),
    "clean": (random_text(4, 500), []),
}


def test_template_replaces_values_with_typed_placeholders(spark):
    (row,) = with_template(
        make_corpus(spark, ["Émile pays $1,200.50 for 3kg (iPhone-X2), or 4 Euros.5"])
    ).collect()
    assert (
        " ".join(row.template)
        == "<name> pays <num> for <num> <unit> iphone x <num> or <num> <unit> <num>"
    )
    assert (
        " ".join(row["values"])
        == "émile pays 1,200.50 for 3 kg iphone x 2 or 4 euros 5"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_detects_leaks_without_false_positives(spark, broadcast_bytes):
    docs = make_corpus(spark, [text for text, _ in CASES.values()])
    benchmark = items(
        spark,
        ORIGINAL_QUESTION,
        SHORT,
        FIGURES,
        (0, ORIGINAL_QUESTION),
        (7, None),
        (8, ""),
        (None, "to see"),
    )
    marked = mark_contaminated(docs, benchmark, broadcast_bytes=broadcast_bytes)
    rows_by_case = {list(CASES)[row.doc_id]: row for row in marked.collect()}
    assert {
        name: [leak.item_id for leak in row.leaks] for name, row in rows_by_case.items()
    } == {name: expected for name, (_, expected) in CASES.items()}
    assert tuple(rows_by_case["verbatim"].leaks[0]) == (
        30_000,
        0,
        len(ORIGINAL_QUESTION.split()),
        0,
        1.0,
    )
    assert tuple(rows_by_case["other values"].leaks[0]) == (
        0,
        0,
        len(ORIGINAL_QUESTION.split()),
        9,
        1.0,
    )
    assert not has_python_operator(marked)


def test_leaked_tokens_covers_full_matching_span(spark):
    words = [f"w{letter}" for letter in "abcdefghijklmnopqrstuvwx"]
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 8, len(words) + 1)
    ]
    docs = make_corpus(spark, [" ".join(words[start:end]) for start, end in spans])
    benchmark = items(
        spark,
        (None, " ".join(words)),
        (1, f"{' '.join(words[6:17])} {random_text(1, 9)}"),
    )
    expected = [
        (doc_id, end - start if end - start >= 13 else 0)
        for doc_id, (start, end) in enumerate(spans)
    ]
    assert collect_sorted_rows(
        mark_contaminated(docs, benchmark), "doc_id", "leaked_tokens"
    ) == sort_rows(expected)


def test_multiword_name_maps_to_one_placeholder(spark):
    def make_question(walker, friend):
        return QUESTION_TEMPLATE.format(
            walker, "12 km", friend, walker, "3 km", friend, walker
        )

    contaminated_texts = [
        make_question("Mary Jane", "Ann"),
        make_question("Mary Jane", "Jean-Luc Van Dam"),
        make_question("Zoë", "Lee"),
    ]
    inconsistent_text = QUESTION_TEMPLATE.format(
        "Mary Jane", "5 km", "Lee Ray", "Mary Lou", "7 km", "Kim Ray", "Sam Jane"
    )
    docs = make_corpus(
        spark,
        [
            *(f"From New York City: {text}" for text in contaminated_texts),
            inconsistent_text,
            f"Quiz {SHORT}",
        ],
    )
    marked = mark_contaminated(
        docs,
        items(
            spark,
            ORIGINAL_QUESTION,
            make_question("Billy Bob Hill", "Eva Maria"),
            SHORT,
        ),
    )
    leaks_by_doc = {
        row.doc_id: [(*leak[:3], leak.consistency) for leak in row.leaks]
        for row in marked.collect()
    }
    full_matches = [
        (4, item_id, len(ORIGINAL_QUESTION.split()), 1.0) for item_id in (0, 1)
    ]
    assert 0 not in [item_id for _, item_id, *_ in leaks_by_doc.pop(3)]
    assert leaks_by_doc == {
        0: full_matches,
        1: full_matches,
        2: full_matches,
        4: [(1, 2, 6, 1.0)],
    }


def test_sums_partial_matches_at_nearby_offsets(spark):
    words = [f"w{letter}" for letter in "abcdefghijklmnopqrstu"]
    repeated_phrase = ["la", "le", "li", "lo"]
    cases = [
        *(
            (words[:position] + ["extra"] * num_inserted + words[position:], 21)
            for position in range(8, 14)
            for num_inserted in (1, 8)
        ),
        (words[:10] + words[11:], 20),
        (words * 2, 42),
        (words[:10] + ["extra"] * 40 + words[10:], 0),
        (words[:8] * 2, 0),
        (repeated_phrase * 3, 0),
        (repeated_phrase * 5, 20),
    ]
    docs = make_corpus(spark, [" ".join(tokens) for tokens, _ in cases])
    marked = mark_contaminated(
        docs, items(spark, " ".join(words), " ".join(repeated_phrase * 5))
    )
    assert collect_sorted_rows(marked, "doc_id", "leaked_tokens") == sort_rows(
        enumerate(leaked_tokens for _, leaked_tokens in cases)
    )


def test_phrase_shared_by_many_items_produces_no_matches(spark):
    phrase = "which of the following is the most likely cause of this"
    questions = [
        f"{random_text(n, 4)} {phrase} {random_text(100 + n, 12)}" for n in range(40)
    ]
    index, widths = decontamination._build_benchmark_index(
        items(spark, *questions), 8, 5, 13, decontamination.BROADCAST_BYTES
    )
    docs = make_corpus(spark, [f"ask yourself {phrase} delay"] * 30).select(
        document_key(), "text"
    )
    windows = decontamination._build_windows(docs, widths)
    assert windows.join(index, "hash").count() >= 30 * 40
    assert decontamination._match_windows(windows, index).isEmpty()


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    contaminated_rows = [
        (904, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    docs = make_corpus(spark, EDGE_CASE_ROWS + contaminated_rows, clashing=True)
    benchmark = items(spark, (None, ORIGINAL_QUESTION))
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(make_corpus(spark, EDGE_CASE_ROWS, clashing=True))
    expected = [
        (doc_id, text == ORIGINAL_QUESTION)
        for doc_id, text in EDGE_CASE_ROWS + contaminated_rows
    ]
    assert collect_sorted_rows(
        mark_contaminated(docs, benchmark), "doc_id", "contaminated"
    ) == sort_rows(expected)


def test_empty_tables_have_no_leaks(spark):
    assert collect_sorted_rows(
        mark_contaminated(make_corpus(spark, [ORIGINAL_QUESTION]), items(spark))
    ) == [(0, False, 0, [])]
    assert (
        collect_sorted_rows(
            mark_contaminated(make_corpus(spark, []), items(spark, ORIGINAL_QUESTION))
        )
        == []
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def collect_normalized_texts(df, id_column):
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row.text.casefold()))
            for row in df.collect()
        }

    docs = collect_normalized_texts(read_documents(spark, sample_dir), "doc_id")
    benchmark = collect_normalized_texts(read_benchmark(spark, sample_dir), "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in benchmark
        if benchmark[item_id] in docs[doc_id]
    }
    marked = queries.benchmark_leaks(spark, sample_dir).collect()
    actual = {(row.doc_id, leak.item_id) for row in marked for leak in row.leaks}
    assert actual == expected != set()
