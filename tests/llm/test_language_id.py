"""Tests for language identification on held-out documents and edge cases."""

import pytest
from pyspark.sql.functions import avg, col

from loadlens.llm import queries
from loadlens.llm.corpus import read_documents
from loadlens.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    collect_sorted_rows,
)

SYLLABLES = {
    "aa": "ba ke li mo nu ra se ti",
    "bb": "sch ung ich ter pf au ös ch",
    "cc": "да не по ст ов ра ли ко",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, random_text(n, 80, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    invalid_rows = [(1, "unlabelled words", None), (2, None, "dd"), (3, "12 34", "dd")]
    return train_dictionaries(
        make_corpus(spark, rows + invalid_rows, clashing=True),
        dictionary_bytes=4_096,
        sample_docs=20,
    )


def test_dictionaries_respect_size_limit_and_use_only_labelled_text_with_letters(
    dictionaries,
):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(
        500 < len(content) <= 4_096 and b"unlabelled" not in content
        for content in dictionaries.values()
    )


def test_prediction_uses_full_text_and_ignores_case_and_label(spark, dictionaries):
    prefix = random_text(101, 2_000, syllables=SYLLABLES["aa"])
    body = random_text(102, 30_000, syllables=SYLLABLES["bb"])
    rows = [
        (0, f"{prefix} {body}", "aa"),
        (1, random_text(103, 12, syllables=SYLLABLES["cc"]).upper(), "aa"),
    ]
    result = identify_language(make_corpus(spark, rows), dictionaries)
    assert collect_sorted_rows(result, "row.doc_id", "lang_pred", "rejected") == [
        (0, "bb", False),
        (1, "cc", False),
    ]


def test_low_margin_prediction_is_returned_but_marked_rejected(spark, dictionaries):
    result = identify_language(
        make_corpus(spark, ["これはどの辞書にもない文字です"]), dictionaries
    )
    assert collect_sorted_rows(result, "lang_pred", "margin", "rejected") == [
        ("aa", 0.0, True)
    ]
    tied_result = identify_language(
        make_corpus(spark, ["Y."]),
        {"aa": b"some other words ", "bb": b"words with y in "},
    )
    assert collect_sorted_rows(tied_result, "lang_pred", "margin", "rejected") == [
        ("bb", 0.0, True)
    ]


def test_identifies_language_of_short_texts(spark, dictionaries):
    result = identify_language(
        make_corpus(spark, ["Ungsch ungich.", "Keba keli kemo!"]), dictionaries
    )
    assert collect_sorted_rows(result, "row.doc_id", "lang_pred", "rejected") == [
        (0, "bb", False),
        (1, "aa", False),
    ]


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (1, "12 + 30 = 42 \u0301")], clashing=True
    )
    result = identify_language(docs, dictionaries)
    assert collect_sorted_rows(result, "row.*") == collect_sorted_rows(docs)
    for row, lang, margin, rejected in result.collect():
        assert (lang != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= margin <= 1 and (rejected or lang != "und")


def test_handles_empty_corpus_and_zero_or_one_dictionary(spark, dictionaries):
    assert train_dictionaries(make_corpus(spark, [])) == {}
    assert identify_language(make_corpus(spark, []), dictionaries).collect() == []
    docs = make_corpus(spark, ["words"])
    columns = ("lang_pred", "margin", "rejected")
    assert collect_sorted_rows(identify_language(docs, {}), *columns) == [
        ("und", 0.0, True)
    ]
    assert collect_sorted_rows(identify_language(docs, {"aa": b"a "}), *columns) == [
        ("aa", 1.0, False)
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(
            make_corpus(spark, [(n, "text", str(n)) for n in range(4)]), max_languages=3
        )


def test_held_out_accuracy_and_rejection_rate(spark, sample_dir):
    held_out = queries.document_languages(spark, sample_dir).filter("held_out")
    correct = (col("lang") == col("lang_pred")).cast("int")
    rejected = col("rejected").cast("int")
    metrics = (
        held_out.join(read_documents(spark, sample_dir), "doc_id")
        .agg(avg(correct), avg(rejected))
        .first()
    )
    assert metrics[0] > 0.98 and metrics[1] < 0.02
