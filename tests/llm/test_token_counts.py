"""Tests for token counts against the Unigram model of the ``tokenizers`` library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from loadlens.llm import queries
from loadlens.llm.corpus import read_documents
from loadlens.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
)


def build_reference_model(scores, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", max(scores.values())) for byte in range(256)]
    return Unigram(
        [("<unk>", max(scores.values())), *byte_pieces, *scores.items()],
        0,
        byte_fallback,
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -0.5]),
        min_size=1,
    ),
    st.text("abé🙂", max_size=30),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    assert PieceCounter(scores, byte_fallback).count(text) == len(
        build_reference_model(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_document_token_counts_match_reference(spark, data_root):
    path = queries.get_tokenizer_path(queries.PIECE_VOCABULARY)
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    normalize = SentencePieceProcessor(model_file=path).normalize
    model = build_reference_model(vocabulary.scores, vocabulary.byte_fallback)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  a   b \n c "),
        *collect_sorted_rows(
            read_documents(spark, f"{data_root}/sf0.001"), "doc_id", "text"
        ),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(model.tokenize(normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(make_corpus(spark, rows, clashing=True), vocabulary)
    ) == sort_rows(expected)


def test_pieces_can_span_word_boundaries(spark):
    vocabulary = UnigramVocabulary({"▁": -1.0, "a": -1.0, "▁a▁a": -1.0})
    assert collect_sorted_rows(
        count_tokens(make_corpus(spark, ["a a a", ""]), vocabulary)
    ) == [(0, 5, 3), (1, 0, 0)]
    assert count_tokens(make_corpus(spark, []), vocabulary).collect() == []
