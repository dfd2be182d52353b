"""Tests for the distributed Katz backoff model against a recursive, in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadlens.llm import katz, lm_scoring, ngrams, queries
from loadlens.llm.corpus import read_documents
from loadlens.llm.ngrams import pack, unpack, word_columns
from loadlens.storage import total_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    split_words,
)

END_TOKEN = ""
TRAINING_TEXTS = [
    *(random_text(n, 10 + n % 40, vocabulary=900) for n in range(200)),
    *["always the same"] * 9,
    None,
    "X y",
]


def extract_ngrams(text, order):
    """Return the n-gram ending at each token, truncated at the start of the text."""
    tokens = [END_TOKEN, *split_words(text), END_TOKEN]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def build_reference_model(texts, order, min_count):
    """Return n-gram counts and a function giving the conditional probability of an n-gram's last word."""
    counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(len(ngram))
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())
    discounted_counts = defaultdict(dict)
    context_totals = Counter()
    for ngram, count in counts.items():
        n = len(ngram)
        cutoff_correction = 6 * count_of_counts[n, 6] / count_of_counts[n, 1]
        discount = (
            (count + 1)
            * count_of_counts[n, count + 1]
            / (count * count_of_counts[n, count])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        context_totals[ngram[:-1]] += count
        if n == 1 or count >= min_count:
            discounted_counts[ngram[:-1]][ngram[-1]] = (
                count * discount if count <= 5 and 0 < discount < 1 else count
            )

    @cache
    def discounted_probabilities(context):
        total = context_totals[context] + (
            sum(discounted_counts[context].values()) == context_totals[context]
        )
        return {
            word: count / total for word, count in discounted_counts[context].items()
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(
                probability((*context[1:], word)) for word in discounted_counts[context]
            )
            if context
            else 0
        )
        return (1 - sum(discounted_probabilities(context).values())) / (
            1 - lower_order_mass
        )

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if ngram[1:] else 1 / katz.UNKNOWN_WORDS
        )
        return (
            discounted_probabilities(ngram[:-1]).get(ngram[-1])
            or backoff_weight(ngram[:-1]) * lower_order_prob
        )

    return counts, probability


def assert_scores_match_reference(spark, model, min_count, **options):
    counts, probability = build_reference_model(TRAINING_TEXTS, model.order, min_count)
    unigrams = {ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1}
    assert (model.tokens, model.words) == (sum(unigrams.values()), len(unigrams))

    unseen_texts = [
        "always the other",
        *(random_text(500 + n, 60, 1_500) for n in range(200)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(TRAINING_TEXTS[-40:] + unseen_texts)]
    expected = []
    for doc_id, text in rows:
        doc_ngrams = extract_ngrams(text, model.order)
        train_counts = [unigrams.get(ngram[-1], 0) for ngram in doc_ngrams]
        base_score = sum(
            math.log10((count + 1) / (model.tokens + model.words + 1))
            for count in train_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        expected.append(
            (doc_id, len(doc_ngrams), sum(map(bool, train_counts)), base_score, score)
        )
    scores = collect_sorted_rows(
        lm_scoring.score(make_corpus(spark, rows, clashing=True), model, **options)
    )
    assert [row[:3] for row in scores] == [row[:3] for row in sort_rows(expected)]
    assert [row[3:] for row in scores] == [
        pytest.approx(row[3:], rel=1e-8) for row in sort_rows(expected)
    ]


@pytest.fixture(scope="module")
def trigrams(spark):
    return katz.train(
        make_corpus(spark, TRAINING_TEXTS, clashing=True),
        order=3,
        min_count=2,
        lexicon_words=40,
    )


def test_scores_match_reference_across_shards_and_replicas(spark, trigrams):
    loaded_model = katz.KatzModel.load(spark, trigrams.path)
    assert_scores_match_reference(
        spark, loaded_model, min_count=2, ngrams_per_shard=300, tokens_per_task=1_000
    )


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (2, 2), (4, 1)])
def test_scores_match_reference_across_orders_and_cutoffs_with_many_buckets(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(katz, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(katz, "LEXICON_SAMPLE_BYTES", 9_000)
    assert_scores_match_reference(
        spark,
        katz.train(
            make_corpus(spark, TRAINING_TEXTS), order=order, min_count=min_count
        ),
        min_count,
    )


def test_singleton_ngrams_are_stored_and_discounted(spark):
    model = katz.train(make_corpus(spark, TRAINING_TEXTS))
    counts, _ = build_reference_model(TRAINING_TEXTS, order=3, min_count=1)
    for order in (2, 3):
        count_of_counts = Counter(
            row["count"] for row in model.ngrams(spark, order).collect()
        )
        assert count_of_counts == Counter(
            count for ngram, count in counts.items() if len(ngram) == order
        )
        assert count_of_counts[1] > 0
    assert_scores_match_reference(spark, model, min_count=1)


def test_probabilities_sum_to_one_for_every_stored_context(spark, trigrams):
    rows_by_ngram = {
        tuple(row[name] for name in word_columns(order)): row
        for order in (1, 2, 3)
        for row in trigrams.ngrams(spark, order).collect()
    }

    @cache
    def log_prob(ngram):
        if ngram in rows_by_ngram or len(ngram) == 1:
            return (
                rows_by_ngram[ngram].log_prob
                if ngram in rows_by_ngram
                else trigrams.unknown_log_prob
            )
        return (
            rows_by_ngram[ngram[1:]].backoff if ngram[1:] in rows_by_ngram else 0
        ) + log_prob(ngram[:-1])

    word_multiplicities = {
        ngram[0]: 1 for ngram in rows_by_ngram if len(ngram) == 1
    } | {"unknown": katz.UNKNOWN_WORDS}
    for context in {ngram[1:] for ngram in rows_by_ngram}:
        total = sum(
            multiplicity * 10 ** log_prob((word, *context))
            for word, multiplicity in word_multiplicities.items()
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_sample_scores_match_reference_and_beat_baseline_on_held_out_docs(
    spark, sample_dir
):
    texts = dict(
        collect_sorted_rows(read_documents(spark, sample_dir), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts, probability = build_reference_model(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], order=3, min_count=1
    )

    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(texts)
    assert {row.train_tokens for row in rows} == {
        sum(count for ngram, count in counts.items() if len(ngram) == 1)
    }
    for row in rows:
        expected = sum(
            math.log10(probability(ngram))
            for ngram in extract_ngrams(texts[row.doc_id], 3)
        )
        assert row.score == pytest.approx(expected, abs=1e-8 * row.n_tokens)
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.8 * len(
        held_out_ids
    )


def test_stored_model_uses_under_six_bytes_per_ngram(spark):
    texts = [random_text(n, 400, vocabulary=3_000) for n in range(300)]
    model = katz.train(make_corpus(spark, texts))
    counts, _ = build_reference_model(texts, order=3, min_count=1)
    assert model.ngrams(spark, 3).count() == sum(len(ngram) == 3 for ngram in counts)
    assert total_bytes(spark, model.path) < 6 * len(counts)


def test_scores_match_reference_with_few_hot_words_and_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(katz, "BUSY_SHARE", 1)
    model = katz.train(make_corpus(spark, TRAINING_TEXTS), lexicon_words=100)
    assert 1 < len(model.parts) < len(model.lexicon(spark).short) < model.words - 1
    assert_scores_match_reference(
        spark, model, min_count=1, ngrams_per_shard=300, passes=3
    )


def test_shard_counts_can_be_aggregated_incrementally(monkeypatch):
    monkeypatch.setattr(ngrams, "NGRAMS_PER_TALLY", 1)
    blocks = [
        np.array([[9, 2, 3, 1], [word, 2, 3, 2]]).T.copy() for word in range(1, 6)
    ]
    aggregated = ngrams._count_shard(
        (ngrams.pack_counts(block, np.zeros(2, np.int64)) for block in blocks), order=3
    )
    assert sorted(zip(*ngrams.unpack_counts(aggregated, 1))) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 2),
        (9, 5),
    ]


def test_good_turing_discounts_match_hand_computed_values():
    assert katz.good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [3 / 7, 2 / 7]
    )
    assert (
        katz.good_turing_discounts({2: 5}, 2)
        == katz.good_turing_discounts({1: 4}, 2)
        == [1.0, 1.0]
    )


def test_empty_corpora_and_missing_model(spark, trigrams):
    assert lm_scoring.score(make_corpus(spark, []), trigrams).collect() == []
    empty_model = katz.train(make_corpus(spark, []))
    assert collect_sorted_rows(
        lm_scoring.score(make_corpus(spark, ["a b"]), empty_model)
    ) == [(0, 3, 0, 0.0, -12.0)]
    with pytest.raises(LookupError):
        katz.KatzModel.load(spark, f"{empty_model.path}/elsewhere")


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 2), min_size=1), min_size=1
    )
)
def test_pack_unpack_round_trip(runs):
    records = np.array(sum(runs, []))
    starts = np.cumsum([0, *map(len, runs[:-1])])
    packed = pack(records, starts)
    assert unpack(packed, 2).tolist() == records.tolist()
    for index, run in enumerate(runs):
        assert unpack(packed.slice(index, 1), 2).tolist() == list(map(list, run))
