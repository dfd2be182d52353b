"""Tests for SimHash grouping against a brute-force pairwise comparison, and for the Golay key recall guarantee."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from loadlens.llm import golay
from loadlens.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_words_within_hamming_distance_two_share_a_golay_key():
    corrections = golay.index_corrections()
    assert {len(keys) for keys in corrections} == {1, 6}
    # The Golay code is linear, so checking one word per syndrome covers all words.
    for bits in [*combinations(range(23), 1), *combinations(range(23), 2)]:
        error = sum(1 << bit for bit in bits)
        error_syndrome, error_data_bits = (
            golay.syndrome(error),
            error >> golay.CHECK_BITS,
        )
        for syndrome, keys in enumerate(corrections):
            assert any(
                error_data_bits ^ correction in keys
                for correction in corrections[syndrome ^ error_syndrome]
            )


@pytest.mark.parametrize("max_distance", [1, 2, 3, 5])
def test_near_pairs_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 6)))
        for centre in centres
        for n in range(40)
    }
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    assert collect_sorted_rows(
        find_near_pairs(fingerprints_df, max_distance)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("max_distance", "crowd"), [(1, 3), (2, None), (3, 40)])
def test_finds_all_pairs_with_skewed_join_keys(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    # Most fingerprints differ only in the last segment, so they share all join keys of the other two segments.
    bit_flips = [rng.sample(range(43 if n % 6 else 0, 64), n % 5) for n in range(700)]
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    assert (
        sum((fingerprint ^ centre) % 2**43 == 0 for fingerprint in fingerprints) > 260
    )

    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    assert collect_sorted_rows(
        find_near_pairs(fingerprints_df, max_distance, crowd)
    ) == sort_rows(expected)


def test_groups_are_connected_components_of_near_pairs(spark):
    words, revisions = random_text(7, 600).split(), []
    for step in range(40):
        words[step * 13] = f"edit{step}"
        revisions.append(" ".join(words))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *revisions[::-1],
                "two words",
                "TWO\twords",
                "É",
                "é",
                *["a copy of it"] * 50,
            ]
        ),
    ]

    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    assert any(
        hamming_distance(fingerprints[member], fingerprint) > 2
        for fingerprint, group in zip(fingerprints, groups)
        for member in group
    )

    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    expected = sort_rows(
        zip((doc_id for doc_id, _ in rows), fingerprints, component_ids)
    )
    assert (
        collect_sorted_rows(
            group_near_duplicates(make_corpus(spark, rows, clashing=True))
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (4, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (None, "a  b c"),
        (None, "alone"),
        (7, None),
        (6, ""),
    ]
    deduplicated = drop_near_duplicates(make_corpus(spark, rows, clashing=True))
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_corpus(spark, [(2, "A B C"), (None, "alone"), (6, "")], clashing=True)
    )


def test_empty_corpus_has_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


def test_rejects_max_distance_beyond_recall_guarantee(spark):
    with pytest.raises(ValueError, match="guarantee"):
        find_near_pairs(spark.range(1).toDF("fingerprint"), 6)
