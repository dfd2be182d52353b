"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), using Golay-code join keys.

Each fingerprint is split into three segments. At a Hamming distance of up to two, the pigeonhole principle
guarantees that one segment is identical and the next is close enough to share a Golay key. At up to five, two
segments still share a key each. Distinct fingerprints are joined on these composite keys and verified, with no
false negatives. Hot keys from large near-duplicate clusters use a finer, equally exact join to keep the cost linear.
"""

import math
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loadlens.llm import golay
from loadlens.llm.corpus import (
    document_key,
    doc_id_from_key,
    to_keyed_rows,
    map_values,
    index_array,
    text_or_empty,
)
from loadlens.operators.components import connected_components
from loadlens.operators.skew import with_group_summary
from loadlens.storage import materialize

SHINGLE_SEED = 42
FINGERPRINT_BITS = 64
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2 * (golay.TOLERATED_ERRORS + 1) - 1
HASHES_PER_CHUNK = 1 << 15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the document key ``doc`` and the 64-bit ``fingerprint`` of the full text for each input row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, counting duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle. Null text or text without words has fingerprint zero.
    """
    texts_df = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    return map_values(
        texts_df,
        "text",
        lambda: partial(_compute_simhash, shingle_words),
        "fingerprint long",
    )


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, SHINGLE_SEED) for shingle in shingles), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        ),
    )


def find_near_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, skew_threshold: int | None = None
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low`` < ``high`` within Hamming distance ``max_distance``.

    Fingerprints must be distinct. This bounds the matches per fingerprint (2,080 at distance two) regardless of
    how many documents share it.

    Keys with more than ``skew_threshold`` fingerprints skip the self-join. Those fingerprints use a
    meet-in-the-middle join on their Hamming neighbours within half the distance, which yields only true matches.
    The threshold affects performance only and defaults to four times the neighbourhood size (260 at distance two).
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys guarantee distances from 0 to {MAX_DISTANCE} only")
    radius = math.ceil(max_distance / 2)
    if skew_threshold is None:
        skew_threshold = 4 * sum(
            math.comb(FINGERPRINT_BITS, flips) for flips in range(radius + 1)
        )

    keyed_df = _golay_keys(fingerprints_df, max_distance)
    bucket_size = col("holders")
    collisions_df = materialize(
        with_group_summary(
            keyed_df,
            ["key"],
            count("*").alias("holders"),
            spread_by=["fingerprint"],
            having=bucket_size > 1,
        )
    )
    unskewed_df = collisions_df.filter(bucket_size <= skew_threshold).select(
        "key", "fingerprint"
    )
    skewed_df = (
        collisions_df.filter(bucket_size > skew_threshold)
        .select("fingerprint")
        .distinct()
    )
    skewed_pairs_df = _join_candidate_pairs(
        _enumerate_hamming_neighbors(skewed_df, radius),
        _enumerate_hamming_neighbors(skewed_df, max_distance - radius),
    )
    within_distance = bit_count(col("low").bitwiseXOR(col("high"))) <= max_distance
    return (
        _join_candidate_pairs(unskewed_df, unskewed_df)
        .filter(within_distance)
        .union(skewed_pairs_df)
        .distinct()
    )


def _golay_keys(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return a (``key``, ``fingerprint``) row for every combination of keys from cyclically adjacent segments."""
    segments = [
        shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in SEGMENTS
    ]
    segment_pairs = [
        array(first, second)
        for first, second in zip(segments, segments[1:] + segments[:1])
    ]
    first = col("couple")[0]
    second = col("couple")[1]
    first_keys = (
        array(first) if max_distance < len(SEGMENTS) else golay.fuzzy_keys(first)
    )
    join_key = shiftleft(
        col("first") * len(SEGMENTS) + col("table"), golay.WORD_BITS
    ) + col("second")
    return (
        fingerprints_df.select(
            "fingerprint", posexplode(array(*segment_pairs)).alias("table", "couple")
        )
        .withColumn("first", explode(first_keys))
        .withColumn("second", explode(golay.fuzzy_keys(second)))
        .select(join_key.alias("key"), "fingerprint")
    )


def _enumerate_hamming_neighbors(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return one row for each ``key`` within Hamming distance ``radius`` of each ``fingerprint``."""
    neighbors_df = fingerprints_df.withColumns(
        {"key": col("fingerprint"), "bit": lit(FINGERPRINT_BITS)}
    )
    # Flip bits in descending order to avoid duplicates; -1 means no flip.
    lower_bit = explode(array_append(index_array(col("bit")), -1))
    mask = when(col("bit") >= 0, expr("shiftleft(1L, bit)")).otherwise(0)
    for _ in range(radius):
        neighbors_df = neighbors_df.withColumn("bit", lower_bit).withColumn(
            "key", col("key").bitwiseXOR(mask)
        )
    return neighbors_df.select("key", "fingerprint")


def _join_candidate_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    pairs_df = left_df.toDF("key", "low").join(right_df.toDF("key", "high"), "key")
    return pairs_df.filter(col("low") < col("high")).select("low", "high")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null and empty texts
    are matched as fingerprint zero. Each row is grouped by its own text, even if its id is duplicated. A component
    with only null ids has a null ``component_id``. An empty corpus returns no rows.
    """
    groups_df = _with_group_representative(docs, shingle_words, max_distance)
    return groups_df.select(
        doc_id_from_key("doc").alias("doc_id"),
        "fingerprint",
        doc_id_from_key("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, even if it is duplicated."""
    representatives_df = (
        _with_group_representative(docs, shingle_words, max_distance)
        .filter(col("doc") == col("leader"))
        .select("doc")
    )
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(tiebreaker))
    numbered_df = to_keyed_rows(docs).withColumn("repeat", row_number)
    return (
        numbered_df.filter(col("repeat") == 1)
        .join(representatives_df.distinct(), "doc", "left_semi")
        .select("row.*")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc``, ``fingerprint`` and the group's smallest key. Fingerprints are deduplicated before matching."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    edges_df = find_near_pairs(
        fingerprints_df.select("fingerprint").distinct(), max_distance
    )
    components_df = fingerprints_df.join(
        connected_components(edges_df).toDF("fingerprint", "root"),
        "fingerprint",
        "left",
    )
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    return with_group_summary(
        components_df, ["root"], F.min("doc").alias("leader"), spread_by=["doc"]
    )
