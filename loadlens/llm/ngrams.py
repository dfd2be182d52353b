"""Tokenization, serialization and counting for n-grams of word ids.

N-grams are stored in reverse: column ``w0`` is the last word and ``w1`` the one before it. A corpus has as many
n-grams as words, so they are not shuffled as individual rows. N-grams bound for the same shard are packed into
binary values as variable-length integers (varints), where a frequent word takes one or two bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.corpus import slice_batch

# Marks the end of a text and serves as the context of its first word.
BOUNDARY_ID = 0
# Lexicon words are numbered from 1. Out-of-lexicon words use a hashed id with this bit set.
HASHED_ID_FLAG = 1 << 62
# Process text in blocks small enough for their arrays to stay in the CPU cache and be reused by the allocator.
BLOCK_BYTES = 1 << 20
VALUES_PER_CHUNK = 1 << 16
# Parquet is read thousands of rows at a time, so each row must stay small.
NGRAMS_PER_ROW = 1 << 11
# Number of n-grams a shard buffers before merging the counts of duplicates.
NGRAMS_PER_TALLY = 1 << 21

_DIGIT_MASKS = np.array([(1 << 7 * count) - 1 for count in range(5)], np.uint32)
_COUNT_OF_COUNTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("order", "count", "kinds"), pa.int64()))
)


def word_columns(order: int) -> list[str]:
    """Return the word column names for n-grams of the given order."""
    return [f"w{lag}" for lag in range(order)]


class Lexicon(NamedTuple):
    """A bounded vocabulary mapping ``hashed`` word ids, sorted in ascending order, to ``short`` ids."""

    hashed: np.ndarray
    short: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> "Lexicon":
        """Build a lexicon from a bounded table of ``w0`` and ``count``. More frequent words get smaller ids."""
        ids, counts = (
            column.to_numpy()
            for column in words.select("w0", "count").toArrow().sort_by("w0").columns
        )
        return cls(
            ids, np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32) + 1
        )

    def shorten(self, ids: np.ndarray) -> np.ndarray:
        """Map the hashed ``ids`` of lexicon words to short ids, leaving the others unchanged."""
        if not len(self.hashed):
            return ids
        sort_indices = np.argsort(ids)
        positions = np.empty(len(ids), np.int64)
        positions[sort_indices] = np.searchsorted(self.hashed[:-1], ids[sort_indices])
        return np.where(self.hashed[positions] == ids, self.short[positions], ids)

    def tokenize(self, texts: pa.Array) -> np.ndarray:
        """Lowercase A-Z, split on ASCII whitespace and return the word ids, with a boundary token after each text."""
        # A trailing space makes every text end in exactly one empty word, which becomes the boundary token.
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        words = (
            pc.ascii_split_whitespace(pc.ascii_lower(padded))
            .flatten()
            .dictionary_encode()
        )
        unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        ids = self.shorten((hashes >> 2).view(np.int64) | HASHED_ID_FLAG)
        ids[pc.binary_length(words.dictionary).to_numpy() == 0] = BOUNDARY_ID
        return ids[words.indices.to_numpy()]


def windows(ids: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as columns. Each text wraps around: its end precedes its first word."""
    ends = np.flatnonzero(ids == BOUNDARY_ID)
    prev_indices = np.arange(-1, len(ids) - 1)
    prev_indices[np.append(0, ends[:-1] + 1)] = ends
    columns = [ids]
    while len(columns) < order:
        columns.append(columns[-1][prev_indices])
    return columns


def take_rows(columns: Sequence[np.ndarray], rows: np.ndarray) -> list[np.ndarray]:
    """Select ``rows`` from each column."""
    return [column[rows] for column in columns]


def take_records(columns: Sequence[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Select ``rows`` as a 2D array with one record per row."""
    return np.stack(take_rows(columns, rows), axis=1)


def hash_rows(columns: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each row. Different seeds give unrelated hashes."""
    hashes = np.full(len(columns[0]), xxhash.xxh64_intdigest(b"", seed), np.uint64)
    for column in columns:
        hashes ^= column.view(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def spread(columns: Sequence[np.ndarray], parts: int | np.ndarray) -> np.ndarray:
    """Assign each row to one of ``parts`` hash buckets."""
    return (hash_rows(columns, seed=3) >> 33).view(np.int64) * parts >> 31


def compute_shard_ids(
    ngrams: Sequence[np.ndarray], parts: Sequence[int], shards: int
) -> np.ndarray:
    """Assign n-grams to shards by ``w1``, salted with ``w2`` when ``w1`` is a hot word with an entry in ``parts``.

    Multiplying the shard count by k splits shard s into the k shards starting at k * s.
    """
    salt = spread([ngrams[2]], np.array([*parts, 1]).take(ngrams[1], mode="clip"))
    return spread([ngrams[1], salt], shards)


def group(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group identical rows, returning a representative row index per group and each row's group id."""
    group_ids, hashes = pd.factorize(hash_rows(columns, seed=2))
    rows = np.empty(len(hashes), np.int64)
    rows[group_ids] = np.arange(len(group_ids))
    return rows, group_ids


def sum_ngram_counts(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Sum ``counts`` per distinct n-gram, returning the word columns followed by the totals."""
    rows, group_ids = group(ngrams)
    return [*take_rows(ngrams, rows), np.bincount(group_ids, counts).astype(np.int64)]


def index_by_ngram(ngrams: Sequence[np.ndarray], values: np.ndarray) -> pd.Series:
    """Index ``values`` by n-gram hash for use with ``look_up``. The n-grams must be distinct."""
    return pd.Series(values, hash_rows(ngrams, seed=2), copy=False)


def look_up(
    values: pd.Series, ngrams: Sequence[np.ndarray], default: float = 0
) -> np.ndarray:
    """Return each n-gram's value, or ``default`` if it is not found."""
    return values.reindex(hash_rows(ngrams, seed=2), fill_value=default).to_numpy(
        copy=True
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def pack(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``records`` at ``starts`` and encode each segment as one binary value. Integers must be non-negative.

    The encoding is LEB128: seven bits per byte, least significant first, with the high bit set on all but the last byte.
    """
    chunk_size = VALUES_PER_CHUNK // records.shape[1]
    chunks = []
    offsets = []
    total_bytes = 0
    for first_row in range(0, len(records), chunk_size):
        data, byte_offsets = _encode_varints(
            records[first_row : first_row + chunk_size].reshape(-1)
        )
        starts_in_chunk = starts[
            np.searchsorted(starts, first_row) : np.searchsorted(
                starts, first_row + chunk_size
            )
        ]
        offsets.append(
            total_bytes + byte_offsets[(starts_in_chunk - first_row) * records.shape[1]]
        )
        chunks.append(data)
        total_bytes += len(data)
    buffers = np.concatenate([*offsets, [total_bytes]]).astype(np.int32), b"".join(
        chunks
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each value's offset. Values needing more than five bytes are padded to nine."""
    low_bits = values.astype(np.uint32)
    large_indices = np.flatnonzero(values >= 1 << 21)
    sizes = (
        (low_bits >= 1 << 7).view(np.uint8)
        + (low_bits >= 1 << 14).view(np.uint8)
        + np.uint8(1)
    )
    large_values = values[large_indices]
    sizes[large_indices] = large_sizes = (
        4 + (large_values >= 1 << 28) + 4 * (large_values >= 1 << 35)
    )
    ends = np.cumsum(sizes, dtype=np.int64)
    data = np.empty(ends[-1] + 2, np.uint8)
    starts = ends - sizes

    def write_byte(
        pos: int, offsets: np.ndarray, numbers: np.ndarray, lengths: np.ndarray
    ) -> None:
        data[pos:][offsets] = (numbers >> 7 * pos).astype(np.uint8) & 127 | (
            lengths > pos + 1
        ).view(np.uint8) * 128

    # Write three bytes per value in reverse order, so any excess bytes are overwritten by the following values.
    for pos in (2, 1, 0):
        write_byte(pos, starts, low_bits, sizes)
    for size in (4, 5, 9):
        size_mask = large_sizes == size
        offsets, numbers = starts[large_indices[size_mask]], large_values[size_mask]
        for pos in range(3, size):
            write_byte(pos, offsets, numbers, np.array([size]))
    return data[:-2], starts


def unpack(packed: pa.Array, width: int) -> np.ndarray:
    """Decode the output of ``pack`` into records of ``width`` integers."""
    packed = packed.cast(pa.binary())
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    bounds = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    starts, sizes = bounds[:-1], np.diff(bounds)
    uint32_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=1
    ).copy()

    def decode_at(positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        raw = uint32_windows[positions]
        payload = (
            raw & 0x7F | raw >> 1 & 0x3F80 | raw >> 2 & 0x1FC000 | raw >> 3 & 0xFE00000
        )
        return (payload & _DIGIT_MASKS.take(num_bytes, mode="clip")).astype(np.int64)

    values = decode_at(starts, sizes)
    large_indices = np.flatnonzero(sizes > 4)
    for pos in (4, 8):
        large_indices = large_indices[sizes[large_indices] > pos]
        values[large_indices] |= (
            decode_at(starts[large_indices] + pos, sizes[large_indices] - pos)
            << 7 * pos
        )
    return values.reshape(-1, width)


def unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    """Decode one packed column of ``rows`` into a flat integer array."""
    chunks = (
        chunk
        for batch in rows.select([name]).to_batches()
        for chunk in slice_batch(batch, name, VALUES_PER_CHUNK)
    )
    return np.concatenate(
        [np.empty(0, np.int64), *(unpack(chunk[name], 1)[:, 0] for chunk in chunks)]
    )


def packed_counts_schema(order: int) -> str:
    """Return the DDL schema for packed n-gram counts."""
    return ", ".join(
        ["shard long", *(f"{name} binary" for name in (*word_columns(order), "count"))]
    )


def pack_counts(columns: Sequence[np.ndarray], shard: np.ndarray) -> pa.RecordBatch:
    """Pack word columns and a trailing count column into ``packed_counts_schema`` rows."""
    sort_indices = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts = np.union1d(
        run_starts(shard[sort_indices]), np.arange(0, len(shard), NGRAMS_PER_ROW)
    )
    packed = [
        pack(column[:, None], starts) for column in take_rows(columns, sort_indices)
    ]
    return pa.record_batch(
        [shard[sort_indices[starts]], *packed],
        ["shard", *word_columns(len(columns) - 1), "count"],
    )


def unpack_counts(rows: pa.Table | pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Unpack ``packed_counts_schema`` rows into columns for the last ``order`` words, followed by the counts."""
    return [
        unpack_column(pa.table(rows), name) for name in (*word_columns(order), "count")
    ]


def pack_counts_table(counts: DataFrame) -> DataFrame:
    """Pack a DataFrame of ``shard``, word and count columns into ``packed_counts_schema`` rows."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, *columns = (column.to_numpy() for column in batch.columns)
            yield pack_counts(columns, shard)

    return counts.mapInArrow(
        pack_batches, packed_counts_schema(len(counts.columns) - 2)
    )


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks holding about ``BLOCK_BYTES`` of ``text`` each."""
    return (
        block for batch in batches for block in slice_batch(batch, "text", BLOCK_BYTES)
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each word's hashed id ``w0`` and its ``count``."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids = Lexicon((), ()).tokenize(block["text"])
            yield pa.record_batch(
                list(np.unique(ids[ids != BOUNDARY_ID], return_counts=True)),
                ["w0", "count"],
            )

    return (
        texts.mapInArrow(count_blocks, "w0 long, count long")
        .groupBy("w0")
        .agg(F.sum("count").alias("count"))
    )


def count_ngrams(
    texts: DataFrame, lexicon: Broadcast, order: int, parts: Sequence[int], shards: int
) -> DataFrame:
    """Return packed counts of the n-grams of the given ``order`` (at least 3) ending at each token of each ``text``.

    Lower-order counts can be derived by summing these. One row per shard also holds the count-of-counts in ``kinds``:
    the number of distinct n-grams with each count, for orders 2 and up. Each text block is pre-aggregated before the
    shuffle, so frequent n-grams do not cause skew.
    """

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_shard(batches, order)

    packed = texts.mapInArrow(
        partial(_count_blocks, lexicon, order, parts, shards),
        packed_counts_schema(order),
    )
    count_of_counts_field = "kinds array<struct<order: long, count: long, kinds: long>>"
    return packed.groupBy("shard").applyInArrow(
        count_shard, f"{packed_counts_schema(order)}, {count_of_counts_field}"
    )


def is_within_one_text(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the n-grams with no boundary token between their first and last word."""
    return np.logical_and.reduce(
        [
            np.ones(len(ngrams[0]), bool),
            *(inner != BOUNDARY_ID for inner in ngrams[1:-1]),
        ]
    )


def _count_blocks(
    lexicon: Broadcast,
    order: int,
    parts: Sequence[int],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenize = Lexicon(*lexicon.value).tokenize
    for block in iter_text_blocks(batches):
        ids = tokenize(block["text"])
        columns = sum_ngram_counts(windows(ids, order), np.ones(len(ids)))
        yield pack_counts(columns, compute_shard_ids(columns, parts, shards))


def _count_shard(batches: Iterator[pa.RecordBatch], order: int) -> pa.RecordBatch:
    def merge_counts(
        partial_counts: Sequence[Sequence[np.ndarray]],
    ) -> list[np.ndarray]:
        *ngrams, counts = map(np.concatenate, zip(*partial_counts))
        return sum_ngram_counts(ngrams, counts)

    partial_counts = []
    for batch in batches:
        if sum(len(columns[0]) for columns in partial_counts[1:]) >= NGRAMS_PER_TALLY:
            partial_counts = [merge_counts(partial_counts)]
        shard = batch["shard"][0].as_py()
        partial_counts.append(unpack_counts(batch, order))
    *ngrams, counts = merge_counts(partial_counts)

    count_of_counts = []
    # Use the context bigrams (w1, w2), since their counts are complete within a shard.
    lower_orders = [ngrams[1:3], *(ngrams[:n] for n in range(3, order))]
    for *words, sums in [
        *(sum_ngram_counts(words, counts) for words in lower_orders),
        (*ngrams, counts),
    ]:
        values, frequencies = np.unique(
            sums[is_within_one_text(words)], return_counts=True
        )
        count_of_counts += [
            (len(words), *entry) for entry in zip(values.tolist(), frequencies.tolist())
        ]

    # Sort equal contexts together for better compression.
    sort_indices = np.argsort(
        hash_rows([ngrams[1]], seed=2) << 32 | ngrams[2].astype(np.uint32)
    )
    packed = pack_counts(
        take_rows([*ngrams, counts], sort_indices), np.full(len(counts), shard)
    )
    return packed.append_column(
        "kinds",
        pa.array([count_of_counts, *[None] * (len(packed) - 1)], _COUNT_OF_COUNTS_TYPE),
    )
