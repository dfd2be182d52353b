"""Score texts with a Katz model that is too large for one machine, shuffling each token only once.

A token's log probability is its unigram log probability plus one delta for each higher-order n-gram ending in it:
the difference to that n-gram's log probability if it is stored, otherwise its context's backoff weight. Tokens are
routed to the shard of their context, where the deltas are looked up. A token's unigram probability, and the delta
after a hot (skewed) word, live in the next token's shard and are added to that token instead. Texts are treated as
circular, so the total per text is exactly that of the Katz recursion.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from loadlens.llm.corpus import limit_arrow_batch_size, slice_batch, text_or_empty
from loadlens.llm.katz import (
    SharedWordStats,
    NgramEstimates,
    KatzModel,
    Shard,
    shuffle_files_freed,
)
from loadlens.llm.ngrams import (
    BOUNDARY_ID,
    HASHED_ID_FLAG,
    VALUES_PER_CHUNK,
    Lexicon,
    index_by_ngram,
    packed_counts_schema,
    take_records,
    look_up,
    pack,
    pack_counts,
    take_rows,
    run_starts,
    compute_shard_ids,
    iter_text_blocks,
    unpack,
    unpack_column,
    unpack_counts,
    windows,
)
from loadlens.storage import materialize

# Log sums are shuffled as fixed-point integers with this resolution.
LOG_STEP = 2.0**-29
# Sample one in this many documents to estimate the load on each shard.
LOAD_SAMPLE = 64

# Each text block sends every shard runs of tokens, described by source row index and run length. One shard
# also receives all of the block's document ids, along with the baseline sums for in-lexicon words.
_TEXT_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double"
_BLOCK_SCHEMA = f"block long, texts array<struct<{_TEXT_SCHEMA}>>"


def score(
    docs: DataFrame,
    model: KatzModel,
    ngrams_per_shard: int = 1_000_000,
    tokens_per_task: int = 8_000_000,
    passes: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the whole text, accurate to 1e-8 per token; ``base_score`` is the same under
    an add-one unigram model. The end of a text counts as a token, so a null or empty text has exactly one. Rows are
    scored independently, even if their ids are null or duplicated. An empty corpus returns no rows.

    Model shards are split if their average size could exceed ``ngrams_per_shard``. A shard expected to receive more
    than ``tokens_per_task`` is replicated, and text blocks are distributed across the replicas. Rows are partitioned
    by hash into sequential ``passes``: more passes use less disk, but each one rereads ``docs`` and the model.
    """
    if passes < 1:
        raise ValueError("passes must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    lexicon = spark.sparkContext.broadcast(tuple(model.lexicon(spark)))
    common = spark.sparkContext.broadcast(model.common_words(spark))
    pieces = 1 + model.tokens // (model.shards * ngrams_per_shard)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    routed_schema = (
        f"{_BLOCK_SCHEMA}, shard long, n_tokens long, runs binary, records binary"
    )
    route_args = partial(_route_tokens, lexicon, common, model, pieces), routed_schema
    sample = texts.sample(1 / LOAD_SAMPLE, seed=0).mapInArrow(*route_args)
    num_replicas = ceil(
        F.sum("n_tokens") * LOAD_SAMPLE / passes / tokens_per_task
    ).alias("copies")
    # Small enough to broadcast: one row per shard, so a million or two even for a trillion n-grams.
    replica_counts = broadcast(materialize(sample.groupBy("shard").agg(num_replicas)))

    def group_by_replica(df: DataFrame, replica_id: Column) -> GroupedData:
        df = df.join(replica_counts, "shard", "left").fillna({"copies": 1})
        return df.withColumn("copy", replica_id).drop("copies").groupBy("shard", "copy")

    def score_pass(df: DataFrame) -> DataFrame:
        # Sort so that a retried task builds the same blocks regardless of input order.
        routed = df.sortWithinPartitions("doc_id", "text").mapInArrow(*route_args)
        tokens = group_by_replica(routed, pmod(F.hash("block"), "copies"))
        counts = _split_shards(model.counts(spark), model, pieces)
        sums = tokens.cogroup(
            group_by_replica(counts, explode(sequence(lit(0), col("copies") - 1)))
        ).applyInArrow(
            lambda left, right: _score_runs(left, right, model, common.value),
            f"{_BLOCK_SCHEMA}, sums binary",
        )
        totals = sums.groupBy("block").applyInArrow(
            _aggregate_text_scores, f"{_TEXT_SCHEMA}, score double"
        )
        base_score = col("log_counts") - col("n_tokens") * math.log10(
            model.tokens + model.words + 1
        )
        return materialize(
            totals.select(
                "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
            )
        )

    pass_id = pmod(xxhash64("doc_id", "text"), lit(passes))
    with shuffle_files_freed(spark):
        return reduce(
            DataFrame.union,
            [score_pass(texts.where(pass_id == i)) for i in range(passes)],
        )


def _split_shards(counts: DataFrame, model: KatzModel, pieces: int) -> DataFrame:
    """Split each shard's counts into ``pieces`` sub-shards, replicating the counts it needs from other shards."""
    if pieces == 1:
        return counts

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = unpack_counts(batch, model.width)
            yield pack_counts(
                columns, compute_shard_ids(columns, model.parts, model.shards * pieces)
            )

    is_local = col("order") == model.width
    start = col("shard") * pieces
    routed = (
        counts.where(is_local)
        .mapInArrow(reshard, packed_counts_schema(model.width))
        .withColumn("order", lit(model.width))
    )
    return routed.union(
        counts.where(~is_local).withColumn(
            "shard", explode(sequence(start, start + pieces - 1))
        )
    )


def _route_tokens(
    lexicon: Broadcast,
    common: Broadcast,
    model: KatzModel,
    pieces: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text block and shard, containing the n-grams of the tokens that shard will score."""
    tokenize = Lexicon(*lexicon.value).tokenize
    shards = model.shards * pieces
    for block_id, block in enumerate(
        iter_text_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        ngrams = windows(tokenize(block["text"]), model.width)
        lengths = np.diff(np.flatnonzero(ngrams[0] == BOUNDARY_ID), prepend=-1)
        baseline = _sum_segments(
            _baseline_terms(common.value.counts.take(ngrams[0], mode="clip")), lengths
        )
        texts = pa.record_batch(
            [block["doc_id"], lengths, *baseline],
            ["doc_id", "n_tokens", "n_known", "log_counts"],
        )

        row_ids = np.repeat(np.arange(len(block)), lengths)
        shard_ids = compute_shard_ids(ngrams, model.parts, shards)
        sort_indices = np.argsort(
            shard_ids.astype(np.min_scalar_type(shards)), kind="stable"
        )
        row_ids = row_ids[sort_indices]
        shard_ids = shard_ids[sort_indices]
        shard_offsets = run_starts(shard_ids)
        run_offsets = run_starts(shard_ids * len(block) + row_ids)
        run_lengths = np.diff(run_offsets, append=len(row_ids))
        yield pa.record_batch(
            {
                "block": np.full(len(shard_offsets), block_id),
                "texts": _to_list_array(
                    texts.to_struct_array(), np.where(shard_offsets == 0, 0, len(block))
                ),
                "shard": shard_ids[shard_offsets],
                "n_tokens": np.diff(shard_offsets, append=len(row_ids)),
                "runs": pack(
                    np.stack([row_ids[run_offsets], run_lengths], axis=1),
                    np.searchsorted(run_offsets, shard_offsets),
                ),
                "records": pack(take_records(ngrams, sort_indices), shard_offsets),
            }
        )


def _to_list_array(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _baseline_terms(counts: np.ndarray) -> list[np.ndarray]:
    """Return each word's contribution to ``n_known`` and ``log_counts``, given its count."""
    return [np.sign(counts), np.log10(counts + 1)]


def _sum_segments(terms: Sequence[np.ndarray], lengths: np.ndarray) -> list[np.ndarray]:
    return [np.add.reduceat(term, np.cumsum(lengths) - lengths) for term in terms]


class Steps(NamedTuple):
    """Log probability deltas for n-grams of one order, relative to the next lower order."""

    columns: slice
    stored: pd.Series
    backoff: pd.Series

    @classmethod
    def of(cls, estimates: NgramEstimates) -> "Steps":
        """Build the deltas from a shard's estimates."""
        return cls(
            slice(estimates.lag, estimates.lag + len(estimates.words)),
            index_by_ngram(
                estimates.words, np.log10(estimates.prob / estimates.shorter_prob)
            ),
            index_by_ngram(estimates.contexts.words, estimates.contexts.backoff),
        )

    def taken_by(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's delta, or zero if its context is unknown."""
        words = ngrams[self.columns]
        deltas = look_up(self.stored, words, np.nan)
        unseen = np.flatnonzero(np.isnan(deltas))
        deltas[unseen] = look_up(self.backoff, take_rows(words[1:], unseen))
        return deltas


def _score_runs(
    queries: pa.Table, shard_counts: pa.Table, model: KatzModel, common: SharedWordStats
) -> pa.Table:
    """Return the row index, out-of-lexicon baseline sums and score for each run of tokens."""
    shard = Shard(shard_counts, model, common)
    sums = []
    deltas_by_order = (
        [Steps.of(estimates) for estimates in shard.estimates()] if len(queries) else []
    )
    for chunk in (
        chunk
        for batch in queries.to_batches()
        for chunk in slice_batch(batch, "records", 4 * VALUES_PER_CHUNK)
    ):
        ngrams = unpack(chunk["records"], model.width).T.copy()
        counts = shard.word_counts(ngrams[1])
        unigram_log_probs = np.log10(
            shard.word_probs(counts),
            out=np.full(len(counts), model.unknown_log_prob),
            where=counts > 0,
        )
        log_probs = sum(
            (deltas.taken_by(ngrams) for deltas in deltas_by_order), unigram_log_probs
        )

        row_ids, lengths = unpack(chunk["runs"], 2).T
        n_known, *log_sums = _sum_segments(
            [*_baseline_terms(counts * (ngrams[1] >= HASHED_ID_FLAG)), log_probs],
            lengths,
        )
        log_counts, scores = (
            np.rint(values / LOG_STEP).astype(np.int64) for values in log_sums
        )
        # Varints are unsigned, so store the score's sign in its lowest bit.
        records = np.stack(
            [row_ids, n_known, log_counts, np.abs(scores) << 1 | (scores < 0)], axis=1
        )
        n_tokens = chunk["n_tokens"].to_numpy()
        sums.append(
            pack(
                records,
                np.searchsorted(
                    np.cumsum(lengths) - lengths, np.cumsum(n_tokens) - n_tokens
                ),
            )
        )
    return queries.select(["block", "texts"]).append_column(
        "sums", pa.chunked_array(sums, pa.binary())
    )


def _aggregate_text_scores(sums: pa.Table) -> pa.Table:
    """Aggregate a block's partial sums from all shards into one row per text."""
    row_ids, n_known, log_counts, scores = unpack_column(sums, "sums").reshape(-1, 4).T
    doc_ids, n_tokens, lexicon_n_known, lexicon_log_counts = pc.list_flatten(
        sums["texts"]
    ).flatten()
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "n_known": lexicon_n_known.to_numpy()
            + np.bincount(row_ids, n_known).astype(np.int64),
            "log_counts": lexicon_log_counts.to_numpy()
            + np.bincount(row_ids, log_counts) * LOG_STEP,
            "score": np.bincount(row_ids, np.where(scores & 1, -1, 1) * (scores >> 1))
            * LOG_STEP,
        }
    )
