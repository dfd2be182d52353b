"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987), stored as Parquet tables.

    P(w | h) = d(c(h w)) * c(h w) / c(h)     if the n-gram h w is stored
             = backoff(h) * P(w | h')        otherwise, where h' is h without its first word

``backoff(h)`` redistributes the probability mass left over by the first case to the words in the second, so that
every context's probabilities sum to 1. The mass discounted from unigrams is reserved for unknown words.

The model persists counts, which are several times smaller than probabilities, and tasks estimate a shard's
probabilities on demand. N-grams are sharded by their second-to-last word, which ends both ``h`` and ``h'``, so nearly
all inputs to both cases are local to one shard. A hot ("busy") word, which would make its shard too large, is split
across shards by the preceding word.

In the model directory, ``counts/order=N`` holds the packed counts of the longest n-grams and, for N = 1 and 2, the
counts that a shard needs from other shards. ``words`` holds the unigram counts and ``busy`` the backoff weights of
the hot words. Logarithms are base 10.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    least,
    lit,
    log10,
    octet_length,
    when,
    zeroifnull,
)

from loadlens import storage
from loadlens.llm.corpus import limit_arrow_batch_size, text_or_empty
from loadlens.llm.ngrams import (
    HASHED_ID_FLAG,
    Lexicon,
    index_by_ngram,
    packed_counts_schema,
    count_ngrams,
    count_words,
    group,
    look_up,
    pack_counts_table,
    take_rows,
    run_starts,
    sum_ngram_counts,
    unpack_counts,
    is_within_one_text,
    word_columns,
)

# Bytes of input text per shard, and bytes of text sampled to build the lexicon.
BUCKET_BYTES = 4 << 20
LEXICON_SAMPLE_BYTES = 128 << 20
# A word is hot if it exceeds this fraction of all tokens, or half of an average shard's tokens.
BUSY_SHARE = 1 / 400
UNKNOWN_WORDS = 10_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ANY_WORD = -1


class Contexts(NamedTuple):
    """N-gram contexts: their word id columns, the ``total`` that normalizes their counts, and their ``backoff``."""

    words: Sequence[np.ndarray]
    total: np.ndarray
    backoff: np.ndarray


class SharedWordStats(NamedTuple):
    """Statistics for all shards, by short id: lexicon ``counts`` with a trailing 0, and hot contexts (``busy``)."""

    counts: np.ndarray
    busy: Contexts


@dataclass(frozen=True)
class KatzModel:
    """Metadata of a stored model. The counts of ``tokens`` and distinct ``words`` include the end-of-text token.

    ``discounts`` holds the discounts for each order, and ``parts`` the number of shards each hot word is split across.
    """

    path: str
    order: int
    tokens: int
    words: int
    unknown_log_prob: float
    word_total: int
    min_count: int
    discounts: Sequence[Sequence[float]]
    parts: Sequence[int]
    shards: int

    def __hash__(self) -> int:
        return hash(self.path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the model that ``train`` saved at ``path``."""
        if not (metadata := storage.read_state(spark, f"{path}/model.json")):
            raise LookupError(f"no finished model at {path}")
        if "shards" not in metadata:
            raise LookupError(
                f"the model at {path} has an earlier layout; train it again"
            )
        return cls(**metadata | {"path": path})

    @property
    def width(self) -> int:
        """The number of words in the n-grams that are counted and looked up."""
        return _ngram_width(self.order)

    def is_busy(self, word_ids: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether each word is hot, meaning that its continuations are split across multiple shards."""
        return word_ids < len(self.parts)

    def ngrams(self, spark: SparkSession, order: int) -> DataFrame:
        """Return one row per n-gram of this order: word ids, ``count``, ``log_prob`` and ``context_backoff``.

        Below the highest order, rows also include the n-gram's own ``backoff`` and normalizing ``total`` as a context.
        """
        ngrams_df = _load_estimates(spark, self, order).drop("context_total")
        if order == self.order:
            return ngrams_df
        cols = word_columns(order + 1)
        next_order_df = _load_estimates(spark, self, order + 1)
        contexts_df = next_order_df.groupBy(*cols[1:]).agg(
            F.max("context_total"), F.max("context_backoff")
        )
        return ngrams_df.join(
            contexts_df.toDF(*cols[:-1], "total", "backoff"), cols[:-1], "left"
        ).fillna({"backoff": 0.0})

    def lexicon(self, spark: SparkSession) -> Lexicon:
        """Load the lexicon of words that have short ids."""
        return Lexicon.of(spark.read.parquet(f"{self.path}/lexicon"))

    def counts(self, spark: SparkSession) -> DataFrame:
        """Read the packed counts for each shard, with their ``order``."""
        return spark.read.schema(
            f"{packed_counts_schema(self.width)}, order int"
        ).parquet(f"{self.path}/counts")

    def common_words(self, spark: SparkSession) -> SharedWordStats:
        """Load the statistics for the boundary token and the lexicon words."""
        lexicon_counts_df = spark.read.parquet(f"{self.path}/words").filter(
            col("w0") < HASHED_ID_FLAG
        )
        ids, values = (
            column.to_numpy() for column in lexicon_counts_df.toArrow().columns
        )
        counts = np.zeros(ids.max(initial=0) + 2, np.int64)
        counts[ids] = values
        ids, *values = (
            column.to_numpy()
            for column in spark.read.parquet(f"{self.path}/busy").toArrow().columns
        )
        hot_word_stats = np.zeros((2, len(self.parts)))
        hot_word_stats[:, ids] = values
        return SharedWordStats(
            counts, Contexts([np.arange(len(self.parts))], *hot_word_stats)
        )


class NgramEstimates(NamedTuple):
    """Stored n-grams of one order, each with its index into ``contexts`` and its lower-order probability.

    They belong to the shard of the token ``lag`` positions after their last word.
    """

    lag: int
    contexts: Contexts
    words: Sequence[np.ndarray]
    context: np.ndarray
    counts: np.ndarray
    prob: np.ndarray
    shorter_prob: np.ndarray


class Shard:
    """The in-memory counts of one shard, and the probabilities estimated from them."""

    def __init__(
        self, packed_counts: pa.Table, model: KatzModel, shared_stats: SharedWordStats
    ) -> None:
        self._model, self._common = model, shared_stats
        replicated_unigrams, bigrams, (*self._grams, self._counts) = (
            unpack_counts(
                packed_counts.filter(pc.equal(packed_counts["order"], order)), order
            )
            for order in (1, 2, model.width)
        )
        rare_idx = np.flatnonzero(self._grams[1] >= HASHED_ID_FLAG)
        unigrams = [
            np.concatenate(arrays)
            for arrays in zip(
                replicated_unigrams,
                sum_ngram_counts([self._grams[1][rare_idx]], self._counts[rare_idx]),
            )
        ]
        deduplicated = (
            take_rows(columns, group(columns[:-1])[0])
            for columns in (unigrams, bigrams)
        )
        self._rare_words, self._busy_pairs = (
            index_by_ngram(ngrams, counts) for *ngrams, counts in deduplicated
        )

    def word_counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's count, or 0 for unseen words and for rare words that this shard does not need."""
        counts = self._common.counts.take(word_ids, mode="clip")
        rare_idx = np.flatnonzero(word_ids >= HASHED_ID_FLAG)
        counts[rare_idx] = look_up(self._rare_words, [word_ids[rare_idx]])
        return counts

    def word_probs(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted unigram probabilities of known words with the given counts."""
        return (counts - self._given_up(counts, 1)) / self._model.word_total

    def estimates(self) -> Iterator[NgramEstimates]:
        """Yield estimates for this shard's stored n-grams of order 2 and up. Each is owned by exactly one shard."""
        model = self._model
        hot_contexts = self._common.busy
        lower_order_prob = self.word_probs(self.word_counts(self._grams[0]))
        for order in range(2, model.order + 1):
            row_idx, group_ids = group(self._grams[:order])
            *words, lower_order_prob = take_rows(
                [*self._grams[:order], lower_order_prob], row_idx
            )
            counts = np.bincount(group_ids, self._counts).astype(np.int64)
            hot_idx = np.flatnonzero(model.is_busy(words[1]) & (order == 2))
            counts[hot_idx] = look_up(self._busy_pairs, take_rows(words, hot_idx))

            is_stored = (counts >= model.min_count) & is_within_one_text(words)
            discount_mass = np.where(is_stored, self._given_up(counts, order), counts)
            row_idx, context_ids = group(words[1:])
            leftover_mass = np.bincount(context_ids, discount_mass)
            # Add a pseudocount to contexts with no leftover mass, so that no word has zero probability.
            total = np.bincount(context_ids, counts) + (leftover_mass == 0)
            backoff = np.log10(
                (leftover_mass + (leftover_mass == 0))
                / total
                / (1 - np.bincount(context_ids, lower_order_prob * is_stored))
            )
            # Bigrams with a hot context word are only used here to estimate the higher orders.
            total[context_ids[hot_idx]] = hot_contexts.total[words[1][hot_idx]]
            backoff[context_ids[hot_idx]], is_stored[hot_idx] = 0, False
            prob = (counts - discount_mass) / total[context_ids]

            contexts = Contexts(take_rows(words[1:], row_idx), total, backoff)
            stored_idx = np.flatnonzero(is_stored)
            yield NgramEstimates(
                0,
                contexts,
                take_rows(words, stored_idx),
                *take_rows([context_ids, counts, prob, lower_order_prob], stored_idx),
            )
            lower_order_prob = prob[group_ids]
        if model.order > 1:
            yield self._pairs_after_busy_words()

    def _pairs_after_busy_words(self) -> NgramEstimates:
        """Estimate bigrams that start with a hot word. Their counts are complete in the shard where they are contexts."""
        hot_idx = np.flatnonzero(self._model.is_busy(self._grams[2]))
        bigrams = sum_ngram_counts(
            take_rows(self._grams[1:3], hot_idx), self._counts[hot_idx]
        )
        *words, counts = take_rows(bigrams, bigrams[-1] >= self._model.min_count)
        prob = (counts - self._given_up(counts, 2)) / self._common.busy.total[words[1]]
        lower_order_prob = self.word_probs(self.word_counts(words[0]))
        return NgramEstimates(
            1, self._common.busy, words, words[1], counts, prob, lower_order_prob
        )

    def _given_up(self, counts: np.ndarray, order: int) -> np.ndarray:
        return counts * (
            1 - np.array([1.0, *self._model.discounts[order - 1], 1.0])
        ).take(counts, mode="clip")


def train(
    docs: DataFrame,
    path: str | None = None,
    order: int = 3,
    min_count: int = 1,
    max_discounted: int = 5,
    unknown_words: int = UNKNOWN_WORDS,
    lexicon_words: int = 2_000_000,
) -> KatzModel:
    """Train a model on the ``text`` column and save it to a new ``path``, which defaults to a scratch location.

    Counts up to ``max_discounted`` are discounted. By default every n-gram is stored, including singletons.
    A higher ``min_count`` prunes the model: rarer n-grams of order 2 and up are counted but scored as unseen.
    The vocabulary is not truncated: ``lexicon_words`` only limits how many words get short ids and are broadcast.
    Those words are selected from a sample, and the selection does not affect any probability.

    The mass reserved for unknown words is divided by ``unknown_words``. If each unknown word received the full mass,
    gibberish would score higher than any real text.

    Null text is treated as empty and yields only the end-of-text token. Duplicate rows are not removed. A model
    trained on an empty corpus treats every word as unknown.
    """
    if min(order, min_count, unknown_words) < 1:
        raise ValueError("order, min_count and unknown_words must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    path = path or storage.scratch_path(spark, "language-model")
    texts = docs.select(text_or_empty().alias("text"))
    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = 1 + corpus_bytes // BUCKET_BYTES
    width = _ngram_width(order)

    with storage.create_scratch_folder(spark, "counts") as scratch, shuffle_files_freed(
        spark
    ):
        lexicon_df = _build_lexicon(
            texts,
            corpus_bytes,
            lexicon_words,
            f"{scratch.path}/sample",
            f"{path}/lexicon",
        )
        hot_word_splits = _compute_hot_word_splits(lexicon_df, num_shards)
        lexicon_bc = spark.sparkContext.broadcast(tuple(Lexicon.of(lexicon_df)))
        counts_df = _write_and_reload(
            count_ngrams(texts, lexicon_bc, width, hot_word_splits, num_shards),
            f"{path}/counts/order={width}",
        )
        lexicon_bc.destroy()
        bigrams_df = counts_df.select("shard", "w0", "w1", "count").mapInArrow(
            partial(_count_pairs, len(hot_word_splits)),
            "shard long, w0 long, w1 long, count long",
        )
        bigrams_df = _write_and_reload(bigrams_df, f"{scratch.path}/pairs")
        unigrams_df = _write_and_reload(
            bigrams_df.groupBy("w1").agg(F.sum("count")).toDF("w0", "count"),
            f"{path}/words",
        )

        count_of_counts = _count_of_counts_by_order(
            unigrams_df, counts_df, order, max_discounted + 1
        )
        discounts = [
            good_turing_discounts(histogram, max_discounted)
            for histogram in count_of_counts
        ]
        num_tokens, vocab_size = unigrams_df.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()
        leftover_mass = sum(
            count_of_counts[0].get(count, 0) * count * (1 - ratio)
            for count, ratio in enumerate(discounts[0], 1)
        )
        total = num_tokens if leftover_mass else num_tokens + 1
        unknown_log_prob = math.log10((leftover_mass or 1) / total / unknown_words)
        model = KatzModel(
            path,
            order,
            num_tokens,
            vocab_size,
            unknown_log_prob,
            total,
            min_count,
            discounts,
            hot_word_splits,
            num_shards,
        )
        _write_shared_stats(model, bigrams_df, unigrams_df, f"{scratch.path}/shared")
    storage.write_state(spark, f"{path}/model.json", asdict(model))
    return model


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute the Good-Turing discount ratio (the fraction retained) for each count from 1 to ``max_discounted``.

    A count is left undiscounted if there are too few n-grams for an estimate between 0 and 1.
    """
    num_singletons = count_of_counts.get(1, 0)
    cutoff_ratio = (
        (max_discounted + 1)
        * count_of_counts.get(max_discounted + 1, 0)
        / num_singletons
        if num_singletons
        else 1.0
    )

    def compute_discount(count: int) -> float:
        if cutoff_ratio >= 1 or not count_of_counts.get(count):
            return 1.0
        ratio = (
            (count + 1)
            * count_of_counts.get(count + 1, 0)
            / (count * count_of_counts[count])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
        return ratio if 0 < ratio < 1 else 1.0

    return [compute_discount(count) for count in range(1, max_discounted + 1)]


def _ngram_width(order: int) -> int:
    """Return the n-gram width to count. Sharding requires at least three words, regardless of order."""
    return max(order, 3)


def _compute_hot_word_splits(lexicon_df: DataFrame, num_shards: int) -> list[int]:
    """Return the number of shards that the boundary token and each hot word are split across, by short id."""
    counts = np.sort(lexicon_df.select("count").toArrow()["count"].to_numpy())[::-1]
    splits = np.ceil(counts / counts.sum() / min(BUSY_SHARE, 0.5 / num_shards)).astype(
        np.int64
    )
    return [num_shards, *splits[splits > 1].tolist()]


def _count_pairs(
    busy_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram counts per shard. ``w0`` becomes a wildcard unless counts from other shards are needed."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        starts = run_starts(shard_ids)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            last_ids, prev_ids, counts = unpack_counts(batch.slice(start, length), 2)
            bigrams = sum_ngram_counts(
                [
                    np.where(
                        (last_ids >= HASHED_ID_FLAG) | (prev_ids < busy_words),
                        last_ids,
                        _ANY_WORD,
                    ),
                    prev_ids,
                ],
                counts,
            )
            yield pa.record_batch(
                [np.full(len(bigrams[0]), shard_ids[start]), *bigrams],
                ["shard", "w0", "w1", "count"],
            )


def _count_of_counts_by_order(
    unigrams_df: DataFrame, counts_df: DataFrame, order: int, max_count: int
) -> list[dict[int, int]]:
    """Return, for each order, the number of distinct n-grams with each count up to ``max_count``."""
    histogram_df = counts_df.select(inline("kinds")).union(
        unigrams_df.select(lit(1), "count", lit(1))
    )
    totals = (
        histogram_df.filter(col("count") <= max_count)
        .groupBy("order", "count")
        .agg(F.sum("kinds"))
        .collect()
    )
    return [
        {
            count: num_ngrams
            for ngram_order, count, num_ngrams in totals
            if ngram_order == n
        }
        for n in range(1, order + 1)
    ]


def _write_shared_stats(
    model: KatzModel, bigrams_df: DataFrame, unigrams_df: DataFrame, scratch_path: str
) -> None:
    """Write the cross-shard aggregates: counts of rare last words, and hot words' bigram counts and backoff weights.

    A frequent word ends only about one row per hot word split, so it does not skew the join.
    """
    joined_df = bigrams_df.filter(col("w0") != _ANY_WORD).join(
        unigrams_df.toDF("w0", "word_count").hint("shuffle_hash"), "w0"
    )
    joined_df = _write_and_reload(
        joined_df.withColumn(
            "pair_count", F.sum("count").over(Window.partitionBy("w0", "w1"))
        ),
        scratch_path,
    )
    is_hot = model.is_busy(col("w1"))
    _write_and_reload(
        pack_counts_table(
            joined_df.filter(~is_hot).select("shard", "w0", "word_count")
        ),
        f"{model.path}/counts/order=1",
    )
    _write_and_reload(
        pack_counts_table(
            joined_df.filter(is_hot).select("shard", "w0", "w1", "pair_count")
        ),
        f"{model.path}/counts/order=2",
    )

    is_stored = col("pair_count") >= model.min_count
    row_weight = col("count") / col("pair_count")
    discounts = model.discounts[1] if model.order > 1 else []
    leftover_mass = F.sum(
        row_weight
        * when(is_stored, _given_up("pair_count", discounts)).otherwise(
            col("pair_count")
        )
    )
    lower_order_mass = F.sum(
        when(is_stored, row_weight * _word_prob("word_count", model)).otherwise(0.0)
    )
    total = F.sum("count") + (leftover_mass == 0).cast("long")
    backoff = log10(
        when(leftover_mass == 0, 1.0).otherwise(leftover_mass)
        / total
        / (1 - lower_order_mass)
    )
    _write_and_reload(
        joined_df.filter(is_hot)
        .groupBy("w1")
        .agg(total.alias("total"), backoff.alias("backoff")),
        f"{model.path}/busy",
    )


def _given_up(count_col: str, discounts: Sequence[float]) -> Column:
    ratio = lit([*discounts, 1.0])[
        least(count_col, lit(len(discounts) + 1)).cast("int") - 1
    ]
    return col(count_col) * (1 - ratio)


def _word_prob(count_col: str, model: KatzModel) -> Column:
    return (
        col(count_col) - _given_up(count_col, model.discounts[0])
    ) / model.word_total


def _load_estimates(spark: SparkSession, model: KatzModel, order: int) -> DataFrame:
    """Load the n-grams of one order with their ``count``, ``log_prob``, context total and context backoff."""
    if not 1 <= order <= model.order:
        raise LookupError(f"the model has no n-grams of order {order}")
    schema = dict.fromkeys([*word_columns(order), "count", "context_total"], "long")
    schema |= {"log_prob": "double", "context_backoff": "double"}
    if order == 1:
        stats = lit(model.word_total), log10(_word_prob("count", model)), lit(0.0)
        return (
            spark.read.parquet(f"{model.path}/words")
            .select("w0", "count", *stats)
            .toDF(*schema)
        )
    shared_stats_bc = spark.sparkContext.broadcast(model.common_words(spark))

    def estimate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for estimates in Shard(
            pa.Table.from_batches(batches), model, shared_stats_bc.value
        ).estimates():
            if len(estimates.words) == order:
                total, backoff = take_rows(
                    [estimates.contexts.total, estimates.contexts.backoff],
                    estimates.context,
                )
                stats = (
                    estimates.counts,
                    total.astype(np.int64),
                    np.log10(estimates.prob),
                    backoff,
                )
                yield pa.record_batch([*estimates.words, *stats], list(schema))

    return (
        model.counts(spark)
        .groupBy("shard")
        .applyInArrow(estimate_shard, ", ".join(map(" ".join, schema.items())))
    )


def _build_lexicon(
    texts: DataFrame, corpus_bytes: int, max_words: int, scratch_path: str, path: str
) -> DataFrame:
    """Write a sample's top words, using the lowest power-of-two count threshold that keeps at most ``max_words``."""
    counts_df = _write_and_reload(
        count_words(
            texts.sample(min(1.0, LEXICON_SAMPLE_BYTES / corpus_bytes), seed=0)
        ),
        scratch_path,
    )
    bit_length = F.length(F.bin("count"))
    histogram = counts_df.groupBy(bit_length).agg(F.count("*")).collect()
    excluded_bit_lengths = [
        min_bits
        for min_bits, _ in histogram
        if sum(num_words for bits, num_words in histogram if bits >= min_bits)
        > max_words
    ]
    return _write_and_reload(
        counts_df.filter(bit_length > max(excluded_bit_lengths, default=0)), path
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    # Most columns have high cardinality, so dictionary encoding would be wasted work.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.compression.codec.zstd.level": "1",
    }
    rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so that Spark deletes each step's shuffle files once its table is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
