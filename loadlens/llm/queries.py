"""Predefined queries, each applying one corpus operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from loadlens.llm import (
    bpe,
    decontamination,
    exact_dedup,
    katz,
    language_id,
    line_dedup,
    lm_scoring,
    pii,
    sharding,
    simhash,
    token_counts,
)
from loadlens.llm.corpus import read_benchmark, read_documents, text_or_empty
from loadlens.llm.pii_labelers import BASE_KINDS, KINDS

SHARDS = 8
# Lines that appear in at least this many documents are treated as boilerplate.
BOILERPLATE_DOCS = 20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM grouped
"""


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(num_folds: int, id_col: str = "doc_id") -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``. Documents with a null id are never held out."""
    return (
        (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(2).alias("held_out")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs and boilerplate, returning each document's cleaned text and removed lines."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated_df = line_dedup.remove_repeated_runs(
        docs, min_documents=BOILERPLATE_DOCS
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated_df.select("row.doc_id", "text", n_removed, "removed_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    dictionaries = language_id.train_dictionaries(docs.filter(~_is_held_out(4)))
    return language_id.identify_language(docs, dictionaries, carry=["doc_id"]).select(
        "row.doc_id",
        _is_held_out(4, "row.doc_id"),
        "lang_pred",
        col("margin").alias("score"),
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark items in each document, whether verbatim or with substituted values."""
    return decontamination.mark_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities under a Katz model and a unigram baseline trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    model = katz.train(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores_df = lm_scoring.score(docs, model)
    return scores_df.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace. Each group keeps its longest document, with ties broken by id."""
    normalized_text = exact_dedup.remove_whitespace(text_or_empty())
    marked_df = exact_dedup.mark_exact_duplicates(
        read_documents(spark, data_dir),
        normalized_text,
        preference=-length(text_or_empty()),
        carry=["doc_id", sha2(normalized_text, 256).alias("text_sha256")],
    )
    return marked_df.select(
        "row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a checksum of the ``certain`` spans."""

    def filter_by_kind(spans: Column, kind: Column) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = flatten(
            transform(lit(list(KINDS)), lambda kind: filter_by_kind(spans, kind))
        )
        return array_join(
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(
        read_documents(spark, data_dir), carry=["doc_id"]
    ).select(
        "row.doc_id",
        *(
            size(filter_by_kind(certain_spans, lit(kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using a SentencePiece model's pieces and scores as a unigram vocabulary."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), vocabulary)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned if one more were added.

    ``size`` is the text's byte length plus a separator. ``law`` is always ``key``: the shard depends only on the
    document id and the shard count.
    """
    records_df = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    scaled_out_shard = sharding.select_shard(
        col("row.doc_id"), sharding.equal_shard_weights(SHARDS + 1)
    )
    sharded_df = sharding.assign_shards(
        records_df, sharding.equal_shard_weights(SHARDS)
    )
    return sharded_df.select(
        "row.*",
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded text."""
    tokens_df = bpe.encode_and_decode(
        read_documents(spark, data_dir),
        get_tokenizer_path(BPE_TOKENIZER, tokenizer_dir),
    )
    return tokens_df.select(
        "doc_id",
        bpe.token_count(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
