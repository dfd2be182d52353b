"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loadlens.llm import bpe, decontamination, language_id, line_dedup, simhash
from loadlens.llm.corpus import read_benchmark, read_documents
from loadlens.llm.queries import (
    BOILERPLATE_DOCS,
    BPE_TOKENIZER,
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    get_tokenizer_path,
)
from loadlens.storage import create_scratch_folder, write_and_read


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages."""
    classified_df = language_id.identify_language(
        docs, language_id.train_dictionaries(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and boilerplate, update ``n_chars``, and drop documents that become blank."""
    cleaned_df = line_dedup.remove_repeated_runs(docs, min_documents=BOILERPLATE_DOCS)
    has_removed_lines = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(has_removed_lines, length("text")).otherwise(col("row.n_chars")),
        )
    return (
        cleaned_df.filter(~has_removed_lines | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, either verbatim or with different values."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``n_tokens``, the packed ``token_ids`` and the decoded text."""
    tokens_df = bpe.encode_and_decode(
        docs, get_tokenizer_path(BPE_TOKENIZER), restore_bytes=True
    )
    return tokens_df.select(
        "doc_id",
        bpe.token_count(col("token_ids")).alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared scratch storage, so losing an executor recomputes only part of
    one stage. A checkpoint is deleted as soon as the next one is fully written.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = create_scratch_folder(spark, name)
        docs = write_and_read(stage(spark, docs, sf_dir), f"{checkpoint.path}/rows")
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs
