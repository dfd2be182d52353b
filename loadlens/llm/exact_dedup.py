"""Exact deduplication: group by a 128-bit hash of the content, then compare the bytes within each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    struct,
    unhex,
    when,
)

from loadlens.llm.corpus import document_key, doc_id_from_key, text_or_empty
from loadlens.operators.skew import with_group_summary
from loadlens.storage import materialize

WHITESPACE = " \t\n\x0b\x0c\r"


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace so that texts differing only in line wrapping compare equal."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def hash_128(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Crafted collisions are harmless because matches are verified byte for byte."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    preference: Column | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Return ``row`` (a struct of the ``carry`` columns), ``keep_id``, ``group_size`` and ``kept`` for every input row.

    Rows are duplicates if their ``content`` (the text by default) is byte-identical; null is treated as empty.
    Exactly one row per group is kept, even if entire rows are identical: the one with the lowest ``preference``,
    with ties broken by smallest ID, nulls last. Empty input returns no rows.

    Rows are first counted by hash. Only those with a shared hash retain their bytes and are regrouped by them to
    resolve hash collisions. Both steps spread large duplicate groups across many tasks to avoid skew.
    """
    content = text_or_empty() if content is None else coalesce(content, lit(""))
    hashed_df = docs.select(
        document_key(),
        struct(*carry).alias("row"),
        (lit(0) if preference is None else preference).alias("preference"),
        content.cast("binary").alias("bytes"),
    ).withColumn("hash", content_hash(col("bytes")))
    hashed_df = with_group_summary(
        hashed_df, ["hash"], (count("*") > 1).alias("shared"), spread_by=["doc"]
    )
    # The serial number distinguishes identical rows. Materialize it so that every downstream read sees the same value.
    hashed_df = materialize(
        hashed_df.withColumns(
            {
                "bytes": when(col("shared"), col("bytes")),
                "serial": monotonically_increasing_id(),
            }
        )
    )

    sort_key = struct("preference", "doc", "serial")
    verified_df = with_group_summary(
        hashed_df.filter("shared"),
        ["hash", "bytes"],
        F.min(sort_key).alias("best"),
        count("*").alias("group_size"),
        spread_by=["serial"],
    )
    unique_df = hashed_df.filter(~col("shared")).withColumns(
        {"best": sort_key, "group_size": lit(1).cast("long")}
    )
    return verified_df.unionByName(unique_df).select(
        "row",
        doc_id_from_key("best.doc").alias("keep_id"),
        "group_size",
        (col("serial") == col("best.serial")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Deduplicate ``docs`` using ``mark_exact_duplicates``, preserving all columns."""
    return (
        mark_exact_duplicates(docs, content, preference, carry=["*"])
        .filter("kept")
        .select("row.*")
    )
