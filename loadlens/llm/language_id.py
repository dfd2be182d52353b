"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language has a Zstandard raw-content dictionary built from its words with the highest document frequency.
A text is compressed with every dictionary. The smallest output determines the language, and the margin over the
second smallest is the confidence.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from loadlens.llm.corpus import map_values

UNDETERMINED = "und"
# Compress in blocks. Otherwise a long text would soon back-reference only itself instead of the dictionary.
BLOCK_BYTES = 2048
# Zstandard leaves very short inputs uncompressed, regardless of the dictionary, unless they have compressible padding.
PADDING = b" " * 32
# Scripts without spaces produce very long "words", which are split into dictionary entries of this many characters.
MAX_ENTRY_LENGTH = 24
VOCABULARY_BUCKETS = 64

_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_ENTRY = re.compile(f"[^ ]{{1,{MAX_ENTRY_LENGTH}}}")


def _normalize_text(text: str | None) -> bytes:
    """Return the lowercased words without ASCII digits or punctuation, or empty bytes if there are no letters."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split())


def _distinct_entries(text: str | None) -> tuple[list[str]]:
    return (list(dict.fromkeys(_ENTRY.findall(_normalize_text(text).decode()))),)


def train_dictionaries(
    labeled_df: DataFrame,
    dictionary_bytes: int = 1 << 16,
    sample_docs: int = 5_000,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Train a dictionary of at most ``dictionary_bytes`` for each ``lang`` in ``labeled_df``, using only ``text``.

    Each language is trained on a hash-based sample of whole texts, with an expected size of at most ``sample_docs``.
    Texts are deduplicated. Rows with a null language or no letters are ignored, and empty input yields no
    dictionaries. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    labeled_df = labeled_df.filter(col("lang").isNotNull()).select("lang", "text")
    doc_counts = dict(
        labeled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"found more than {max_languages} languages")
    if not doc_counts:
        return {}

    sample_rates = map_from_arrays(
        lit(list(doc_counts)),
        lit([sample_docs / count for count in doc_counts.values()]),
    )
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    sample_df = labeled_df.filter(hash_fraction < sample_rates[col("lang")]).distinct()
    entries_df = map_values(
        sample_df, "text", lambda: _distinct_entries, "words array<string>"
    )
    counts_df = (
        entries_df.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    # Give each hash bucket an equal share of the dictionary, so no single task sorts a language's whole vocabulary.
    bucket_window = Window.partitionBy(
        "lang", pmod(xxhash64("word"), lit(VOCABULARY_BUCKETS))
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        bucket_window.orderBy(desc("count"), "word")
    )
    top_words_df = counts_df.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= dictionary_bytes // VOCABULARY_BUCKETS
    )
    # Put the most frequent words last, where back-reference offsets are smallest.
    content = array_join(sort_array(collect_list(struct("count", "word")))["word"], " ")
    return {
        lang: f"{words} ".encode()
        for lang, words in top_words_df.groupBy("lang").agg(content).collect()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    level: int = 5,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``row`` (a struct of the ``carry`` columns), ``lang_pred``, ``margin`` and ``rejected`` per input row.

    ``margin``, from 0 to 1, is the fraction of bytes that the best dictionary saves over the second best. A text
    below ``min_margin`` is flagged as rejected but keeps its prediction. Ties are broken by how much of the text's
    vocabulary each dictionary contains, then alphabetically by language. With a single dictionary the margin is 1.

    Null texts and texts without letters are labeled ``und`` and rejected, as are all texts if there are no
    dictionaries. The prediction depends only on the full text, so duplicate rows get the same result. An empty
    corpus returns no rows.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    input_df = docs.select(struct(*carry).alias("row"), "text")
    predictions_df = map_values(
        input_df,
        "text",
        lambda: _build_classifier(dictionaries_bc.value, level),
        "lang_pred string, margin double",
    )
    return predictions_df.withColumn(
        "rejected", (col("lang_pred") == UNDETERMINED) | (col("margin") < min_margin)
    )


def _build_classifier(
    dictionaries: Mapping[str, bytes], level: int
) -> Callable[[str | None], tuple[str, float]]:
    compressors = {
        lang: _build_compressor(content, level)
        for lang, content in dictionaries.items()
    }

    def classify(text: str | None) -> tuple[str, float]:
        if not (normalized := _normalize_text(text)) or not compressors:
            return UNDETERMINED, 0.0
        padded = b" " + normalized + PADDING
        blocks = [
            padded[start : start + BLOCK_BYTES]
            for start in range(0, len(padded), BLOCK_BYTES)
        ]
        compressed_sizes = {
            lang: sum(map(len, map(compress, blocks)))
            for lang, compress in compressors.items()
        }
        smallest, second_smallest = sorted([*compressed_sizes.values(), math.inf])[:2]
        best_langs = sorted(
            lang for lang, size in compressed_sizes.items() if size == smallest
        )
        if len(best_langs) > 1:
            # Back-references to very short words save no bytes, so break ties by dictionary membership.
            entries = {b" %b " % word for word in normalized.split()}
            best_langs.sort(
                key=lambda lang: -sum(
                    len(entry) for entry in entries if entry in dictionaries[lang]
                )
            )
        return best_langs[0], 1 - smallest / second_smallest

    return classify


def _build_compressor(content: bytes, level: int) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False
    ).compress
