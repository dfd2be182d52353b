"""Deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run starting at a given line that is long enough to be removed. Its fingerprint is its
minimum line hash. Two copies of a removable run contain the same windows, so they always share a fingerprint.

Positions that share a fingerprint are then extended in both directions: back to the start of a window that selected
them, and forward to its end and line by line beyond. A frequent line has too many positions for pairwise comparison,
so positions are grouped by extension, and all but the earliest in each group are duplicates. Extensions of a few
lines are sufficient, because overlapping matches together cover the longest duplicate runs.

Boilerplate can be shorter than any window and may never be selected as a fingerprint. It is detected separately,
from the document frequency of each line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from loadlens.functions.expressions import evaluate_once
from loadlens.llm.corpus import document_key, to_keyed_rows, index_array, text_or_empty
from loadlens.operators.skew import with_group_summary
from loadlens.storage import materialize, create_scratch_folder, write_and_read


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Return ``row`` (a struct of all input columns), the deduplicated ``text`` and ``removed_lines`` per input row.

    A run of at least ``min_lines`` lines, or a shorter run with at least ``min_words`` words in total, is removed if
    the same run starts earlier: in a document with a smaller id (nulls last) or earlier in the same document.
    The first occurrence of a line is therefore always kept. ``removed_lines`` holds zero-based line numbers.

    If ``min_documents`` is set, a line that appears in at least that many documents is also removed regardless of
    length, except for its first occurrence.

    Lines are compared by 64-bit hash after whitespace normalization. Blank lines neither count toward nor interrupt
    a run, and are removed only inside a duplicate run. Null and empty texts are unchanged. Rows with the same
    id and text are treated as one document and get the same result. An empty corpus returns no rows.
    """
    if (
        min_lines < 1
        or min_words < 1
        or (min_documents is not None and min_documents < 1)
    ):
        raise ValueError("min_lines, min_words and min_documents must be positive")
    with create_scratch_folder(docs.sparkSession, "fingerprints") as scratch:
        lines_df = write_and_read(_extract_lines(docs), f"{scratch.path}/lines")
        fingerprints_df = write_and_read(
            _select_fingerprints(lines_df, min_lines, min_words), f"{scratch.path}/all"
        )
        extensions_df = write_and_read(
            _extend_matches(fingerprints_df, min_lines), f"{scratch.path}/shared"
        )
        duplicates_df = _find_duplicate_runs(extensions_df)
        if min_documents is not None:
            frequent_hashes_df = write_and_read(
                _find_frequent_hashes(lines_df, min_documents),
                f"{scratch.path}/frequent",
            )
            occurrences_df = write_and_read(
                _find_line_occurrences(lines_df, frequent_hashes_df),
                f"{scratch.path}/places",
            )
            duplicates_df = duplicates_df.unionByName(
                _find_duplicate_boilerplate(occurrences_df, min_documents)
            )
        removals_df = materialize(_collect_removed_lines(duplicates_df))

    # Removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    joined_df = to_keyed_rows(docs).join(
        removals_df.hint("shuffle_hash"), "doc", "left"
    )
    return joined_df.select(
        "row",
        when(col("removed").isNull(), col("row.text"))
        .otherwise(_remove_lines(col("row.text"), col("removed")))
        .alias("text"),
        coalesce("removed", array().cast("array<int>")).alias("removed_lines"),
    )


def winnow(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return ``doc``, ``position`` and ``fingerprint`` for each line selected as the minimum of a window.

    ``before`` and ``after`` hold the neighbouring lines' hashes, and ``onward`` the line numbers starting at this line.
    ``reaches`` lists each window that selected it: its extent ``back`` and ``forward``, and its ``first`` line number.
    """
    return _select_fingerprints(_extract_lines(docs), min_lines, min_words)


def _extract_lines(docs: DataFrame) -> DataFrame:
    """Return each ``doc`` with the ``hashes``, line ``numbers`` and word counts (``words``) of its non-blank lines."""
    hashed_df = docs.select(document_key(), _hash_lines(text_or_empty()).alias("lines"))
    return hashed_df.select("doc", "lines.hash", "lines.number", "lines.words").toDF(
        "doc", "hashes", "numbers", "words"
    )


def _select_fingerprints(
    lines_df: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    hashes = col("hashes")
    line_numbers = col("numbers")
    windows_df = lines_df.withColumn(
        "windows",
        transform(
            hashes, lambda _, start: _winnowing_window(start, min_lines, min_words)
        ),
    )

    def build_fingerprint(pos: Column) -> Column:
        def get_window_extent(window: Column) -> Column:
            offsets = (pos - window["start"]).alias("back"), (
                window["last"] - pos
            ).alias("forward")
            return struct(*offsets, line_numbers[window["start"]].alias("first"))

        lookback = least(pos, lit(min_lines - 1))
        matching_windows = F.filter(
            F.slice("windows", pos - lookback + 1, lookback + 1),
            lambda window: window["minimum"] == pos,
        )
        return struct(
            pos.alias("position"),
            hashes[pos].alias("fingerprint"),
            F.slice(hashes, pos - lookback + 1, lookback).alias("before"),
            F.slice(hashes, pos + 2, _max_extension_lines(min_lines) - 1).alias(
                "after"
            ),
            F.slice(line_numbers, pos + 1, _max_extension_lines(min_lines)).alias(
                "onward"
            ),
            transform(matching_windows, get_window_extent).alias("reaches"),
        )

    min_positions = array_distinct(array_compact(col("windows.minimum")))
    # Use inline_outer so the optimizer does not recompute the whole array just to check whether it is empty.
    return windows_df.select(
        "doc", inline_outer(transform(min_positions, build_fingerprint))
    ).filter(col("position").isNotNull())


def _hash_lines(text: Column) -> Column:
    """Return an array with the ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def normalize_spaces(line: Column) -> Column:
        return trim(
            when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(line)
        )

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        line_struct = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return when(line != "", line_struct)

    normalized_text = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return array_compact(
        transform(
            transform(split(normalized_text, "\n"), normalize_spaces), build_line_struct
        )
    )


def _winnowing_window(start: Column, min_lines: int, min_words: int) -> Column:
    """Return the window at ``start`` with its ``last`` line and first ``minimum``, or null if too little text remains."""

    def extend_window(window: Column, word_count: Column) -> Column:
        extended = struct(
            (window["size"] + 1).alias("size"),
            (window["words"] + word_count).alias("words"),
        )
        return when(window["words"] >= min_words, window).otherwise(extended)

    def finalize_window(window: Column) -> Column:
        hashes = F.slice("hashes", start + 1, window["size"])
        min_pos = (start + array_position(hashes, array_min(hashes)) - 1).cast("int")
        bounds = struct(
            start.alias("start"),
            (start + window["size"] - 1).alias("last"),
            min_pos.alias("minimum"),
        )
        return when(
            (window["size"] == min_lines) | (window["words"] >= min_words), bounds
        )

    empty_window = struct(lit(0).alias("size"), lit(0).alias("words"))
    return aggregate(
        F.slice("words", start + 1, min_lines),
        empty_window,
        extend_window,
        finalize_window,
    )


def _max_extension_lines(min_lines: int) -> int:
    """Return the maximum extension length. At least two lines are needed to cover the blank lines between them."""
    return max(min_lines, 2)


def _extend_matches(fingerprints_df: DataFrame, min_lines: int) -> DataFrame:
    """Return one row per extension of each position whose fingerprint occurs more than once."""
    matches_df = with_group_summary(
        fingerprints_df,
        ["fingerprint"],
        count("*").alias("occurrences"),
        spread_by=["doc", "position"],
        having=col("occurrences") > 1,
    )
    back, forward = col("back"), col("forward")
    extension_hash = xxhash64(
        F.slice(reverse("before"), 1, back), back, F.slice("after", 1, forward)
    )
    max_forward = least(size("after"), _max_extension_lines(min_lines) - 1 - back)
    runs_df = matches_df.select("*", inline("reaches")).withColumn(
        "forward", explode(sequence(forward, max_forward))
    )
    last_line = col("onward")[forward].alias("last")
    return runs_df.select(
        "doc", "fingerprint", extension_hash.alias("extension"), "first", last_line
    )


def _find_duplicate_runs(extensions_df: DataFrame) -> DataFrame:
    """Return ``doc`` and the ``first`` and ``last`` line of each extension that also occurs at an earlier position."""
    position = struct("doc", "first")
    earliest = F.min(position).alias("earliest")
    matches_df = with_group_summary(
        extensions_df,
        ["fingerprint", "extension"],
        earliest,
        spread_by=["doc", "first"],
    )
    return matches_df.filter(position != col("earliest")).select("doc", "first", "last")


def _find_frequent_hashes(lines_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``hash`` of each line that appears in at least ``min_rows`` rows."""
    counts_df = (
        lines_df.select(explode(array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    return counts_df.filter(col("count") >= min_rows).select("hash")


def _find_line_occurrences(lines_df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Return the ``hash``, ``doc`` and ``number`` of every line whose hash is in ``hashes_df``."""
    occurrences_df = lines_df.select(
        "doc", inline(arrays_zip("hashes", "numbers"))
    ).toDF("doc", "hash", "number")
    return occurrences_df.join(hashes_df, "hash", "left_semi")


def _find_duplicate_boilerplate(
    occurrences_df: DataFrame, min_documents: int
) -> DataFrame:
    """Return all but the first occurrence of each line in at least ``min_documents`` documents, as one-line runs."""
    doc_lines_df = occurrences_df.groupBy("doc", "hash").agg(
        collect_set("number").alias("numbers")
    )
    boilerplate_df = with_group_summary(
        doc_lines_df,
        ["hash"],
        count("*").alias("documents"),
        F.min(struct("doc", array_min("numbers").alias("first"))).alias("earliest"),
        spread_by=["doc"],
        having=col("documents") >= min_documents,
    )
    duplicates_df = boilerplate_df.withColumn("first", explode("numbers")).filter(
        struct("doc", "first") != col("earliest")
    )
    return duplicates_df.select("doc", "first", col("first").alias("last"))


def _collect_removed_lines(duplicates_df: DataFrame) -> DataFrame:
    line_numbers_df = duplicates_df.select(
        "doc", explode(sequence("first", "last")).alias("number")
    )
    return line_numbers_df.groupBy("doc").agg(
        sort_array(collect_set("number")).alias("removed")
    )


def _remove_lines(text: Column, removed_line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            index_array(size(lines)), removed_line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )

    return evaluate_once(split(text, "\n"), join_remaining_lines)
