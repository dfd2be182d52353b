"""Benchmark decontamination that also detects questions whose numbers, names or units were changed.

Documents and benchmark items are converted to templates that replace these values with typed slots:

    Tom walks 12 km, then Tom rests.   ->   <name> walks <num> <unit> then <name> rests

Sliding windows of template tokens are joined on their hash. Matches for the same item and offset form a segment,
and segments at nearby offsets form a passage, which allows insertions and deletions between them. A passage is a
leak if it is long enough and its slot substitutions are consistent, e.g. every Tom is replaced by the same name.

Consecutive capitalised words may be a single name (Mary Jane) or not (Then Tom), so they are matched both as one
slot and as separate slots.

A common phrase can occur in thousands of items and millions of documents. To avoid a join explosion, each item's
most frequent span that is too short to be a leak is compared only where another window of the item has matched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadlens.llm.corpus import document_key, to_keyed_rows, index_array, text_or_empty
from loadlens.operators.skew import with_group_summary
from loadlens.storage import materialize

NAME, NUMBER, UNIT = "<name>", "<num>", "<unit>"

# Units of length, mass, volume, time, speed, energy, money and proportion. Treated as slots only after a number.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile
    mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre cup pint quart gallon
    second minute hour day week month year
    mph kph watt kw kwh mwh joule calorie
    cent dollar euro yen rupee usd eur
    percent degree
""".split()

# Broadcast threshold for the estimated index size. Larger indexes use a shuffle join.
BROADCAST_BYTES = 64 << 20
# Maximum number of tokens inserted or deleted at a single position in a passage.
MAX_SHIFT = 8

# A combining mark, so words joined with it remain a single token.
_JOINER = "\N{COMBINING GRAPHEME JOINER}"
_NAME_BEFORE_NAME = (
    r"(\p{Lu}(?<![\p{L}\p{M}]\p{Lu})\p{Ll}[\p{L}\p{M}]*+)(?:[\s\h]++|-)(?=\p{Lu}\p{Ll})"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_words: int = 5,
    min_consistency: float = 0.8,
    broadcast_bytes: int = BROADCAST_BYTES,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return one row per document passage that leaks an item from ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc`` (document key), ``item_id``, ``start`` (token offset in the document), ``tokens``
    (matched token count), ``changed_slots`` and ``consistency`` (fraction of non-conflicting slots). A passage
    must match ``min_tokens`` tokens, or all of a shorter item. If slots were changed, it must also have
    ``min_words`` non-slot words and meet ``min_consistency``. Case and punctuation are ignored. Each segment of a
    passage has at least ``window`` tokens, and the offsets of adjacent segments differ by at most ``max_shift``.

    Items with fewer than ``min_words`` tokens, including null and empty ones, are too short to indicate a leak and
    never match. Duplicate items and documents count once. Returns no rows if either input is empty.
    """
    index, widths = _build_benchmark_index(
        benchmark, window, min_words, min_tokens, broadcast_bytes
    )
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    windows = _build_windows(texts, widths).unionByName(
        _build_long_name_windows(texts, widths)
    )
    segments = _assign_passages(
        _group_matches_by_offset(_match_windows(windows, index, max_shift)), max_shift
    )
    # Also score segments individually, so conflicting slot values in neighbouring segments cannot mask a leak.
    standalone_segments = segments.filter(~col("long_names")).select(
        "doc", "item", "passage", "pairs"
    )
    passages = _compute_passage_metrics(
        _merge_passage_pairs(segments).unionByName(standalone_segments)
    )

    meets_min_length = col("tokens") >= least(lit(min_tokens), col("item.tokens"))
    is_template_match = (col("words") >= min_words) & (
        col("consistency") >= min_consistency
    )
    leaks = passages.filter(
        meets_min_length & ((col("changed_slots") == 0) | is_template_match)
    )
    best_match = F.max(struct("tokens", "consistency", "start", "changed_slots")).alias(
        "best"
    )
    # Several variants of an item can match the same passage, so keep only the best match.
    leaks = leaks.groupBy("doc", col("item.id").alias("item_id"), "passage").agg(
        best_match
    )
    return leaks.select(
        "doc",
        "item_id",
        "best.tokens",
        "best.start",
        "best.changed_slots",
        "best.consistency",
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``leaked_tokens`` and ``leaks`` for every input row.

    ``options`` are passed to ``find_leaks``. Null and empty texts are never flagged. Each row is evaluated on its
    own text, even when IDs are null or duplicated.
    """
    leak = struct("start", "item_id", "tokens", "changed_slots", "consistency")
    leaks_by_doc = (
        find_leaks(docs, benchmark, **options)
        .groupBy("doc")
        .agg(
            F.sum("tokens").alias("leaked_tokens"),
            sort_array(collect_list(leak)).alias("leaks"),
        )
    )
    return (
        docs.select("doc_id", document_key())
        .join(leaks_by_doc, "doc", "left")
        .select(
            "doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaked_tokens", lit(0)).alias("leaked_tokens"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, **options).select("doc").distinct()
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "doc", "left_anti").select("row.*")
    )


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with two equal-length arrays: ``values`` (case-folded tokens) and ``template``.

    Any word that starts with an uppercase letter followed by lowercase is treated as a name. This includes the
    first word of a sentence, where names are indistinguishable from other words.
    """
    text = regexp_replace("text", "[0-9]++(?:[.,][0-9]++)*+", " $0 ")
    text = regexp_replace(text, r"[^ 0-9\p{L}\p{M}](?![0-9])", " ")
    df = df.withColumn("text", text)

    template = regexp_replace("text", "[0-9][^ ]*+", NUMBER)
    template = regexp_replace(
        template, f"{NUMBER} ++(?i:(?:{'|'.join(UNITS)})s?)(?![^ ])", f"{NUMBER} {UNIT}"
    )
    template = regexp_replace(template, r"\p{Lu}(?<![^ ]\p{Lu})\p{Ll}[^ ]*+", NAME)
    token_columns = {
        "values": _tokens(_fold_case(col("text"))),
        "template": _tokens(_fold_case(template)),
    }
    return df.withColumns(token_columns).drop("text")


def _fold_case(text: Column) -> Column:
    return replace(lower(text), lit("ß"), lit("ss"))


def _tokens(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _join_names(text: Column) -> Column:
    return regexp_replace(
        replace(text, lit(_JOINER)), _NAME_BEFORE_NAME, f"$1{_JOINER}"
    )


def _build_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``text`` into sliding windows, with their token positions in ``at``."""
    windows = _explode_sliding_windows(with_template(df), widths)
    return windows.withColumn("at", sequence("start", col("start") + col("width") - 1))


def _build_long_name_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Build additional windows that treat each multi-word name as one slot. Positions still count every word."""
    text = col("text")
    df = with_template(
        df.filter(text.rlike(_NAME_BEFORE_NAME)).withColumn("text", _join_names(text))
    )
    words = split(
        replace(concat_ws(" ", "values", lit("")), lit(_JOINER), lit(f" {_JOINER}")),
        " ",
    )
    # The starting word index of each token, followed by the end-of-text index.
    bounds = array_compact(
        transform(words, lambda word, i: when(~word.startswith(_JOINER), i))
    )
    pos = col("at")
    start = col("start")
    width = col("width")
    windows = _explode_sliding_windows(df.withColumn("at", bounds), widths).filter(
        pos[start + width] - pos[start] > width
    )
    return windows.withColumns(
        {"start": pos[start], "at": F.slice(pos, start + 1, width)}
    )


def _explode_sliding_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode templates into windows: ``start``, ``width``, ``hash``, ``template``, ``values`` and ``length``."""
    df = df.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    df = df.withColumn(
        "start", explode(index_array(size("template") - col("width") + 1))
    )
    template, values = (
        F.slice(name, col("start") + 1, col("width")) for name in ("template", "values")
    )
    # Slots sort before words. A slot-only window would match any table of numbers, so require an exact value match.
    only_slots = _is_slot(array_max(template))
    window_hash = when(only_slots, xxhash64(values)).otherwise(xxhash64(template))
    return df.withColumns(
        {
            "hash": window_hash,
            "length": size("template"),
            "template": template,
            "values": values,
        }
    )


def _build_benchmark_index(
    benchmark: DataFrame,
    window: int,
    min_width: int,
    min_tokens: int,
    broadcast_bytes: int,
) -> tuple[DataFrame, list[int]]:
    """Return the index of item windows and their widths. Items shorter than ``window`` get one narrower window.

    Each item is also indexed in two variants: lowercased (without name slots) to match lowercased copies, and
    with each multi-word name collapsed into one slot.
    """
    text = text_or_empty()
    variants = array_distinct(array(text, lower(text), _join_names(text)))
    exploded_variants = posexplode(variants).alias("spelling", "spelled")
    items = benchmark.select(
        "item_id", xxhash64("text").alias("text_hash"), exploded_variants
    ).distinct()
    windows = _build_windows(
        items.withColumnRenamed("spelled", "text"),
        range(min(min_width, window), window + 1),
    )
    item = struct(
        col("item_id").alias("id"),
        "text_hash",
        "spelling",
        col("length").alias("tokens"),
    )
    index = windows.filter(col("width") == least("length", lit(window))).select(
        item.alias("item"),
        "hash",
        col("start").alias("item_start"),
        col("template").alias("item_template"),
        col("values").alias("item_values"),
    )
    index = materialize(_flag_common_phrases(index, min_tokens))
    # Estimate the in-memory row size: text bytes, up to 16 extra bytes per string and under 200 for everything else.
    strings = concat("item_template", "item_values")
    row_bytes = octet_length(array_join(strings, "")) + 16 * size(strings) + 200
    index_bytes, widths = index.agg(
        F.sum(row_bytes), collect_set(size("item_values"))
    ).first()
    return broadcast(index) if (index_bytes or 0) <= broadcast_bytes else index, sorted(
        widths
    )


def _flag_common_phrases(index: DataFrame, min_tokens: int) -> DataFrame:
    """Add a ``stock`` flag for windows in each item's most frequent span that is one token too short to be a leak."""
    index = with_group_summary(
        index, ["hash"], count("*").alias("holders"), spread_by=["item", "item_start"]
    )
    item_window = Window.partitionBy("item")
    forward_counts = collect_list("holders").over(
        item_window.orderBy("item_start").rowsBetween(0, min_tokens)
    )
    n_windows = greatest(
        least("item.tokens", lit(min_tokens)) - size("item_values"), lit(0)
    )
    span_frequency = aggregate(
        F.slice("onward", 1, n_windows), lit(0).cast("long"), lambda acc, x: acc + x
    )
    span_start = F.max(struct("spread", "item_start")).over(item_window)["item_start"]
    return (
        index.withColumn("onward", forward_counts)
        .withColumn("spread", span_frequency)
        .withColumn("stock", (col("item_start") - span_start).between(0, n_windows - 1))
        .drop("holders", "onward", "spread")
    )


def _match_windows(
    windows: DataFrame, index: DataFrame, max_shift: int = MAX_SHIFT
) -> DataFrame:
    """Join document and item windows on hash. Common phrases match only near the ``offset`` of a distinctive match."""
    candidates = materialize(
        windows.join(index, "hash", "left_semi").select(
            "doc", "start", "at", "hash", "values"
        )
    )
    seed_matches = candidates.join(index.filter(~col("stock")), "hash")
    seed_matches = seed_matches.withColumn("offset", col("start") - col("item_start"))
    nearby_offset = explode(
        sequence(col("offset") - max_shift, col("offset") + max_shift)
    )
    offsets = (
        seed_matches.select("doc", "item", "offset")
        .distinct()
        .withColumn("offset", nearby_offset)
        .distinct()
    )
    probes = offsets.join(index.filter("stock"), "item")
    common_matches = probes.withColumn("start", col("offset") + col("item_start")).join(
        candidates, ["doc", "start", "hash"]
    )
    return seed_matches.unionByName(common_matches)


def _group_matches_by_offset(matches: DataFrame) -> DataFrame:
    """Collect aligned token ``pairs`` into segments by offset. Windows with ``long_names`` form separate segments."""

    def normalize_value(original: Column, value: Column) -> Column:
        # Treat a name as unchanged if it only gained words, as in Tom Smith or Then Tom.
        padded_value, padded_original = (
            concat(lit(_JOINER), name, lit(_JOINER)) for name in (value, original)
        )
        return when(padded_value.contains(padded_original), original).otherwise(value)

    aligned = arrays_zip(
        "at",
        sequence("item_start", col("item_start") + size("values") - 1).alias("item_at"),
        col("item_template").alias("token"),
        col("item_values").alias("original"),
        zip_with("item_values", "values", normalize_value).alias("found"),
    )
    has_long_names = array_join("values", "").contains(_JOINER).alias("long_names")
    pairs = matches.select(
        "doc", "item", "offset", has_long_names, explode(aligned).alias("pair")
    )
    # The number of pairs collected per segment is bounded by the item length.
    return pairs.groupBy("doc", "item", "offset", "long_names").agg(
        collect_set("pair").alias("pairs")
    )


def _assign_passages(segments: DataFrame, max_shift: int) -> DataFrame:
    """Add ``passage``, the first offset in a run of nearby offsets. A shift of a full item length starts a new run."""
    offset_window = Window.partitionBy("doc", "item.id", "item.text_hash").orderBy(
        "offset", "item.tokens"
    )
    shift = col("offset") - lag("offset").over(offset_window)
    is_passage_start = (
        shift.isNull() | (shift > max_shift) | (shift >= col("item.tokens"))
    )
    segments = segments.withColumn("passage", when(is_passage_start, col("offset")))
    return segments.withColumn("passage", F.max("passage").over(offset_window))


def _merge_passage_pairs(segments: DataFrame) -> DataFrame:
    """Deduplicate each passage's ``pairs`` by item position, preferring multi-word names, then the longest segment."""
    rank = struct(
        "long_names", size("pairs").alias("size"), (-col("offset")).alias("early")
    ).alias("rank")
    pairs = segments.select(
        "doc", "item", "passage", rank, explode("pairs").alias("pair")
    )
    best_pairs = pairs.groupBy("doc", "item", "passage", "pair.item_at").agg(
        F.max(struct("rank", "pair")).alias("best")
    )
    return best_pairs.groupBy("doc", "item", "passage").agg(
        collect_list("best.pair").alias("pairs")
    )


def _compute_passage_metrics(passages: DataFrame) -> DataFrame:
    """Compute match metrics from each passage's aligned ``pairs``.

    Slots conflict when one item value maps to several document values, or several item names map to the same name.
    """

    def count_distinct(pairs: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    pairs, lambda pair: concat_ws(" ", *(pair[f] for f in fields))
                )
            )
        )

    slots = F.filter("pairs", lambda pair: _is_slot(pair["token"]))
    names = F.filter("pairs", lambda pair: pair["token"] == NAME)
    one_to_many = count_distinct(slots, "original", "found") - count_distinct(
        slots, "original"
    )
    many_to_one = count_distinct(names, "original", "found") - count_distinct(
        names, "found"
    )
    # Count each document token once, even if it aligns with several positions in a repetitive item.
    n_tokens = size(array_distinct("pairs.at"))
    return passages.select(
        "doc",
        "item",
        "passage",
        array_min("pairs.at").alias("start"),
        n_tokens.alias("tokens"),
        (n_tokens - count_distinct(slots, "at")).alias("words"),
        size(F.filter(slots, lambda pair: pair["original"] != pair["found"])).alias(
            "changed_slots"
        ),
        greatest(
            1 - (one_to_many + many_to_one) / greatest(size(slots), lit(1)), lit(0.0)
        ).alias("consistency"),
    )
