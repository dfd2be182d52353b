"""Detect PII with weak supervision: labeling functions vote on candidate spans, and a trained classifier scores them.

All text and span processing uses built-in Spark functions. Training only needs the corpus frequency of each
combination of kind, votes and features, a table of at most 35,000 rows.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    exp,
    from_json,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from loadlens.functions.expressions import evaluate_once
from loadlens.llm import pii_labelers as labelers
from loadlens.llm.corpus import document_key, to_keyed_rows, text_or_empty
from loadlens.llm.label_model import fit_classifier, fit_label_model
from loadlens.storage import materialize

CONTEXT_CHARACTERS = 32


class SpanClassifier(NamedTuple):
    """Estimated labeler ``reliabilities`` and classifier ``weights`` for one kind of span."""

    reliabilities: dict[str, float]
    weights: list[float]


def find_personal_data(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier] | None = None,
    min_probability: float = 0.5,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``row`` (a struct of the ``carry`` columns) and the detected PII ``spans`` for each input row.

    Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``probability`` and ``certain``.
    Spans are sorted by start. Those flagged ``certain`` (valid matches of the base patterns) are always kept and may
    overlap if their kinds differ. Others are kept if they reach ``min_probability``, unless they overlap a ``certain``
    span or are contained in another span. If ``classifiers`` is omitted, they are trained on ``docs``.

    Null and empty texts have no spans. Rows with the same id and text are deduplicated for training and get the same
    spans; all other rows are searched independently. An empty corpus returns no rows.
    """
    spans = materialize(find_candidate_spans(docs))
    spans = spans.withColumn(
        "probability", _predict_probability(classifiers or train_classifiers(spans))
    )
    accepted = _drop_overlapping_spans(
        spans.filter(col("certain") | (col("probability") >= min_probability))
    )
    span = struct("start", "end", "kind", "probability", "certain")
    spans_by_doc = accepted.groupBy("doc").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = to_keyed_rows(docs, carry).join(spans_by_doc, "doc", "left")
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``kind``, ``start``, ``end``, ``certain``, ``votes`` and ``traits`` for every pattern match."""
    hints = {
        hint: f"hint_{n}"
        for n, hint in enumerate(
            dict.fromkeys(pattern.hint for pattern in labelers.PATTERNS)
        )
    }
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    texts = texts.withColumns(
        {name: col("text").rlike(hint) for hint, name in hints.items()}
    )
    match_arrays = [
        when(col(hints[pattern.hint]), _find_matches(col("text"), pattern)).otherwise(
            array()
        )
        for pattern in labelers.PATTERNS
    ]
    # Use inline_outer so the optimizer does not rerun every regex just to check whether the array is empty.
    matches = (
        texts.select("doc", inline_outer(concat(*match_arrays)))
        .filter(col("kind").isNotNull())
        .distinct()
    )

    # Spark does not return match offsets, so derive them from a running sum of match and gap lengths.
    match_window = Window.partitionBy("doc", "pattern").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(match_window)
    return matches.withColumn("end", end).select(
        "doc",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        labelers.is_certain().alias("certain"),
        array(*labelers.labeler_votes().values()).alias("votes"),
        array(*labelers.span_features()).alias("traits"),
    )


def _find_matches(text: Column, pattern: labelers.Pattern) -> Column:
    """Return the leftmost non-overlapping matches, each with its context and the length of the preceding ``gap``."""

    def to_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(labelers.PATTERNS.index(pattern)).alias("pattern"),
                lit(pattern.kind).alias("kind"),
                lit(pattern.base).alias("base"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(1)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        matches = evaluate_once(
            split(text, pattern.regex), lambda gaps: to_structs(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern.regex), 0), add_context)


def train_classifiers(spans: DataFrame) -> dict[str, SpanClassifier]:
    """Train one classifier per kind on the votes from ``find_candidate_spans``. No labeled data is required."""
    labeler_names = list(labelers.labeler_votes())
    num_features = len(labelers.span_features())
    grouped_counts = sorted(spans.groupBy("kind", "votes", "traits").count().collect())

    def train(kind: str) -> SpanClassifier:
        rows = [row for row in grouped_counts if row["kind"] == kind]
        votes = np.array([row["votes"] for row in rows], int).reshape(
            -1, len(labeler_names)
        )
        features = np.array([row["traits"] for row in rows], float).reshape(
            -1, num_features
        )
        counts = np.array([row["count"] for row in rows], float)
        model = fit_label_model(votes, counts)
        weights = fit_classifier(model, votes, features, counts)
        return SpanClassifier(
            dict(zip(labeler_names, model.reliabilities().tolist())), weights.tolist()
        )

    return {kind: train(kind) for kind in labelers.KINDS}


def _predict_probability(classifiers: Mapping[str, SpanClassifier]) -> Column:
    weights_json = json.dumps(
        {kind: classifier.weights for kind, classifier in classifiers.items()}
    )
    weights = from_json(lit(weights_json), "map<string, array<double>>")[col("kind")]
    positive = transform("votes", lambda vote: vote > 0)
    negative = transform("votes", lambda vote: vote < 0)
    features = concat(array(lit(True)), positive, negative, "traits")
    terms = zip_with(
        features, weights, lambda feature, weight: feature.cast("double") * weight
    )
    return 1 / (1 + exp(-F.aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop uncertain spans that overlap a ``certain`` span, then those contained in another span."""
    start = col("start")
    end = col("end")
    certain = col("certain")

    def over_preceding_rows(aggregate: Column, *order_by: Column) -> Column:
        return aggregate.over(
            Window.partitionBy("doc")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    overlaps_prev = (
        over_preceding_rows(F.max(when(certain, end)), start, certain.desc()) > start
    )
    overlaps_next = (
        over_preceding_rows(F.min(when(certain, start)), start.desc(), certain.desc())
        < end
    )
    spans = spans.withColumn(
        "clashes", (overlaps_prev | overlaps_next).eqNullSafe(True)
    ).filter(certain | ~col("clashes"))
    is_contained = (
        over_preceding_rows(F.max(end), start, end.desc(), col("kind")) >= end
    )
    return spans.withColumn("clashes", is_contained.eqNullSafe(True)).filter(
        certain | ~col("clashes")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""

    def build_redacted_text(inputs: Column) -> Column:
        # UTF-32 is fixed-width, so slicing takes constant time. Prepend a BOM so one in the text is not stripped.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substr(
                inputs["wide"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prev_end = inputs["ends"][index]
            return when(
                prev_end <= span["start"],
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(inputs["ends"], -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    ends = sort_array(array_append(spans["end"], lit(0).cast("long")))
    return evaluate_once(
        struct(encode(text, "UTF-32").alias("wide"), ends.alias("ends")),
        build_redacted_text,
    )
