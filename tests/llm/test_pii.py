"""Tests for PII detection against reference regexes, and for weak supervision. All names and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from loadlens.llm import queries
from loadlens.llm.label_model import fit_classifier, fit_label_model
from loadlens.llm.pii import find_candidate_spans, find_personal_data, redact_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_text,
    collect_sorted_rows,
    has_python_operator,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"a Z . . - + @ ( ) _ % 🙂 é \n 0 7 256 255 0001 ٣".split(" "),
        *[
            " ",
            " ",
            "x@y.org",
            "1.2.3.4",
            "4111 1111 1111 1111",
            "4111111111111111",
            "+49 (30) 555-01",
            "9" * 25,
        ],
    ]
    rng = random.Random(7)
    texts = [
        None,
        "a@b.cd_e@f.gh",
        *("".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1_500)),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = find_reference_spans(texts[row.doc_id])
        assert [
            span for span in row.spans.split(",") if span in expected
        ] == expected, texts[row.doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in PATTERNS
        )


def collect_redacted_texts(docs):
    return collect_sorted_rows(
        find_personal_data(docs),
        "row.doc_id",
        redact_spans(col("row.text"), col("spans")),
    )


def test_weak_supervision_adds_spans_without_false_positives(spark):
    expected_redactions = {
        "🙂 Dear Maria Quillfeather, please call (555) 010-4477.": "🙂 Dear [NAME], please call [PHONE].",
        "She saw Dr. Voss at 12 Larkspur Hill Road today": "She saw Dr. [NAME] at [ADDRESS] today",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "SSN: 078-05-1120, IBAN GB82 WEST 1234 5698 7654 32": "SSN: [SSN], IBAN [IBAN]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "+1 (202) 555-0143 4111111111111111 5500000000000004 192.0.2.7": "[PHONE] [CARD] [CARD] [IP]",
        "mistyped 4111 1111 1111 1112 and short 378282246310005": "mistyped [CARD] and short [CARD]",
        "\ufeffoverlap 1.2.3.4@example.org\ufeff end": "\ufeffoverlap [IP]\ufeff end",
    }
    non_pii_texts = [
        "Licensed under the General Public License in New York on 2021-03-04",
        "order 1234567890123456 cost 1 250 000 in 1999-2004, or 3.14159265",
        "commit 0123456789abcdef0123456789abcdef of version 300.1.2.3",
        random_text(5, 200),
    ]
    expected = [*expected_redactions.values(), *non_pii_texts]
    assert collect_redacted_texts(
        make_corpus(spark, [*expected_redactions, *non_pii_texts])
    ) == sort_rows(enumerate(expected))


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_rows = [
        (1, "1" * 200_000),
        (2, "1 " * 100_000),
        (3, "1." * 3 + "a." * 100_000),
        (4, "Ab " * 5_000 + "+1" * 50_000),
    ]
    pii_rows = [
        (None, "a@b.org " * 3_000),
        (904, "a@b.org"),
        (904, "a@b.org"),
        (5, "a@" + "b." * 100_000 + "org"),
    ]
    expected = [
        (None, "[EMAIL] " * 3_000),
        (904, "[EMAIL]"),
        (904, "[EMAIL]"),
        (5, "[EMAIL]"),
    ]
    assert collect_redacted_texts(
        make_corpus(spark, EDGE_CASE_ROWS + repetitive_rows + pii_rows, clashing=True)
    ) == sort_rows(EDGE_CASE_ROWS + repetitive_rows + expected)


def test_empty_corpus_has_no_spans(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []
    assert not has_python_operator(find_candidate_spans(make_corpus(spark, ["text"])))


def test_learns_reliabilities_and_classifier_without_labels():
    rng = np.random.default_rng(0)
    voter_accuracies = np.array([0.98, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], 20_000)
    votes = (
        np.where(rng.random((20_000, 5)) < voter_accuracies, 1, -1)
        * true_labels[:, None]
        * (rng.random((20_000, 5)) < 0.6)
    )
    feature = (true_labels > 0) ^ (rng.random(20_000) < 0.1)
    patterns, counts = np.unique(
        np.column_stack([votes, feature]), axis=0, return_counts=True
    )

    model = fit_label_model(patterns[:, :5], counts)
    assert model.reliabilities() == pytest.approx(voter_accuracies, abs=0.04)
    weights = fit_classifier(model, patterns[:, :5], patterns[:, 5:], counts)
    classifier_preds = (
        np.column_stack([np.ones(20_000), votes > 0, votes < 0, feature]) @ weights > 0
    )
    majority_preds = votes.sum(axis=1) > 0
    label_model_preds = model.posterior(votes) > 0.5
    accuracies = [
        np.mean(preds == (true_labels > 0))
        for preds in (majority_preds, label_model_preds, classifier_preds)
    ]
    assert accuracies == sorted(accuracies)
