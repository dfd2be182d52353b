"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "hash",
    "_salt",
    "shard",
    "slot",
    "kept",
    "fingerprint",
    "start",
    "spans",
    "count",
    "a.b",
]


def make_corpus(spark, rows, clashing=False):
    """Build a corpus from texts (given sequential IDs), ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    rows = [
        (*row, None)[:3] if isinstance(row, tuple) else (index, row, None)
        for index, row in enumerate(rows)
    ]
    ids, texts, langs = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(ids, "int64"),
        "text": pa.array(texts, "string"),
        "lang": pa.array(langs, "string"),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), "string")
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def items(spark, *texts):
    """Build a DataFrame of benchmark items from ``texts``."""
    return make_corpus(spark, texts).selectExpr("doc_id AS item_id", "text")


def random_text(seed, num_words, vocabulary=500, syllables="ba ke li mo nu ra se ti"):
    """Generate Zipf-distributed random words built from ``syllables``."""
    rng = random.Random(seed)
    parts = syllables.split()
    ranks = rng.choices(
        range(8, vocabulary + 8),
        [1 / rank for rank in range(1, vocabulary + 1)],
        k=num_words,
    )
    return " ".join(
        "".join(parts[int(digit)] for digit in f"{rank:o}") for rank in ranks
    )


def split_words(text):
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def has_python_operator(df):
    """Return whether the physical plan contains an operator that runs in Python."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\x0b\x0c"),
    (None, "a text without an id"),
    (None, "another text without one"),
    (None, None),
    (903, "one row, twice"),
    (903, "one row, twice"),
    (904, "one id"),
    (904, "with two texts"),
    (-905, "ÉCOLE İstanbul ΟΔΟΣ\xa0e\u0301\u2003 漢字 🙂\x00\x1c\x85 end"),
    (2**62, "x" * 50_000 + " " + random_text(1, 20_000)),
]
