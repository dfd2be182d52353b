"""Assertion helpers that ignore row order, floating-point error and JSON formatting."""

import json
import math
import os
from collections import Counter

import duckdb

from loadlens.sources.inputs import INPUT_SCHEMAS, input_path

JSON_COLUMNS = {"rescued_data", "payload", "line"}
# Rounding precision of published metrics. Floating-point error can make an exact tie round either way.
ROUNDING_TOLERANCES = {"mae_mw": 0.1, "avg_mape_pct": 0.01}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql, data_dir):
    """Return the DuckDB relation for a query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = input_path(data_dir, name)
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection.sql(sql)


def _normalize_value(column, value):
    if column in JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _sort_rows(columns, rows):
    rows = [tuple(map(_normalize_value, columns, row)) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [f"{row[i] or 0:.6g}" for i in sorted(float_indices)]

    return sorted(rows, key=sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return left == right


def assert_same_rows(columns, actual, expected):
    """Assert that the rows match in any order, allowing one rounding mismatch plus one per 50 rows."""
    assert len(actual) == len(expected)
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    unmatched = [
        _sort_rows(columns, rows.elements())
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    ]
    rounding_mismatches = 0
    for actual_row, expected_row in zip(*unmatched, strict=True):
        for column, left, right in zip(columns, actual_row, expected_row, strict=True):
            if not _is_close(left, right):
                assert column in ROUNDING_TOLERANCES and _is_close(
                    abs(left - right), ROUNDING_TOLERANCES[column]
                ), (column, actual_row, expected_row)
                rounding_mismatches += 1
    assert rounding_mismatches <= 1 + len(actual) / 50


def assert_same(actual, expected):
    """Assert that two DataFrames have the same columns, types and rows."""
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.columns, actual.collect(), expected.collect())


def assert_matches_sql(actual, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual.columns, actual.collect(), expected.fetchall())
