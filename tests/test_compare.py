"""Test that the shared row comparison ignores only row order, floating-point error and JSON formatting."""

import math

import pytest

from tests.compare import assert_same_rows

COLUMNS = ["region_code", "load_mw", "payload"]
ROWS = [
    ("A", 0.3, '{"a": 1, "b": 2}'),
    ("A", 0.3, "{}"),
    ("B", math.nan, None),
    (None, None, None),
]


def test_ignores_row_order_float_error_and_json_formatting():
    assert_same_rows(COLUMNS, ROWS, [*ROWS[:0:-1], ("A", 0.1 + 0.2, '{"b":2,"a":1}')])


@pytest.mark.parametrize(
    "first",
    [
        ("a", 0.3, ROWS[0][2]),
        ("A", 0.30001, ROWS[0][2]),
        ("A", None, ROWS[0][2]),
        ROWS[1],
    ],
)
def test_fails_on_mismatched_rows(first):
    with pytest.raises(AssertionError):
        assert_same_rows(COLUMNS, ROWS, [first, *ROWS[1:]])
