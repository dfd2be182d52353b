"""Strict parsers for string fields in raw records: hourly periods, numbers, region codes and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    substring,
    substring_index,
    unix_date,
    when,
)

from loadlens.functions.clock import HOURS_PER_DAY, from_epoch_hour

_PERIOD = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])\z"
_NUMBER = r"\A *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|NaN|Infinity) *+\z"


def is_period(text: Column) -> Column:
    """Check whether the text is exactly ``yyyy-MM-ddTHH`` with a valid date and an hour from 00 to 23."""
    return text.try_cast("date").isNotNull() & text.rlike(_PERIOD)


def period_start(text: Column) -> Column:
    """Return the UTC start timestamp of a period. The result is valid only where :func:`is_period` is true."""
    epoch_days = unix_date(text.try_cast("date")).cast("long")
    return from_epoch_hour(
        epoch_days * HOURS_PER_DAY + substring(text, 12, 2).try_cast("int")
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, ``NaN`` or ``Infinity``; return null for any other input.

    A plain cast is too permissive: it parses ``12d`` as 12 and ``0x1p3`` as 8.
    """
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def is_finite_positive(value: Column) -> Column:
    """Check whether a value is positive and finite. This excludes NaN, which Spark orders above infinity."""
    return (value > 0) & (value < float("inf"))


def extract_area(region_code: Column | str) -> Column:
    """Return the area prefix before a region code's first hyphen, or the full code if it has no hyphen."""
    return substring_index(region_code, "-", 1)


def extract_file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def extract_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(extract_file_name(path)) - 1)
