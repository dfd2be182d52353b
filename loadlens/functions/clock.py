"""UTC date and time arithmetic that is independent of the session time zone.

Spark's built-in ``to_date`` and ``hour`` depend on ``spark.sql.session.timeZone``. These functions use epoch
offsets instead, so day and month boundaries fall at UTC midnight on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(epoch_hour.cast("long") * SECONDS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return to_epoch_hour(end) - to_epoch_hour(start)


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(to_epoch_hour(timestamp), HOURS_PER_DAY).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / (SECONDS_PER_HOUR * HOURS_PER_DAY))
    return date_from_unix_date(epoch_days.cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Return an index for a date's month that increases by one per calendar month."""
    return year(date) * 12 + month(date)


def is_weekend(date: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5
