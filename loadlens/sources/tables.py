"""Warehouse table definitions: names, comments, partitioning and keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, month, year

from loadlens.functions.clock import utc_day


@dataclass(frozen=True)
class Partitioning:
    """A table's partition specification.

    With ``derive``, the column is computed on write and hidden on read. Otherwise the input must contain it.
    """

    column: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return self.derive() if self.derive else col(self.column)


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its schema comes from the data written to it, and updates match rows on ``key``."""

    name: str
    comment: str
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()


def _partition_by_month(day: Callable[[], Column]) -> Partitioning:
    return Partitioning("year_month", lambda: year(day()) * 100 + month(day()))


MONTH_PARTITIONING_FROM_HOUR = _partition_by_month(lambda: utc_day("hour_utc"))
MONTH_PARTITIONING_FROM_DAY = _partition_by_month(lambda: col("day_utc"))
MONTH_PARTITIONING_FROM_LOAD_DAY = _partition_by_month(lambda: col("load_day_utc"))
MONTH_PARTITIONING = _partition_by_month(lambda: col("month_utc"))
LOAD_ID_PARTITIONING = Partitioning("load_id")

_REGION_KEY = ("region_code",)
_REGION_HOUR_KEY = (*_REGION_KEY, "hour_utc")
_DAY_OF_NAME, _MONTH_OF_NAME = (
    (*_REGION_KEY, "region_name", period) for period in ("day_utc", "month_utc")
)

RAW = Table(
    "raw",
    "Landed records, uncleaned, with rescued fields and lineage",
    key=("source_file",),
)
HOURLY = Table(
    "hourly",
    "One typed, quality-flagged demand reading per region and UTC hour",
    MONTH_PARTITIONING_FROM_HOUR,
    _REGION_HOUR_KEY,
)
COVERAGE = Table("coverage", "Each region's expected, present and usable hours")
DAILY = Table(
    "daily",
    "Average and peak load of each region and UTC day, from usable hours",
    MONTH_PARTITIONING_FROM_DAY,
    _DAY_OF_NAME,
)
MONTHLY = Table(
    "monthly",
    "Energy, load and usable share of hours of each region and UTC month",
    MONTH_PARTITIONING,
    _MONTH_OF_NAME,
)
GROWTH = Table(
    "growth", "Regions ranked by year-over-year growth of load, with compound growth"
)
FORECAST_EVAL = Table(
    "forecast_eval", "Errors of three baseline forecasts of daily load in each region"
)

RAW_MERGED = Table(
    "raw_merged",
    "Landed records that were merged in since the last full refresh",
    LOAD_ID_PARTITIONING,
)
QUARANTINE = Table(
    "quarantine",
    "Raw rows without a region or a valid hour, with the reason",
    LOAD_ID_PARTITIONING,
)
WITHDRAWN = Table(
    "withdrawn",
    "Raw rows of faulty files, quarantined when those were taken back",
    LOAD_ID_PARTITIONING,
)
STALE_DAYS = Table(
    "stale_days",
    "The days of each region whose hours changed after they were rolled up",
)
UNREADABLE_MANIFESTS = Table(
    "unreadable_manifests", "Download manifests that are not a JSON object"
)
MODEL_REPORT = Table(
    "model_report", "Held-out figures of each learned model", Partitioning("model")
)

LOAD_AUDIT = Table(
    "load_audit",
    "Volume, drift and delay of each day's loads by region",
    MONTH_PARTITIONING_FROM_LOAD_DAY,
    ("load_day_utc", *_REGION_KEY),
)
LATEST_READINGS = Table(
    "latest_readings",
    "The current delivery of each region and hour",
    MONTH_PARTITIONING_FROM_HOUR,
    _REGION_HOUR_KEY,
)
DAILY_READINGS = Table(
    "daily_readings",
    "The current deliveries behind the streamed daily table",
    MONTH_PARTITIONING_FROM_DAY,
    (*_REGION_HOUR_KEY, "day_utc"),
)
LATEST_BY_KIND = Table(
    "latest_by_kind",
    "The current demand and forecast of each hour",
    MONTH_PARTITIONING_FROM_HOUR,
    (*_REGION_HOUR_KEY, "kind"),
)
FORECAST_PAIRS = Table(
    "forecast_pairs",
    "Day-ahead forecasts beside the demand that came",
    MONTH_PARTITIONING_FROM_HOUR,
    _REGION_HOUR_KEY,
)
HOURS_SEEN = Table(
    "hours_seen", "Each region's unbroken spans of hours that arrived", key=_REGION_KEY
)
OPEN_GAPS = Table(
    "open_gaps",
    "Each region's span of hours and the gaps still open in it",
    key=_REGION_KEY,
)
QUALITY_ALERTS = Table(
    "quality_alerts",
    "One alert per region, hour and kind of bad reading",
    MONTH_PARTITIONING_FROM_HOUR,
    (*_REGION_HOUR_KEY, "quality_flag"),
)
