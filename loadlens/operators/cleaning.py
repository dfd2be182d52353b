"""Clean raw records into one typed, quality-flagged reading per region and UTC hour.

Cleaning takes two shuffles. The first deduplicates records. It is keyed by region and day and
aggregates each hour on the map side, so a skewed region or hour is spread across partitions or
reduced before the shuffle. Afterwards a region has at most one reading per hour (8,784 a year), regardless
of input size. The second partitions by region for the median, and every later window or aggregation that
includes ``region_code`` reuses that partitioning. Both shuffles pack a day's readings into one row, as does
a third shuffle when the cleaned table is repartitioned for writing.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    format_string,
    isnan,
    lit,
    nanvl,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from loadlens.functions.clock import HOURS_PER_DAY
from loadlens.functions.day_rows import (
    aggregate_hours,
    metric_at_hour,
    compact_metric,
    explode_hours,
)
from loadlens.functions.parsing import (
    is_finite_positive,
    is_period,
    parse_number,
    period_start,
)
from loadlens.settings import DEMAND, DROP_FACTOR, LOOKBACK_YEARS, SPIKE_FACTOR
from loadlens.storage import materialize

RAW_COLUMNS = (
    "respondent",
    "period",
    "respondent_name",
    "type",
    "value",
    "value_units",
    "rescued_data",
    "source_file",
    "ingested_at",
)
HOUR_KEY = ("region_code", "hour_utc")
# Deduplication keeps the record that sorts highest on these columns for each hour; nulls sort lowest.
DEDUP_ORDER_COLUMNS = (
    "ingested_at",
    "source_file",
    "demand_raw",
    "region_name",
    "units",
)
HOURLY_COLUMNS = (
    "region_code",
    "region_name",
    "hour_utc",
    "demand_mwh",
    "demand_raw",
    "units",
    "quality_flag",
    "source_file",
    "ingested_at",
)
# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 4000

DataFrameTransform = Callable[[DataFrame], DataFrame]


def lookback_start(run_date: date, years: int = LOOKBACK_YEARS) -> str:
    """Return the first period of ``run_date``'s month, ``years`` years earlier."""
    return date(run_date.year - years, run_date.month, 1).isoformat() + "T00"


def select_series(
    raw: DataFrame,
    series_type: str = DEMAND,
    regions: Sequence[str] | None = None,
    run_date: date | None = None,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Filter raw rows by series type, and optionally by region and a lookback from ``run_date``.

    Periods are compared as strings, which preserves chronological order and allows predicate pushdown.
    """
    selected = raw.filter(col("type") == series_type)
    if regions is not None:
        selected = selected.filter(col("respondent").isin(list(regions)))
    if run_date is not None:
        selected = selected.filter(col("period") >= lookback_start(run_date, years))
    return selected


def rejection_reason() -> Column:
    """Return the reason a raw row is rejected, or null if it has a region and a valid period."""
    return (
        when(col("period").isNull(), "missing_period")
        .when(~is_period(col("period")), "malformed_period")
        .when(col("respondent").isNull(), "missing_region")
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`parse_readings` drops, each with its ``reason``."""
    return raw.select(*RAW_COLUMNS, rejection_reason().alias("reason")).dropna(
        subset="reason"
    )


def parse_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each raw row that has a region and a valid period into a typed reading.

    Non-numeric values become null, with the original text kept in ``demand_raw``. With ``strict``, a
    malformed period fails the job instead of being dropped.
    """
    period = col("period")
    has_valid_key = col("respondent").isNotNull() & is_period(period)
    if strict:
        period_error = raise_error(
            format_string("malformed period '%s' in %s", period, "source_file")
        )
        has_valid_key = when(
            rejection_reason() == "malformed_period", period_error
        ).otherwise(has_valid_key)
    return raw.filter(has_valid_key).select(
        col("respondent").alias("region_code"),
        col("respondent_name").alias("region_name"),
        period_start(period).alias("hour_utc"),
        col("type").alias("kind"),
        parse_number(col("value")).alias("demand_mwh"),
        col("value").alias("demand_raw"),
        col("value_units").alias("units"),
        "source_file",
        "ingested_at",
        lit(1).cast("long").alias("deliveries"),
    )


def dedupe_latest(
    readings: DataFrame, keys: Sequence[str] = HOUR_KEY, by_region: bool = False
) -> DataFrame:
    """Keep the latest record per key, even if its value is invalid, and count all records in ``deliveries``.

    The output is also valid input, so batches can be deduplicated separately and then merged. ``keys`` must include
    ``hour_utc``. ``by_region`` partitions the result by region, which is cheaper than repartitioning it afterwards.
    """
    series_keys = [key for key in keys if key != "hour_utc"]
    day_rows = _dedupe_to_day_rows(readings, series_keys)
    hourly = explode_hours(
        day_rows.repartition("region_code") if by_region else day_rows, series_keys
    )
    return _with_demand(hourly.select(*keys, *DEDUP_ORDER_COLUMNS, "deliveries"))


def _dedupe_to_day_rows(readings: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    records = readings.withColumn("_delivery", struct(*DEDUP_ORDER_COLUMNS))
    day_rows = aggregate_hours(
        records,
        series_keys,
        kept=("max", "_delivery"),
        deliveries=("sum", "deliveries"),
    )
    return compact_metric(day_rows, "kept")


def _with_demand(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("demand_mwh", parse_number(col("demand_raw")))


def get_latest_readings(
    raw: DataFrame,
    series_type: str = DEMAND,
    strict: bool = False,
    by_region: bool = False,
) -> DataFrame:
    """Return the latest reading of one series type for each region and hour, without quality flags."""
    return dedupe_latest(
        parse_readings(select_series(raw, series_type), strict), by_region=by_region
    )


def _exact_median() -> Column:
    return expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY IF(demand_mwh > 0, demand_mwh, NULL))"
    )


def _approximate_median() -> Column:
    demand = col("demand_mwh")
    infinity = lit(float("inf"))
    # The quantile sketch cannot order NaN, so map it to infinity and use exact counts to distinguish the two.
    estimate = percentile_approx(
        when(demand > 0, nanvl(demand, infinity)), 0.5, MEDIAN_ACCURACY
    )
    is_majority_nan = 2 * count_if(isnan(demand)) > count_if(demand > 0)
    is_median_nan = (estimate == infinity) & (
        is_majority_nan | (count_if(demand == infinity) == 0)
    )
    return when(is_median_nan, float("nan")).otherwise(estimate)


def compute_positive_medians(readings: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the median and count of each region's positive demand readings.

    The median is always an observed value (the lower middle value for an even count). The approximate mode
    shuffles a small quantile sketch per region instead of all distinct values.
    """
    return (
        readings.groupBy("region_code")
        .agg(
            count_if(col("demand_mwh") > 0).alias("positive_hours"),
            (_exact_median() if exact else _approximate_median()).alias("median_mwh"),
        )
        .filter(col("positive_hours") > 0)
    )


def attach_median(readings: DataFrame, medians: DataFrame) -> DataFrame:
    """Left join the precomputed ``median_mwh``, keeping rows for regions that have no median."""
    return readings.join(
        medians.select("region_code", "median_mwh"), "region_code", "left"
    )


def with_exact_median(
    readings: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``median_mwh`` of these readings per region and any additional ``partition_cols``.

    The readings must be deduplicated, which limits each window partition to one row per hour.
    """
    return readings.withColumn(
        "median_mwh",
        _exact_median().over(Window.partitionBy("region_code", *partition_cols)),
    )


def _dedupe_and_transform_with_median(
    readings: DataFrame, arrange: DataFrameTransform
) -> DataFrame:
    """Deduplicate readings, add the exact ``median_mwh`` and apply ``arrange`` while rows are packed by day."""
    day_rows = (
        _dedupe_to_day_rows(readings, ["region_code"])
        .drop("deliveries")
        .repartition("region_code")
    )
    # The median needs one row per value. Attach the packed day to its first hour so it can be recovered afterwards.
    packed_day = when(col("_slot") == 0, struct(*day_rows.drop("region_code").columns))
    exploded = day_rows.withColumn(
        "_slot", explode(lit(list(range(HOURS_PER_DAY))))
    ).select(
        "region_code",
        parse_number(metric_at_hour("demand_raw", col("_slot"))).alias("demand_mwh"),
        packed_day.alias("_day"),
    )
    days_with_median = (
        with_exact_median(exploded)
        .filter(col("_day").isNotNull())
        .select("region_code", "median_mwh", "_day.*")
    )
    arranged = arrange(
        days_with_median.withColumnRenamed("_midnight", "hour_utc")
    ).withColumnRenamed("hour_utc", "_midnight")
    return _with_demand(explode_hours(arranged, ["region_code", "median_mwh"]))


def with_approximate_median(readings: DataFrame) -> DataFrame:
    """Add an approximate ``median_mwh`` from merged sketches, for histories too large for a per-region window."""
    # The estimate depends on the sketch merge order. Materialize it so that task retries see the same value.
    readings = materialize(readings)
    return attach_median(
        readings, materialize(compute_positive_medians(readings, exact=False))
    )


def quality_flag(
    spike_factor: float = SPIKE_FACTOR, drop_factor: float = DROP_FACTOR
) -> Column:
    """Classify ``demand_mwh`` against ``median_mwh`` as missing, non_positive, spike, drop or ok.

    A value exactly on a threshold is ok, and so is any finite positive value without a median.
    """
    demand = col("demand_mwh")
    median = col("median_mwh")
    return (
        when(demand.isNull(), "missing")
        .when(demand <= 0, "non_positive")
        .when(~is_finite_positive(demand) | (demand > median * spike_factor), "spike")
        .when(demand < median * drop_factor, "drop")
        .otherwise("ok")
    )


def flag_quality(
    readings: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    drop_factor: float = DROP_FACTOR,
) -> DataFrame:
    """Add ``quality_flag`` to readings with a ``median_mwh`` column. Bad readings are flagged, never dropped."""
    return readings.withColumn("quality_flag", quality_flag(spike_factor, drop_factor))


def clean_hourly(
    raw: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    drop_factor: float = DROP_FACTOR,
    strict: bool = False,
    arrange: DataFrameTransform | None = None,
) -> DataFrame:
    """Return cleaned demand readings with ``HOURLY_COLUMNS`` and the ``median_mwh`` used to flag them.

    The result is partitioned by region unless ``arrange`` repartitions it using ``region_code`` and ``hour_utc``.
    ``arrange`` receives one row per region and UTC day, which shuffles far less data than the hourly rows would.
    """
    if arrange:
        readings = _dedupe_and_transform_with_median(
            parse_readings(select_series(raw), strict), arrange
        )
    else:
        readings = with_exact_median(
            get_latest_readings(raw, strict=strict, by_region=True)
        )
    return flag_quality(readings, spike_factor, drop_factor).select(
        *HOURLY_COLUMNS, "median_mwh"
    )


def is_usable() -> Column:
    """Return whether a cleaned reading is flagged ok."""
    return col("quality_flag") == "ok"


def usable_readings(hourly: DataFrame) -> DataFrame:
    """Return the cleaned readings that are flagged ok."""
    return hourly.filter(is_usable())
