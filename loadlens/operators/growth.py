"""Load growth by region, and its sensitivity to missing hours and data revisions.

Growth compares average load rather than energy, so that missing hours are not mistaken for lower demand.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    trunc,
    try_divide,
    when,
    year,
)

from loadlens.functions.clock import utc_hour_of_day, month_index, utc_day, utc_month
from loadlens.functions.expressions import global_aggregate, cross_join_single_row
from loadlens.functions.parsing import extract_area
from loadlens.operators import cleaning
from loadlens.operators.ranking import rank_descending
from loadlens.operators.rollups import (
    BY_NAME,
    BY_REGION,
    build_daily_summary,
    monthly_rollup,
)
from loadlens.settings import CAGR_YEARS, MIN_HOURS, TOTAL_CODE, Settings
from loadlens.storage import materialize

LAST_PERIOD = "last_12"
PRIOR_PERIOD = "prior_12"


def growth_pct(ratio: Column) -> Column:
    """Convert a ratio to a percentage change, rounded to two decimal places."""
    return F.round(100 * (ratio - 1), 2)


def filter_closed_months(monthly: DataFrame, run_date: date | Column) -> DataFrame:
    """Return rows for months before the month of ``run_date``, regardless of completeness."""
    return monthly.filter(col("month_utc") < trunc(lit(run_date), "month"))


def month_bounds(monthly: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the earliest and latest month across all regions, as a single row or one row per ``scope`` group."""
    return monthly.groupBy(*scope).agg(
        F.min("month_utc").alias("first_month"), F.max("month_utc").alias("last_month")
    )


def with_month_bounds(monthly: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Join :func:`month_bounds` to every row, so that all regions are compared over the same months."""
    bounds = month_bounds(monthly, scope)
    return (
        monthly.join(bounds, list(scope))
        if scope
        else cross_join_single_row(monthly, bounds)
    )


def tag_periods(monthly_with_bounds: DataFrame) -> DataFrame:
    """Tag rows in the last 12, prior 12 and first 12 calendar months.

    The first 12 months use a separate column because they overlap the other periods when the history is short.
    """
    month = month_index("month_utc")
    years_back = floor((month_index("last_month") - month) / 12).cast("int")
    return monthly_with_bounds.withColumns(
        {
            "yoy_window": get(lit([LAST_PERIOD, PRIOR_PERIOD]), years_back),
            "in_first_12": month - month_index("first_month") < 12,
        }
    )


def tag_closed_months(
    monthly: DataFrame, run_date: date | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter any table with a ``month_utc`` column to closed months and apply :func:`tag_periods`."""
    return tag_periods(
        with_month_bounds(materialize(filter_closed_months(monthly, run_date)), scope)
    )


def _in_period(period: str) -> Column:
    return col("yoy_window") == period


def _sum_over_months(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)))


def _avg_load(condition: Column) -> Column:
    return try_divide(
        _sum_over_months("energy_mwh", condition),
        _sum_over_months("hours_ok", condition),
    )


def _yoy_ratio() -> Column:
    return try_divide("avg_load_last_12_mw", "avg_load_prior_12_mw")


def compute_period_averages(
    tagged_months: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the hour-weighted average load per period and the lowest completeness in the last 12 months."""
    periods = {
        LAST_PERIOD: _in_period(LAST_PERIOD),
        PRIOR_PERIOD: _in_period(PRIOR_PERIOD),
        "first_12": col("in_first_12"),
    }
    return tagged_months.groupBy(*scope, *BY_NAME).agg(
        *[
            _avg_load(condition).alias(f"avg_load_{name}_mw")
            for name, condition in periods.items()
        ],
        F.min(when(periods[LAST_PERIOD], col("completeness"))).alias(
            "worst_month_completeness_last_12"
        ),
    )


def add_growth_rates(
    period_averages: DataFrame, total_code: str = TOTAL_CODE, years: int = CAGR_YEARS
) -> DataFrame:
    """Add year-over-year growth and the compound annual growth rate (CAGR) over ``years`` since the first period."""
    cumulative_ratio = try_divide("avg_load_last_12_mw", "avg_load_first_12_mw")
    return period_averages.withColumns(
        {
            "is_national": col("region_code") == total_code,
            "yoy_growth_pct": growth_pct(_yoy_ratio()),
            "cagr_4y_pct": growth_pct(cumulative_ratio ** (1 / years)),
        }
    )


def rank_growth(growth_rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``yoy_rank`` using the growth ratio, not the rounded percentage. The grid total is ranked separately."""
    # Round to 12 decimal places so that floating-point error from summation order cannot break a true tie.
    return rank_descending(
        growth_rates, F.round(_yoy_ratio(), 12), "yoy_rank", [*scope, "is_national"]
    )


def growth_report(
    monthly: DataFrame,
    run_date: date | Column,
    total_code: str = TOTAL_CODE,
    years: int = CAGR_YEARS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute and rank growth for each region code and name from the monthly table."""
    period_averages = compute_period_averages(
        tag_closed_months(monthly, run_date, scope), scope
    )
    return rank_growth(add_growth_rates(period_averages, total_code, years), scope)


def compute_growth_lineage(hourly: DataFrame, run_date: date) -> DataFrame:
    """Compute each source file's contribution to each growth period's average load, and the average without it.

    A period has at most one file per hour, which bounds the size of each window partition.
    """
    hours = col("hours_ok")
    energy = col("energy_mwh")
    monthly = cleaning.usable_readings(hourly).groupBy(
        *BY_NAME, "source_file", utc_month("hour_utc").alias("month_utc")
    )
    monthly = monthly.agg(
        count("*").alias("hours_ok"),
        F.sum("demand_mwh").alias("energy_mwh"),
        F.min("hour_utc").alias("first_hour_utc"),
        F.max("hour_utc").alias("last_hour_utc"),
    )
    yoy_label = when(_in_period(LAST_PERIOD), "last").when(
        _in_period(PRIOR_PERIOD), "prior"
    )
    period_labels = array(yoy_label, when(col("in_first_12"), "first"))
    period_window = Window.partitionBy(*BY_NAME, "growth_period")
    total_hours = F.sum(hours).over(period_window)
    total_energy = F.sum(energy).over(period_window)
    return (
        tag_closed_months(monthly, run_date)
        .withColumn("growth_period", explode(array_compact(period_labels)))
        .groupBy(*BY_NAME, "growth_period", "source_file")
        .agg(
            F.sum(hours).alias("hours_ok"),
            F.sum(energy).alias("energy_mwh"),
            F.min("first_hour_utc").alias("first_hour_utc"),
            F.max("last_hour_utc").alias("last_hour_utc"),
        )
        .withColumn("contribution_mw", energy / total_hours)
        .withColumn(
            "avg_load_without_mw",
            try_divide(total_energy - energy, total_hours - hours),
        )
    )


def compute_rolling_growth(
    monthly: DataFrame, run_date: date, total_code: str = TOTAL_CODE
) -> DataFrame:
    """Compute and rank year-over-year growth as of every closed month, merging renamed regions by code."""
    region_months = (
        filter_closed_months(monthly, run_date)
        .groupBy("region_code", "month_utc")
        .agg(
            F.sum("energy_mwh").alias("energy_mwh"), F.sum("hours_ok").alias("hours_ok")
        )
    )
    region_window = Window.partitionBy("region_code").orderBy("month_no")
    frames = {
        "last": region_window.rangeBetween(-11, 0),
        "prior": region_window.rangeBetween(-23, -12),
    }
    rolling_averages = region_months.withColumn(
        "month_no", month_index("month_utc")
    ).select(
        "region_code",
        "month_utc",
        *[
            (F.sum("energy_mwh").over(frame) / F.sum("hours_ok").over(frame)).alias(
                f"avg_load_{name}_12_mw"
            )
            for name, frame in frames.items()
        ],
        *[
            count("*").over(frame).cast("int").alias(f"months_{name}")
            for name, frame in frames.items()
        ],
        (col("region_code") == total_code).alias("is_national"),
    )
    growth_rates = rolling_averages.withColumn(
        "yoy_growth_pct", growth_pct(_yoy_ratio())
    )
    return rank_growth(growth_rates, ["month_utc"]).drop("is_national")


def compute_growth_by_area(
    monthly: DataFrame, areas: DataFrame, run_date: date, total_code: str = TOTAL_CODE
) -> DataFrame:
    """Compute each area's year-over-year load change in MW and its share of the total change.

    Only regions with load in both periods are included, so starting or stopping reporting does not count as growth.
    """
    last_load = col("last_mw")
    prior_load = col("prior_mw")
    added_load = col("added_mw")
    region_loads = (
        tag_closed_months(monthly, run_date)
        .filter(col("region_code") != total_code)
        .groupBy("region_code")
        .agg(
            _avg_load(_in_period(LAST_PERIOD)).alias("last_mw"),
            _avg_load(_in_period(PRIOR_PERIOD)).alias("prior_mw"),
        )
        .dropna()
    )
    area_totals = region_loads.groupBy(
        extract_area("region_code").alias("area_code")
    ).agg(
        count("*").alias("regions"),
        F.sum(prior_load).alias("prior_load_mw"),
        F.sum(last_load - prior_load).alias("added_mw"),
        growth_pct(F.sum(last_load) / F.sum(prior_load)).alias("yoy_growth_pct"),
    )
    share = try_divide(
        added_load, global_aggregate(region_loads, F.sum(last_load - prior_load))
    )
    enriched = area_totals.join(
        areas.select("area_code", "area_name"), "area_code", "left"
    )
    return enriched.select(
        "area_code",
        "area_name",
        *area_totals.columns[1:],
        share.alias("share_of_added"),
    )


def with_year_earlier(readings: DataFrame) -> DataFrame:
    """Add ``year_earlier_mwh``: the region's demand at the same UTC month, day and hour of the previous year."""
    day = utc_day("hour_utc")
    keyed_readings = readings.withColumns(
        {
            "_year": year(day),
            "_slot": (F.month(day) * 100 + F.day(day)) * 100
            + utc_hour_of_day("hour_utc"),
        }
    )
    window = Window.partitionBy("region_code", "_slot").orderBy("_year")
    prior_year_demand = when(
        lag("_year").over(window) == col("_year") - 1, lag("demand_mwh").over(window)
    )
    return keyed_readings.select(
        *readings.columns, prior_year_demand.alias("year_earlier_mwh")
    )


def compute_like_for_like_growth(hourly: DataFrame, run_date: date) -> DataFrame:
    """Compute growth three ways: by total energy, by average load and over hours usable in both years.

    The more the three diverge, the more missing hours distort the reported growth rate.
    """
    is_matched = col("year_earlier_mwh").isNotNull()
    monthly = (
        with_year_earlier(cleaning.usable_readings(hourly))
        .groupBy("region_code", utc_month("hour_utc").alias("month_utc"))
        .agg(
            F.sum("demand_mwh").alias("energy_mwh"),
            count("*").alias("hours_ok"),
            count_if(is_matched).alias("pairs"),
            _sum_over_months("demand_mwh", is_matched).alias("later_mwh"),
            F.sum("year_earlier_mwh").alias("earlier_mwh"),
        )
    )
    in_last = _in_period(LAST_PERIOD)
    in_prior = _in_period(PRIOR_PERIOD)
    return (
        tag_closed_months(monthly, run_date)
        .groupBy("region_code")
        .agg(
            _sum_over_months("hours_ok", in_last).alias("hours_last"),
            _sum_over_months("hours_ok", in_prior).alias("hours_prior"),
            _sum_over_months("pairs", in_last).alias("hours_matched"),
            growth_pct(
                _sum_over_months("energy_mwh", in_last)
                / _sum_over_months("energy_mwh", in_prior)
            ).alias("energy_growth_pct"),
            growth_pct(_avg_load(in_last) / _avg_load(in_prior)).alias(
                "load_growth_pct"
            ),
            growth_pct(
                _sum_over_months("later_mwh", in_last)
                / _sum_over_months("earlier_mwh", in_last)
            ).alias("matched_growth_pct"),
        )
        .dropna(subset=["hours_last", "hours_prior"])
    )


def compute_baseload_growth(
    hourly: DataFrame, run_date: date, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Compare growth in daily minimum and daily peak load; added constant load makes the minimum grow faster."""
    has_min_hours = col("hours_ok") >= min_hours
    # Months with only incomplete days add nothing to the sums, but still determine the period boundaries.
    monthly = (
        build_daily_summary(cleaning.usable_readings(hourly), BY_REGION)
        .groupBy("region_code", trunc("day_utc", "month").alias("month_utc"))
        .agg(
            count_if(has_min_hours).alias("days"),
            _sum_over_months("base_load_mw", has_min_hours).alias("base"),
            _sum_over_months("peak_load_mw", has_min_hours).alias("peak"),
        )
    )
    avg_columns = [
        try_divide(
            _sum_over_months(metric, condition), _sum_over_months("days", condition)
        ).alias(f"{metric}_{name}_mw")
        for metric in ("base", "peak")
        for name, condition in (
            ("last", _in_period(LAST_PERIOD)),
            ("prior", _in_period(PRIOR_PERIOD)),
        )
    ]
    growth_rates = {
        f"{metric}_growth_pct": growth_pct(
            col(f"{metric}_last_mw") / col(f"{metric}_prior_mw")
        )
        for metric in ("base", "peak")
    }
    return (
        tag_closed_months(monthly, run_date)
        .groupBy("region_code")
        .agg(*avg_columns)
        .dropna()
        .withColumns(growth_rates)
    )


def get_readings_as_of(deliveries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return a point-in-time snapshot per ``as_of`` date: each hour's latest reading ingested before that date.

    Each delivery is shuffled once, regardless of the number of dates. Readings are deduplicated per hour within
    each interval between dates. A later ingestion always takes precedence, so each version is valid until the next.
    """
    dates = sorted(set(dates))
    interval_index = sum(
        (utc_day("ingested_at") >= as_of).cast("int") for as_of in dates
    )
    bucketed = deliveries.withColumn("_stretch", interval_index).filter(
        col("_stretch") < len(dates)
    )
    latest_per_interval = cleaning.dedupe_latest(
        bucketed, [*cleaning.HOUR_KEY, "_stretch"], by_region=True
    )
    version_window = Window.partitionBy(*cleaning.HOUR_KEY).orderBy("_stretch")
    num_valid_dates = lead("_stretch", 1, len(dates)).over(version_window) - col(
        "_stretch"
    )
    return (
        latest_per_interval.withColumn("_held", num_valid_dates)
        .withColumn(
            "as_of", explode(F.slice(lit(dates), col("_stretch") + 1, col("_held")))
        )
        .drop("_stretch", "_held", "deliveries")
    )


def compute_growth_as_of(
    raw: DataFrame, dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Build the growth report for each date using only rows ingested before it, recomputing quality flags."""
    scope = ["as_of"]
    deliveries = cleaning.parse_readings(cleaning.select_series(raw), settings.strict)
    readings = cleaning.with_exact_median(get_readings_as_of(deliveries, dates), scope)
    hourly = cleaning.flag_quality(
        readings, settings.spike_factor, settings.drop_factor
    )
    monthly = monthly_rollup(hourly, [*scope, *BY_NAME])
    return growth_report(
        monthly, col("as_of"), settings.total_code, settings.cagr_years, scope
    ).select(
        *scope,
        *BY_NAME,
        "avg_load_last_12_mw",
        "avg_load_prior_12_mw",
        "yoy_growth_pct",
        "yoy_rank",
    )
