"""Per-region trend estimation, level shift detection and load growth attribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    ln,
    median,
    month,
    regr_intercept,
    row_number,
    sqrt,
    stddev,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from loadlens.functions.clock import month_index
from loadlens.functions.expressions import clamp
from loadlens.operators import growth
from loadlens.operators.cleaning import usable_readings
from loadlens.operators.peaks import with_local_time
from loadlens.settings import MIN_HOURS


def estimate_trend_growth(monthly: DataFrame, run_date: date) -> DataFrame:
    """Estimate seasonally adjusted annual growth from all closed months, for any length of history.

    Regresses log load on time with month-of-year fixed effects, weighting each month by its usable
    hours. Demeaning both variables within each month of the year removes the fixed effects.
    """
    weight = col("hours_ok")
    season_window = Window.partitionBy("region_code", "month_of_year")
    region_window = Window.partitionBy("region_code")

    def demean(value: Column) -> Column:
        return value - F.sum(weight * value).over(season_window) / F.sum(weight).over(
            season_window
        )

    time = col("time")
    load = col("load")
    slope = col("slope")
    fitted_slope = try_divide(
        F.sum(weight * time * load).over(region_window),
        F.sum(weight * time * time).over(region_window),
    )
    weighted_mse = F.sum(weight * (load - slope * time) ** 2) / F.sum(weight)
    return (
        growth.filter_closed_months(monthly, run_date)
        .groupBy("region_code", "month_utc")
        .agg(
            F.sum("energy_mwh").alias("energy_mwh"), F.sum("hours_ok").alias("hours_ok")
        )
        .withColumn("month_of_year", month("month_utc"))
        .withColumns(
            {
                "time": demean(month_index("month_utc")),
                "load": demean(ln(col("energy_mwh") / weight)),
            }
        )
        .withColumn("slope", fitted_slope)
        .groupBy("region_code")
        .agg(
            count("*").alias("months_used"),
            F.round(100 * expm1(12 * F.max(slope)), 4).alias("trend_growth_pct"),
            F.round(100 * sqrt(weighted_mse), 4).alias("residual_pct"),
        )
    )


def detect_level_shifts(qualified: DataFrame, min_days: int = 14) -> DataFrame:
    """Find the change point that best splits each region's seasonally adjusted load into two levels.

    Minimizing squared error is equivalent to maximizing the explained sum of squares, so cumulative
    sums can score every candidate day in one pass. Each segment has at least ``min_days`` days.
    """
    region_window = Window.partitionBy("region_code").orderBy("day_utc")
    preceding_window = region_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seasonal_mean = avg("avg_load_mw").over(
        Window.partitionBy("region_code", month("day_utc"))
    )
    segment_stats = {
        "days_before": count("*").over(preceding_window),
        "days_after": count("*").over(full_window) - count("*").over(preceding_window),
        "sum_before": F.sum("residual").over(preceding_window),
        "sum_after": F.sum("residual").over(full_window)
        - F.sum("residual").over(preceding_window),
    }
    days_before, days_after, sum_before, sum_after = map(col, segment_stats)
    # Round so that the splits of a constant series tie instead of being ranked by floating-point noise.
    explained_ss = F.round(sum_before**2 / days_before + sum_after**2 / days_after, 10)
    split_rank = row_number().over(
        Window.partitionBy("region_code").orderBy(explained_ss.desc(), "day_utc")
    )
    return (
        qualified.withColumn("residual", col("avg_load_mw") - seasonal_mean)
        .withColumns(segment_stats)
        .filter((days_before >= min_days) & (days_after >= min_days))
        .withColumn("place", split_rank)
        .filter(col("place") == 1)
        .select(
            "region_code",
            col("day_utc").alias("shift_day_utc"),
            "days_before",
            "days_after",
            F.round(sum_after / days_after - sum_before / days_before, 2).alias(
                "shift_mw"
            ),
        )
    )


def _build_daily_profiles(hourly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute typical ``load_mw`` per region, month and local hour from days with at least ``MIN_HOURS`` hours.

    Each hour's median ratio to its daily mean is scaled by the monthly mean, which makes the profile
    robust to single-day weather and remaining outliers.
    """
    day_window = Window.partitionBy("region_code", "day_local")
    typical_load = median(col("demand_mwh") / col("day_mw")) * avg("day_mw")
    return (
        with_local_time(usable_readings(hourly), areas)
        .withColumns(
            {
                "day_mw": avg("demand_mwh").over(day_window),
                "day_hours": count("*").over(day_window),
            }
        )
        .filter(col("day_hours") >= MIN_HOURS)
        .groupBy(
            "region_code", trunc("day_local", "month").alias("month_utc"), "hour_local"
        )
        .agg(typical_load.alias("load_mw"))
    )


def _fit_yearly_changes(daily_profiles: DataFrame) -> DataFrame:
    """Fit the daily profile of each region and month as ``flat_mw + slope * prior-year profile``."""
    hour_window = Window.partitionBy("region_code", "hour_local").orderBy("month_no")
    load = col("load_mw")
    prior_load = col("earlier_mw")
    # The intercept and slope are not identifiable when the prior-year profile is flat.
    has_variation = stddev_pop(prior_load) > 0.005 * avg(prior_load)
    return (
        daily_profiles.withColumn("month_no", month_index("month_utc"))
        .withColumn("earlier_mw", F.max(load).over(hour_window.rangeBetween(-12, -12)))
        .groupBy("region_code", "month_utc")
        .agg(
            avg(prior_load).alias("earlier_mw"),
            avg(load - prior_load).alias("change_mw"),
            when(has_variation, regr_intercept(load, prior_load)).alias("flat_mw"),
        )
    )


def attribute_load_growth(
    hourly: DataFrame, areas: DataFrame, run_date: date
) -> DataFrame:
    """Decompose each region's growth over the last twelve closed months into constant and proportional load.

    Weather, population and business activity scale a region's daily profile, whereas a data centre adds a
    constant load to every hour. Each month is compared with the same month a year earlier, and
    ``round_the_clock_mw`` is the mean constant component, reported with its standard error across months.
    ``round_the_clock_share`` is its fraction of positive growth, clamped to [0, 1]. ``evidence`` is
    ``likely`` if growth is positive and the component exceeds both two standard errors and 1% of prior load,
    ``not_evident`` if not, and ``undetermined`` with fewer than three months to compare.
    This detects constant load but not its source: a smelter would give the same result.
    """
    months = growth.tag_closed_months(
        _fit_yearly_changes(_build_daily_profiles(hourly, areas)), run_date
    )
    prior_load = col("prior_load_mw")
    change = col("growth_mw")
    flat_load = col("round_the_clock_mw")
    is_significant = (
        (change > 0)
        & (flat_load > 2 * col("standard_error_mw"))
        & (flat_load > 0.01 * prior_load)
    )
    return (
        months.filter(
            (col("yoy_window") == growth.LAST_PERIOD) & col("earlier_mw").isNotNull()
        )
        .groupBy("region_code")
        .agg(
            count("flat_mw").alias("months_compared"),
            avg("earlier_mw").alias("prior_load_mw"),
            avg("change_mw").alias("growth_mw"),
            avg("flat_mw").alias("round_the_clock_mw"),
            try_divide(stddev("flat_mw"), sqrt(count("flat_mw"))).alias(
                "standard_error_mw"
            ),
        )
        .join(hourly.select("region_code").distinct(), "region_code", "right")
        .fillna({"months_compared": 0})
        .withColumns(
            {
                "proportional_mw": change - flat_load,
                "round_the_clock_share": when(
                    (change > 0) & flat_load.isNotNull(),
                    clamp(flat_load / change, 0, 1),
                ),
                "evidence": when(col("months_compared") < 3, "undetermined")
                .when(is_significant, "likely")
                .otherwise("not_evident"),
            }
        )
    )
