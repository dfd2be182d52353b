"""Dashboard datasets derived from the growth, forecast score and daily tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    desc,
    expr,
    lit,
    max_by,
    rank,
    struct,
    try_divide,
    when,
)

from loadlens.functions.clock import HOURS_PER_DAY
from loadlens.functions.expressions import global_aggregate
from loadlens.operators import forecast, quality
from loadlens.operators.growth import growth_report
from loadlens.operators.ranking import rank_descending
from loadlens.operators.rollups import BY_NAME, monthly_rollup_from_summary
from loadlens.settings import MIN_HOURS, WINDOW_DAYS, Settings


def build_growth_leaderboard(growth: DataFrame) -> DataFrame:
    """Return the grid total followed by the regions, ordered by year-over-year growth rank."""
    load_col = "avg_load_last_12_mw"
    metric_columns = [
        "yoy_rank",
        "yoy_growth_pct",
        "cagr_4y_pct",
        load_col,
        "worst_month_completeness_last_12",
    ]
    ordered = growth.orderBy(~col("is_national"), "yoy_rank", *BY_NAME)
    return ordered.withColumn(load_col, F.round(load_col)).select(
        *BY_NAME, *metric_columns
    )


def _filter_regions_with_growth(growth: DataFrame) -> DataFrame:
    return growth.filter(~col("is_national") & col("yoy_growth_pct").isNotNull())


def get_growth_extremes(growth: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` fastest and ``n`` slowest growing regions. With few regions, the two sets can overlap."""

    def select_top_n(label: str, rank_order: Column) -> DataFrame:
        sort_keys = [rank_order, *map(asc_nulls_last, BY_NAME)]
        top_regions = _filter_regions_with_growth(growth).orderBy(*sort_keys).limit(n)
        # The unpartitioned window is safe because the input is limited to n rows.
        row_number = F.row_number().over(Window.orderBy(*sort_keys))
        return top_regions.select(
            lit(label).alias("side"),
            row_number.alias("place"),
            *BY_NAME,
            "yoy_growth_pct",
            "cagr_4y_pct",
        )

    return select_top_n("fastest", asc("yoy_rank")).unionByName(
        select_top_n("slowest", desc("yoy_rank"))
    )


def get_fastest_growing_regions(growth: DataFrame) -> DataFrame:
    """Return the region with the highest year-over-year growth, including any ties on unrounded growth."""
    return (
        _filter_regions_with_growth(growth)
        .filter(col("yoy_rank") == 1)
        .select(*BY_NAME, "yoy_growth_pct")
    )


def compare_growth_to_total(
    growth: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Compare each region's growth with that of the grid total, reporting the difference in percentage points."""
    national = growth.filter(col("is_national") & (col("yoy_rank") == 1))
    regional = growth.filter(~col("is_national"))
    if regions is not None:
        regional = regional.filter(col("region_code").isin(list(regions)))
    total_growth = global_aggregate(national, F.max("yoy_growth_pct"))
    return regional.select(
        *BY_NAME, "yoy_growth_pct", total_growth.alias("total_yoy_growth_pct")
    ).withColumn(
        "gap_points", F.round(col("yoy_growth_pct") - col("total_yoy_growth_pct"), 2)
    )


def daily_trend(
    daily: DataFrame, regions: Sequence[str] = (), areas: Sequence[str] = ()
) -> DataFrame:
    """Return the daily average load time series for ``regions`` and for every region in ``areas``."""
    is_selected = col("region_code").isin(list(regions))
    for area in areas:
        is_selected |= col("region_code").startswith(f"{area}-")
    return daily.filter(is_selected).select(*BY_NAME, "day_utc", "avg_load_mw")


def error_by_region(scores: DataFrame) -> DataFrame:
    """Rank forecast methods within each region by MAPE and MAE, and add the difference from the best MAPE."""
    region_window = Window.partitionBy("region_code")
    return scores.withColumns(
        {
            "mape_rank": rank().over(region_window.orderBy("mape_pct")),
            "mae_rank": rank().over(region_window.orderBy("mae_mw")),
            "mape_gap_points": F.round(
                col("mape_pct") - F.min("mape_pct").over(region_window), 2
            ),
        }
    )


def best_methods(scores: DataFrame) -> DataFrame:
    """Return the methods with the lowest reported MAPE in each region, including ties."""
    best_scores = error_by_region(scores).filter(col("mape_rank") == 1)
    return best_scores.select(*BY_NAME, "method", "mape_pct", "mae_mw")


def count_method_wins(scores: DataFrame) -> DataFrame:
    """Count how often each method ranks first, in descending order. With ties, wins outnumber regions."""
    win_counts = best_methods(scores).groupBy("method").count()
    return win_counts.orderBy(desc("count"), "method").withColumnRenamed(
        "count", "regions_won"
    )


def summarize_method_errors(scores: DataFrame) -> DataFrame:
    """Return each method's unweighted mean, minimum and maximum MAPE."""
    agg_funcs = {"avg": avg, "best_region": F.min, "worst_region": F.max}
    columns = [
        F.round(agg_func("mape_pct"), 2).alias(f"{name}_mape_pct")
        for name, agg_func in agg_funcs.items()
    ]
    return scores.groupBy("method").agg(*columns).orderBy("avg_mape_pct", "method")


def rank_regions_by_forecast_error(
    daily_summary: DataFrame, window_days: int = WINDOW_DAYS, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Rank regions by their best baseline's MAPE, with flagged and missing hour counts for the scoring window.

    An error far from the median across regions more often indicates a data quality issue than a poor forecast.
    """
    best_mape = (
        forecast.backtest(daily_summary, window_days, min_hours)
        .groupBy("region_code")
        .agg(F.min("mape_pct").alias("best_mape_pct"))
    )
    hour_counts = (
        daily_summary.filter(
            forecast.in_scoring_window(
                forecast.filter_qualified_days(daily_summary, min_hours), window_days
            )
        )
        .groupBy("region_code")
        .agg(
            F.sum(col("hours_present") - col("hours_ok")).alias("hours_flagged"),
            (window_days * HOURS_PER_DAY - F.sum("hours_present")).alias(
                "hours_absent"
            ),
        )
    )
    ranked = rank_descending(
        best_mape.join(hour_counts, "region_code"),
        col("best_mape_pct"),
        "difficulty_rank",
    )
    # An exact median keeps a count per distinct value, and MAPE rounded to two decimals has low cardinality.
    median = global_aggregate(
        ranked, expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY best_mape_pct)")
    )
    return ranked.select(
        "region_code",
        "best_mape_pct",
        "difficulty_rank",
        try_divide("best_mape_pct", median).alias("ratio_to_median"),
        "hours_flagged",
        "hours_absent",
    )


def build_region_scorecard(daily_summary: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per region with its latest name, data quality, growth, recent load and best baseline."""
    qualified_day = when(
        col("hours_ok") >= settings.min_hours, struct("day_utc", "avg_load_mw")
    )
    region_stats = daily_summary.groupBy("region_code").agg(
        max_by("region_name", "last_hour_utc").alias("region_name"),
        quality.hours_spanned(F.min("first_hour_utc"), F.max("last_hour_utc")).alias(
            "hours_expected"
        ),
        F.sum("hours_ok").alias("hours_ok"),
        F.max(qualified_day).alias("latest"),
    )
    growth = (
        growth_report(
            monthly_rollup_from_summary(daily_summary),
            settings.run_date,
            settings.total_code,
        )
        .groupBy("region_code")
        .agg(F.min(struct("yoy_rank", "yoy_growth_pct")).alias("growth"))
    )
    best_methods = forecast.select_best_method(
        forecast.backtest(daily_summary, settings.window_days, settings.min_hours)
    )
    return (
        region_stats.join(growth, "region_code", "left")
        .join(best_methods, "region_code", "left")
        .select(
            *BY_NAME,
            quality.pct_usable().alias("pct_usable"),
            "growth.*",
            col("latest.day_utc").alias("latest_day_utc"),
            col("latest.avg_load_mw").alias("latest_avg_load_mw"),
            col("method").alias("best_method"),
            col("mape_pct").alias("best_mape_pct"),
        )
    )
