"""Evaluate the three baseline forecasts of daily regional load that serve as benchmarks for other models."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import cleaning, forecast, reports, rollups
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import DAY_AHEAD, Settings
from loadlens.sources import tables
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backtest three baseline forecasts of daily average load per region and store the error metrics."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    return layers.build_and_store(tables.FORECAST_EVAL, days, settings, warehouse)


def qualified_day_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and latest date of the region-days that qualify for forecasting."""
    return forecast.summarize_qualified_days(
        layers.build_qualified_days(spark, data_dir, settings)
    )


def recent_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the five latest region-days that qualify for forecasting."""
    return forecast.get_recent_days(
        layers.build_qualified_days(spark, data_dir, settings)
    )


def forecast_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily baseline predictions and errors, for tracing a poor score to specific days."""
    return forecast.compute_baseline_errors(
        layers.materialize_qualified_days(spark, data_dir, settings),
        settings.window_days,
    )


def error_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return baseline errors by region, with each method's gap to the best method and both rankings."""
    ranked = reports.error_by_region(layers.scores(spark, data_dir, settings))
    return ranked.orderBy("region_code", "mape_pct", "method")


def best_methods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best baseline for each region, ordered by ascending MAPE."""
    best_baselines = reports.best_methods(layers.scores(spark, data_dir, settings))
    return best_baselines.orderBy("mape_pct", "region_code", "method")


def method_wins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how often each baseline has the lowest error."""
    return reports.count_method_wins(layers.scores(spark, data_dir, settings))


def method_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each baseline's error across all regions."""
    return reports.summarize_method_errors(layers.scores(spark, data_dir, settings))


def hardest_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank regions by forecast error and include their data quality metrics."""
    daily_summary = materialize(
        rollups.build_daily_summary(layers.build_hourly(spark, data_dir, settings))
    )
    return reports.rank_regions_by_forecast_error(
        daily_summary, settings.window_days, settings.min_hours
    )


def backtest_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test whether the best baseline depends on window length, minimum hours or the error metric."""
    return forecast.run_backtest_sweep(
        materialize(layers.build_daily(spark, data_dir, settings))
    )


def calendar_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the baselines on the same days using calendar-day lags, so gaps do not misalign weekdays."""
    return forecast.run_calendar_backtest(
        layers.materialize_qualified_days(spark, data_dir, settings),
        settings.window_days,
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each region's next-day load using its best baseline, with a margin based on past errors."""
    return forecast.forecast_next_day(
        layers.materialize_qualified_days(spark, data_dir, settings),
        settings.window_days,
    )


def day_ahead_vs_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the grid operators' day-ahead forecasts with the three baselines."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    day_ahead = cleaning.get_latest_readings(
        layers.read_raw(spark, data_dir), DAY_AHEAD, settings.strict
    )
    return forecast.compare_day_ahead_to_baselines(
        days, day_ahead, settings.window_days, settings.min_hours
    )
