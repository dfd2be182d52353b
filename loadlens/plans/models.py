"""Statistical and machine learning queries. Models with a test period also store their holdout metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs.model_report import record_metrics
from loadlens.models import (
    anomalies,
    comovement,
    daily_forecasts,
    faults,
    gap_adjustment,
    hourly_forecast,
    load_shapes,
    trends,
)
from loadlens.operators import cleaning, rollups
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import Settings
from loadlens.sources.inputs import read_input
from loadlens.sources.warehouse import Warehouse


def smoothing_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest exponential smoothing over each region's history as an alternative to the baselines."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    return daily_forecasts.backtest_exponential_smoothing(
        days, window_days=settings.window_days
    )


def blended_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a blend of the three baselines for each region and evaluate it on holdout days."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    return daily_forecasts.fit_blended_forecast(days, settings.window_days)


def pooled_daily_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast next-day load with one model trained on all regions, and record metrics against the baselines."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    predictions = daily_forecasts.fit_predict_pooled_daily(days, settings.window_days)
    metrics = daily_forecasts.evaluate_pooled_model(predictions)
    record_metrics(warehouse or Warehouse.scratch(spark), "pooled_daily", metrics)
    return predictions.selectExpr(
        "region_code", "day_utc", "avg_load_mw AS actual_mw", "pooled AS prediction_mw"
    )


def hourly_day_ahead_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a model to forecast hourly demand a day ahead, and record metrics against the naive forecast."""
    predictions = hourly_forecast.fit_predict_day_ahead(
        layers.build_hourly(spark, data_dir, settings)
    )
    metrics = hourly_forecast.evaluate_hourly_model(predictions)
    record_metrics(warehouse or Warehouse.scratch(spark), "hourly_day_ahead", metrics)
    return predictions.drop("median_mwh")


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
    holdout_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Train a classifier on analyst labels to identify which spikes and drops are faults; record holdout accuracy."""
    reviews = read_input(spark, data_dir, "flag_reviews")
    classified = faults.classify_faults(
        layers.build_hourly(spark, data_dir, settings), reviews, holdout_from
    )
    record_metrics(
        warehouse or Warehouse.scratch(spark),
        "faults",
        faults.evaluate_holdout(classified),
    )
    return classified


def iterated_outlier_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect outliers that the fixed thresholds miss by screening each region-month until convergence."""
    return anomalies.screen_outliers_iteratively(
        layers.build_hourly(spark, data_dir, settings)
    )


def contextual_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each hour relative to its region, season and local time of day."""
    readings = cleaning.get_latest_readings(
        layers.read_raw(spark, data_dir), by_region=True
    )
    return anomalies.score_contextual_anomalies(
        readings, read_input(spark, data_dir, "grid_areas"), by_region=True
    )


def gap_adjusted_monthly_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Separate monthly level from weekly seasonality, so months missing nights or weekends stay comparable."""
    return gap_adjustment.compute_gap_adjusted_monthly_load(
        layers.build_hourly(spark, data_dir, settings)
    )


def seasonal_trend_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each region's seasonally adjusted annual growth over its full history."""
    monthly = rollups.monthly_rollup(
        layers.build_hourly(spark, data_dir, settings), rollups.BY_REGION
    )
    return trends.estimate_trend_growth(monthly, settings.run_date)


def level_shift_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the date of the strongest upward or downward level shift in each region's load."""
    return trends.detect_level_shifts(
        layers.build_qualified_days(spark, data_dir, settings)
    )


def large_load_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how much of each region's growth comes from constant 24/7 loads such as data centers."""
    areas = read_input(spark, data_dir, "grid_areas")
    return trends.attribute_load_growth(
        layers.build_hourly(spark, data_dir, settings), areas, settings.run_date
    )


def comoving_region_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group regions within an area whose daily loads are correlated."""
    days = layers.materialize_qualified_days(spark, data_dir, settings)
    return comovement.group_comoving_regions(
        days, settings.total_code, settings.window_days
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster regions by daily load shape in local time, separating flat, daytime and evening demand."""
    areas = read_input(spark, data_dir, "grid_areas")
    return load_shapes.cluster_load_shapes(
        layers.build_hourly(spark, data_dir, settings), areas
    )
