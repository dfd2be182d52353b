"""Intermediate cleaning, growth and backtesting results, for tracing a metric back to its inputs."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import cleaning, forecast, growth, quality
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import Settings
from loadlens.storage import materialize


def type_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every demand delivery with its hour and value parsed, before deduplication."""
    return layers.deliveries(spark, data_dir).drop("kind", "deliveries")


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery and the delivery count for each region and hour."""
    return cleaning.dedupe_latest(layers.deliveries(spark, data_dir))


def positive_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each region's positive demand readings."""
    return cleaning.compute_positive_medians(dedupe_latest(spark, data_dir))


def attach_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated reading with the regional median used to flag it."""
    deduplicated = cleaning.dedupe_latest(
        layers.deliveries(spark, data_dir), by_region=True
    )
    readings = deduplicated.select(*cleaning.HOUR_KEY, "demand_mwh")
    return cleaning.attach_median(readings, cleaning.compute_positive_medians(readings))


def flag_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each deduplicated reading with its regional median and quality flag."""
    hourly = layers.build_hourly(spark, data_dir, settings)
    return hourly.select(*cleaning.HOUR_KEY, "demand_mwh", "median_mwh", "quality_flag")


def usable_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned readings included in the rollups."""
    return cleaning.usable_readings(
        layers.build_hourly(spark, data_dir, settings)
    ).drop("median_mwh")


def coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each region's time range and its expected, present and usable hours."""
    return quality.coverage(layers.build_hourly(spark, data_dir, settings))


def closed_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the closed-month rows used to compute growth."""
    return growth.filter_closed_months(
        layers.build_monthly(spark, data_dir, settings), settings.run_date
    )


def month_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest and latest closed months, which define the comparison periods for all regions."""
    return growth.month_bounds(closed_months(spark, data_dir, settings))


def attach_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the global month bounds to each closed-month row."""
    return growth.with_month_bounds(
        materialize(closed_months(spark, data_dir, settings))
    )


def tag_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tag each closed month with the comparison periods it belongs to."""
    return growth.tag_periods(attach_bounds(spark, data_dir, settings))


def period_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute average load for the last, prior and first twelve months."""
    return growth.compute_period_averages(tag_periods(spark, data_dir, settings))


def growth_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute growth rates between the comparison periods, before ranking."""
    periods = period_averages(spark, data_dir, settings)
    return growth.add_growth_rates(periods, settings.total_code, settings.cagr_years)


def rank_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the ranked growth table without storing it."""
    return growth.rank_growth(growth_rates(spark, data_dir, settings))


def qualified_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily rows that qualify as forecast input."""
    return layers.build_qualified_days(spark, data_dir, settings)


def naive_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each qualified day in the full history from the previous qualified day."""
    return forecast.naive_forecast(qualified_days(spark, data_dir, settings))


def seasonal_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each qualified day in the full history using a lag of seven qualified days."""
    return forecast.seasonal_forecast(qualified_days(spark, data_dir, settings))


def moving_average_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each qualified day in the full history as the mean of up to seven preceding qualified days."""
    return forecast.moving_average_forecast(qualified_days(spark, data_dir, settings))


def evaluation_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days in the scoring window, with a column for each of the three baseline forecasts."""
    forecasts = forecast.add_baseline_forecasts(
        layers.materialize_qualified_days(spark, data_dir, settings)
    )
    return forecast.evaluation_window(forecasts, settings.window_days)


def unpivot_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the forecasts in the scoring window to one row per region, day and method."""
    return forecast.unpivot_forecasts(evaluation_window(spark, data_dir, settings))


def forecast_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the forecast score table without storing it."""
    return forecast.compute_forecast_scores(
        forecast.add_forecast_errors(unpivot_forecasts(spark, data_dir, settings))
    )
