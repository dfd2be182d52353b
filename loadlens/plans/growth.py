"""Load growth queries: regional rankings, robustness checks and lineage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import growth, reports, rollups
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import Settings
from loadlens.sources import tables
from loadlens.sources.inputs import read_input
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize

AS_OF_DATES = (date(2024, 4, 1), date(2025, 1, 1), date(2025, 4, 1))


def growth_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the growth table: year-over-year and four-year growth of average load, ranked."""
    return layers.build_and_store(
        tables.GROWTH,
        layers.build_monthly(spark, data_dir, settings),
        settings,
        warehouse,
    )


def growth_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank regions by year-over-year load growth, listing the grid total first."""
    return reports.build_growth_leaderboard(
        layers.build_growth(spark, data_dir, settings)
    )


def growth_extremes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the three fastest-growing and three slowest-growing regions."""
    return reports.get_growth_extremes(layers.build_growth(spark, data_dir, settings))


def fastest_growing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region with the highest year-over-year growth, including ties."""
    return reports.get_fastest_growing_regions(
        layers.build_growth(spark, data_dir, settings)
    )


def growth_vs_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each region's growth with that of the whole grid."""
    return reports.compare_growth_to_total(
        layers.build_growth(spark, data_dir, settings)
    )


def growth_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute absolute growth in megawatts per area, which a percentage ranking does not show."""
    monthly = layers.build_monthly(spark, data_dir, settings)
    areas = read_input(spark, data_dir, "grid_areas")
    return growth.compute_growth_by_area(
        monthly, areas, settings.run_date, settings.total_code
    )


def rolling_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute rolling year-over-year growth and its ranking for each month."""
    monthly = rollups.monthly_rollup(
        layers.build_hourly(spark, data_dir, settings), rollups.BY_REGION
    )
    return growth.compute_rolling_growth(
        monthly, settings.run_date, settings.total_code
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how missing hours distort growth, by comparing energy, average load and matched hours."""
    return growth.compute_like_for_like_growth(
        layers.build_hourly(spark, data_dir, settings), settings.run_date
    )


def baseload_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare growth of the daily minimum with growth of the daily peak."""
    hourly = layers.build_hourly(spark, data_dir, settings)
    return growth.compute_baseload_growth(hourly, settings.run_date, settings.min_hours)


def growth_as_known(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Sequence[date] = AS_OF_DATES,
) -> DataFrame:
    """Compute the point-in-time growth ranking for each date, using only the data ingested by then."""
    return growth.compute_growth_as_of(
        layers.read_raw(spark, data_dir), dates, settings
    )


def region_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one dashboard row per region with data quality, growth, recent load and the best baseline."""
    daily_summary = materialize(
        rollups.build_daily_summary(layers.build_hourly(spark, data_dir, settings))
    )
    return reports.build_region_scorecard(daily_summary, settings)


def growth_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each average used in the growth ranking to its source files, to help debug incorrect values."""
    return growth.compute_growth_lineage(
        layers.build_hourly(spark, data_dir, settings), settings.run_date
    )
