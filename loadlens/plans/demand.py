"""Demand queries: daily and monthly rollups, peak load and load distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import peaks, reports, sketches
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import TOTAL_CODE, Settings
from loadlens.sources import tables
from loadlens.sources.inputs import read_input
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize


def daily_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the daily table of average and peak load per region from usable hours."""
    return layers.build_and_store(
        tables.DAILY,
        layers.build_hourly(spark, data_dir, settings),
        settings,
        warehouse,
    )


def monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the monthly table of energy, average load, peak and completeness per region."""
    return layers.build_and_store(
        tables.MONTHLY,
        layers.build_hourly(spark, data_dir, settings),
        settings,
        warehouse,
    )


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    regions: Sequence[str] = (TOTAL_CODE,),
    areas: Sequence[str] = ("ALD",),
) -> DataFrame:
    """Return the daily average load of the selected regions and areas for the dashboard's line chart."""
    trend = reports.daily_trend(
        layers.build_daily(spark, data_dir, settings), regions, areas
    )
    return materialize(trend).orderBy("region_code", "day_utc", "region_name")


def local_daily_peaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each day's peak load and peak hour in the region's local time."""
    areas = read_input(spark, data_dir, "grid_areas")
    return peaks.compute_local_daily_peaks(
        layers.build_hourly(spark, data_dir, settings), areas
    )


def coincident_peaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each region's load during the grid-wide peak hour of each month."""
    return peaks.compute_coincident_peaks(
        layers.build_hourly(spark, data_dir, settings), settings.total_code
    )


def load_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each region's load distribution per year and overall."""
    return sketches.estimate_load_quantiles(
        layers.build_hourly(spark, data_dir, settings)
    )
