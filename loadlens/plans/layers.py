"""Default settings and shared data layers for the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs import refresh
from loadlens.operators import cleaning, forecast, growth, rollups
from loadlens.settings import Settings
from loadlens.sources import landing
from loadlens.sources.inputs import read_input
from loadlens.sources.tables import Table
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize, scratch_path

# The run date is fixed so that results are reproducible; pass different settings to override it.
DEFAULT_SETTINGS = Settings(run_date=date(2025, 4, 20))
LOAD_TIME = datetime(2025, 4, 20, 6, tzinfo=UTC)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records ingested so far."""
    return read_input(spark, data_dir, "raw_demand")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed demand readings, including duplicates."""
    return cleaning.parse_readings(cleaning.select_series(read_raw(spark, data_dir)))


def build_hourly(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the cleaned hourly readings, each with its region's median."""
    s = settings
    return cleaning.clean_hourly(
        read_raw(spark, data_dir), s.spike_factor, s.drop_factor, s.strict
    )


def build_daily(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the daily rollup from the cleaned hourly readings."""
    return rollups.daily_rollup(build_hourly(spark, data_dir, settings))


def build_monthly(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the monthly rollup from the cleaned hourly readings."""
    return rollups.monthly_rollup(build_hourly(spark, data_dir, settings))


def build_growth(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the growth report from the monthly rollup."""
    s = settings
    return growth.growth_report(
        build_monthly(spark, data_dir, s), s.run_date, s.total_code, s.cagr_years
    )


def build_qualified_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the region-days that qualify for forecasting."""
    return forecast.filter_qualified_days(
        build_daily(spark, data_dir, settings), settings.min_hours
    )


def materialize_qualified_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Materialize the qualified region-days, because backtesting reads them more than once."""
    return materialize(
        build_qualified_days(spark, data_dir, settings).drop("peak_load_mw")
    )


def scores(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Backtest the baseline forecasts and return their error metrics."""
    return forecast.backtest(
        materialize_qualified_days(spark, data_dir, settings),
        settings.window_days,
        settings.min_hours,
    )


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files in ``landing_lines`` to a scratch landing folder and return its path."""
    folder = scratch_path(spark, "landing")
    landing.restore_files(read_input(spark, data_dir, "landing_lines"), folder)
    return folder


def build_and_store(
    table: Table, upstream: DataFrame, settings: Settings, warehouse: Warehouse | None
) -> DataFrame:
    """Build ``table`` from its upstream layer, write it to the warehouse and read it back."""
    return refresh.build_table(
        warehouse or Warehouse.scratch(upstream.sparkSession), table, upstream, settings
    )
