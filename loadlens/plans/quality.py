"""Query plans for the cleaned hourly table and its data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import cleaning, quality, reviews, runs, sketches
from loadlens.plans import layers
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.settings import Settings
from loadlens.sources import manifests, tables
from loadlens.sources.inputs import read_input
from loadlens.sources.warehouse import Warehouse
from loadlens.storage import materialize


def clean_hourly(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the cleaned table: one typed, quality-flagged demand reading per region and UTC hour."""
    return layers.build_and_store(
        tables.HOURLY, layers.read_raw(spark, data_dir), settings, warehouse
    )


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store and return each region's expected, present and usable hours, lowest usable percentage first."""
    coverage_df = layers.build_and_store(
        tables.COVERAGE,
        layers.build_hourly(spark, data_dir, settings),
        settings,
        warehouse,
    )
    return coverage_df.orderBy("pct_usable", "region_code")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw demand rows by cleaning outcome: rejected, removed as a duplicate, or retained."""
    raw = layers.read_raw(spark, data_dir)
    return quality.audit_cleaning(raw, cleaning.get_latest_readings(raw))


def flag_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count cleaned hours by region and quality flag."""
    counts = quality.flag_counts(layers.build_hourly(spark, data_dir, settings))
    return materialize(counts).orderBy("region_code", "quality_flag")


def flagged_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first 100 flagged hours for manual review."""
    return quality.flagged_sample(layers.build_hourly(spark, data_dir, settings))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what alternative spike and drop thresholds would flag, to help tune them."""
    return quality.threshold_sweep(
        cleaning.with_exact_median(
            cleaning.get_latest_readings(layers.read_raw(spark, data_dir))
        )
    )


def unit_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count hours by unit, including how many flagged hours a conversion to MWh would recover."""
    hourly = layers.build_hourly(spark, data_dir, settings)
    return quality.audit_units(hourly, settings.spike_factor, settings.drop_factor)


def grid_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the reported grid total against the sum of regional loads for each day."""
    return quality.reconcile_grid_total(
        layers.build_hourly(spark, data_dir, settings), settings.total_code
    )


def flag_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group flagged hours into episodes and report whether other regions were also affected."""
    return runs.find_flag_episodes(layers.build_hourly(spark, data_dir, settings))


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of missing hours so that they can be backfilled."""
    return runs.find_missing_hour_gaps(
        layers.deliveries(spark, data_dir).select(*cleaning.HOUR_KEY).distinct()
    )


def stuck_value_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of identical readings that pass the quality checks and inflate forecast accuracy."""
    return runs.stuck_value_runs(layers.build_hourly(spark, data_dir, settings))


def region_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report freshness per region to detect stale or missing regions, which coverage alone does not show."""
    requested = manifests.manifest_entries(
        read_input(spark, data_dir, "fetch_manifests")
    )
    return quality.compute_region_freshness(
        layers.build_hourly(spark, data_dir, settings), requested
    )


def revision_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit revised hours and identify valid values superseded by a later invalid one."""
    deliveries = layers.deliveries(spark, data_dir)
    return quality.audit_revisions(
        deliveries, settings.spike_factor, settings.drop_factor
    )


def region_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's name history, which explains why a renamed region is split across report rows."""
    return runs.build_region_name_history(
        cleaning.get_latest_readings(layers.read_raw(spark, data_dir))
    )


def fill_short_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Interpolate short gaps of missing or flagged hours and mark the imputed values."""
    return runs.fill_short_gaps(layers.build_hourly(spark, data_dir, settings))


def positive_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's median positive demand, the baseline for spike and drop detection."""
    return cleaning.compute_positive_medians(
        cleaning.get_latest_readings(layers.read_raw(spark, data_dir)), exact=False
    )


def clean_hourly_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add quality flags using an approximate median, so that no task holds a region's full history."""
    readings = cleaning.get_latest_readings(
        layers.read_raw(spark, data_dir), strict=settings.strict
    )
    with_median = cleaning.with_approximate_median(
        readings.select(*cleaning.HOUR_KEY, "demand_mwh")
    )
    return cleaning.flag_quality(
        with_median, settings.spike_factor, settings.drop_factor
    )


def distinct_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct region-hours per month from the raw table, as a quick check for duplicates."""
    return sketches.estimate_distinct_hours(layers.deliveries(spark, data_dir))


def apply_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply analyst reviews to restore real events and exclude faults, and report the monthly impact."""
    return reviews.apply_reviews(
        layers.build_hourly(spark, data_dir, settings),
        read_input(spark, data_dir, "flag_reviews"),
    )
