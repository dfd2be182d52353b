"""Ingest landing files into the raw table and validate both."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs import upload, widen
from loadlens.operators import cleaning, load_audit, widening
from loadlens.plans import layers
from loadlens.plans.layers import LOAD_TIME
from loadlens.settings import DEMAND, LOOKBACK_YEARS
from loadlens.sources import landing, manifests, tables, text_files
from loadlens.sources.inputs import read_input
from loadlens.sources.warehouse import Warehouse


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files to verify an upload before ingestion."""
    return load_audit.landing_files(read_input(spark, data_dir, "landing_lines"))


def upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files, including empty ones, and validate them against the manifests before ingestion."""
    folder = layers.create_landing_folder(spark, data_dir)
    upload.restore_empty_files(spark, folder)
    return upload.check_upload(spark, folder)


def landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in the landing files without using a declared schema."""
    return load_audit.landing_schema(read_input(spark, data_dir, "landing_lines"))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared fields of the data files with Spark's JSON reader, without capturing rescued data."""
    return landing.read_landing(spark, layers.create_landing_folder(spark, data_dir))


def with_lineage(
    spark: SparkSession, data_dir: str, ingested_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return each unparsed line of the data files with its source file and ingestion timestamp."""
    folder = layers.create_landing_folder(spark, data_dir)
    return landing.with_lineage(
        text_files.scan_lines(spark.read, folder, landing.DATA_FILES),
        folder,
        ingested_at,
    )


def read_with_rescue(
    spark: SparkSession, data_dir: str, ingested_at: datetime = LOAD_TIME
) -> DataFrame:
    """Parse the data files into raw rows without storing them, rescuing fields that do not match the schema."""
    return landing.read_with_rescue(
        spark, layers.create_landing_folder(spark, data_dir), ingested_at
    )


def ingest_raw(
    spark: SparkSession,
    data_dir: str,
    ingested_at: datetime = LOAD_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the raw table with the uncleaned landing records, including lineage and rescued fields."""
    raw = read_with_rescue(spark, data_dir, ingested_at)
    return (warehouse or Warehouse.scratch(spark)).publish(tables.RAW, raw)


def publish_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the ingested records as the warehouse's raw table, with comments, and read it back by name."""
    return (warehouse or Warehouse.scratch(spark)).publish(
        tables.RAW, layers.read_raw(spark, data_dir)
    )


def adopt_new_fields(
    spark: SparkSession,
    data_dir: str,
    ingested_at: datetime = LOAD_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest the landing files into the raw table with schema evolution and list the promoted columns' values."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.publish(tables.RAW, layers.read_raw(spark, data_dir))
    return widening.unpivot_promoted_columns(
        widen.load_with_schema_evolution(
            warehouse, layers.create_landing_folder(spark, data_dir), ingested_at
        )
    )


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and period range for each region in the raw table."""
    return load_audit.landing_profile(layers.read_raw(spark, data_dir)).orderBy(
        "region_code"
    )


def reconcile_manifest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile ingested row counts with each download's fetched and source-reported counts.

    Unreadable manifests do not fail the check; they are stored in a table and logged.
    """
    raw_manifests = read_input(spark, data_dir, "fetch_manifests")
    upload.report_unreadable_manifests(
        raw_manifests, warehouse or Warehouse.scratch(spark)
    )
    return load_audit.reconcile_manifest(
        layers.read_raw(spark, data_dir), manifests.manifest_entries(raw_manifests)
    )


def rescue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all ingested files conform to the schema."""
    return load_audit.rescue_audit(layers.read_raw(spark, data_dir))


def rescued_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 rows that did not match the schema."""
    return load_audit.rescued_sample(layers.read_raw(spark, data_dir))


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source files and fields that caused rescued rows."""
    return load_audit.schema_drift_by_file(layers.read_raw(spark, data_dir))


def select_series(
    spark: SparkSession,
    data_dir: str,
    kind: str = DEMAND,
    regions: Sequence[str] | None = None,
    run_date: date = date(2025, 10, 20),
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Filter the raw table to one record type within a lookback window of whole years."""
    selected = cleaning.select_series(
        layers.read_raw(spark, data_dir), kind, regions, run_date, years
    )
    return selected.drop("type", "rescued_data")
