"""Validate a landing folder against its manifests before ingestion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from loadlens.operators import load_audit
from loadlens.sources import landing, manifests, text_files
from loadlens.sources.tables import UNREADABLE_MANIFESTS
from loadlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_upload(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Scan ``folder`` and return one validation result per file that is present or listed in a manifest."""
    manifests_df = manifests.read_manifests(spark, folder)
    report_unreadable_manifests(manifests_df, warehouse or Warehouse.scratch(spark))
    return load_audit.upload_check(
        text_files.list_files(spark, folder),
        text_files.read_lines(spark, folder, landing.DATA_FILES),
        manifests.expected_files(manifests.manifest_entries(manifests_df)),
    )


def report_unreadable_manifests(manifests_df: DataFrame, warehouse: Warehouse) -> None:
    """Persist unreadable manifests and log a warning. They do not cause validation to fail."""
    unreadable_df = warehouse.publish(
        UNREADABLE_MANIFESTS, manifests.unreadable_manifests(manifests_df)
    )
    count, first_folder = unreadable_df.agg(F.count("*"), F.min("folder")).first()
    if count:
        table_name = warehouse.name(UNREADABLE_MANIFESTS)
        log.warning(
            "%d manifests are unreadable, the first in %s; see %s",
            count,
            first_folder,
            table_name,
        )


def restore_empty_files(spark: SparkSession, folder: str) -> None:
    """Recreate missing files that the manifests list as empty, since a line-based archive cannot represent them."""
    expected_df = manifests.expected_files(
        manifests.manifest_entries(manifests.read_manifests(spark, folder))
    )
    empty_files_df = expected_df.filter(col("rows_fetched") == 0)
    missing_df = empty_files_df.join(
        text_files.list_files(spark, folder), "file_path", "left_anti"
    )
    text_files.write_files(
        missing_df.withColumns(
            {"piece": lit(0), "lines": array().cast("array<string>")}
        ),
        folder,
    )
