"""The input tables of a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from loadlens.session import tune_partitioning
from loadlens.storage import total_bytes

INPUT_SCHEMAS = {
    # One row per ingested record, before cleaning.
    "raw_demand": """
        respondent string, period string, respondent_name string, type string, value string,
        value_units string, rescued_data string, source_file string, ingested_at timestamp""",
    # One row per download that fed raw_demand, with its manifest as a JSON string.
    "fetch_manifests": "folder string, body string",
    # One row per line of the landing files pending ingestion.
    "landing_lines": "file_path string, line_no long, line string, modified_at timestamp",
    # One row per recorded request to the paginated API.
    "api_responses": """
        request_id long, download_id long, respondent string, start_period string, page_offset long,
        page_length int, requested_at timestamp, elapsed_ms long, http_status int, body string""",
    # One row per analyst review of an anomalous hour.
    "flag_reviews": """
        review_id long, region_code string, hour_utc timestamp, verdict string, reviewed_at timestamp""",
    # One row per area, with its IANA time zone.
    "grid_areas": "area_code string, area_name string, time_zone string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job.

    The raw table is by far the largest, so reading it also tunes the session's partitioning for its size.
    """
    if table_name == "raw_demand":
        tune_partitioning(spark, total_bytes(spark, input_path(data_dir, table_name)))
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
