"""The landing folder: JSON Lines files of unmodified records, one per download and region."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    current_timestamp,
    explode,
    floor,
    lit,
    map_filter,
    map_keys,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadlens.functions import json_text
from loadlens.functions.parsing import extract_file_name
from loadlens.sources import text_files

# Field names used by the source, which sends every value as a string.
RECORD_FIELDS = (
    "period",
    "respondent",
    "respondent-name",
    "type",
    "value",
    "value-units",
)
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in RECORD_FIELDS])

_DATA_PREFIX, _DATA_SUFFIX = "demand_", ".json"
DATA_FILES = f"{_DATA_PREFIX}*{_DATA_SUFFIX}"
# Number of consecutive lines that a task sorts as one chunk. Does not affect the output files.
LINES_PER_CHUNK = 10_000


def is_data_file(path: Column | str) -> Column:
    """Check whether a path's file name matches ``DATA_FILES`` (case-sensitive)."""
    name = extract_file_name(path)
    return name.startswith(_DATA_PREFIX) & name.endswith(_DATA_SUFFIX)


def data_file_name(region_code: Column) -> Column:
    """Return the name of a region's data file."""
    return concat(lit(_DATA_PREFIX), region_code, lit(_DATA_SUFFIX))


def is_record(line: Column) -> Column:
    """Check whether a line of a data file is non-blank and therefore produces a raw row."""
    return line.rlike(r"[^ \t]")


def download_folder() -> Column:
    """Return the folder for a row's ``download_id``, relative to the landing folder."""
    return concat(lit("download_"), col("download_id").cast("string"))


def series_file() -> Column:
    """Return the file path for a row's ``download_id`` and ``respondent``, relative to the landing folder."""
    encoded_region = replace(url_encode("respondent"), lit("+"), lit("%20"))
    return concat(download_folder(), lit("/"), data_file_name(encoded_region))


def write_landing_jsonl(series: DataFrame, pages: DataFrame, folder: str) -> int:
    """Write one file of raw records per series, in download order, and return the file count.

    Every row of ``series`` gets a file, so a series with no records still overwrites its previous file.
    Each page is written by the task that holds it, so records are neither sorted nor shuffled.
    """
    records = pages.select(series_file(), "page_offset", "records").toDF(
        "file_path", "piece", "lines"
    )
    files = series.select(series_file().alias("file_path"))
    return text_files.write_files(
        records.unionByName(files, allowMissingColumns=True), folder
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> int:
    """Restore landing files from an archive table of numbered lines and return the file count.

    A file whose only line is null is written empty.
    """
    sorted_lines = array_compact(
        sort_array(collect_list(struct("line_no", "line")))["line"]
    )
    chunk_index = floor(col("line_no") / lines_per_piece).alias("piece")
    return text_files.write_files(
        lines.groupBy("file_path", chunk_index).agg(sorted_lines.alias("lines")), folder
    )


def with_lineage(
    df: DataFrame, folder: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add ``source_file`` (relative to ``folder``) and ``ingested_at`` to each row of a file scan.

    The ingestion time defaults to the current timestamp, which in a stream is the micro-batch timestamp.
    """
    return df.withColumns(
        {
            "source_file": text_files.relative_path(df.sparkSession, folder),
            "ingested_at": lit(ingested_at) if ingested_at else current_timestamp(),
        }
    )


def parse_records(lines: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Replace the ``line`` column with the parsed ``schema`` fields and the rescued data columns.

    Unknown fields, type mismatches and lines that are not a JSON object never fail the load.
    They go to the JSON object ``rescued_data``, with their names in ``rescued_fields``. Blank lines are
    skipped. Field names must match exactly, and hyphens become underscores in column names.
    """
    line = col("line")
    fields = col("_fields")
    rescued_names = col("_misfits")
    rescued = map_filter(
        json_text.members(line), lambda name, _: array_contains(rescued_names, name)
    )
    is_corrupt = fields.isNull()
    has_schema_drift = size(rescued_names) > 0
    return (
        lines.filter(is_record(line))
        # The generator blocks predicate pushdown, which would make downstream filters parse each line again.
        .withColumn(
            "_fields", explode(array(json_text.record_fields(line, schema.names)))
        )
        .withColumn("_misfits", _rescued_field_names(fields, schema))
        .select(
            *[
                fields[f.name].try_cast(f.dataType).alias(f.name.replace("-", "_"))
                for f in schema
            ],
            when(is_corrupt, to_json(struct(line.alias(json_text.CORRUPT_RECORD))))
            .when(has_schema_drift, json_text.to_json_object(rescued))
            .alias("rescued_data"),
            when(is_corrupt, json_text.CORRUPT_RECORD)
            .when(has_schema_drift, array_join(sort_array(rescued_names), ","))
            .alias("rescued_fields"),
            *[name for name in lines.columns if name != "line"],
        )
    )


def _rescued_field_names(fields: Column, schema: StructType) -> Column:
    """Return the names of fields that are not in ``schema`` or cannot be cast to their declared type."""
    unknown = array_except(map_keys(fields), lit(schema.names))
    type_mismatches = [
        when(
            fields[f.name].isNotNull() & fields[f.name].try_cast(f.dataType).isNull(),
            f.name,
        )
        for f in schema
        if f.dataType != StringType()
    ]
    return (
        concat(unknown, array_compact(array(*type_mismatches)))
        if type_mismatches
        else unknown
    )


def read_with_rescue(
    spark: SparkSession,
    folder: str,
    ingested_at: datetime | None = None,
    pattern: str = DATA_FILES,
    schema: StructType = RECORD_SCHEMA,
) -> DataFrame:
    """Read the files under ``folder`` that match ``pattern`` as raw rows with rescued fields and lineage."""
    lines = text_files.scan_lines(spark.read, folder, pattern)
    return parse_records(with_lineage(lines, folder, ingested_at), schema)


def read_landing(
    spark: SparkSession,
    folder: str,
    pattern: str = DATA_FILES,
    schema: StructType | None = RECORD_SCHEMA,
) -> DataFrame:
    """Preview the data files with Spark's JSON reader; ``schema=None`` infers every field.

    With a schema this reader silently drops unknown fields, so use :func:`read_with_rescue` for ingestion.
    """
    return spark.read.options(**text_files.recursive_read_options(pattern)).json(
        folder, schema=schema
    )
