"""Spark session setup and tuning for these jobs. The library also runs on any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
STARTUP_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

RECOMMENDED_CONFIG = {
    # Results never depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Readings compress to about four bytes per row, so a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "32m",
    # A landing folder has many small subfolders; by default each would get its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Unlike the legacy default, this timestamp encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Preserves the JSON types of rescued values even when a nested object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# About a million readings, which use roughly 200 MB of memory when a task sorts them.
READING_BYTES_PER_TASK = 4 * 2**20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``config`` and cluster settings override the recommended defaults."""
    builder = SparkSession.builder.appName("loadlens").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in RECOMMENDED_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, RECOMMENDED_CONFIG[key])
    return spark


def tune_partitioning(spark: SparkSession, reading_bytes: int) -> None:
    """Scale scan and shuffle partition counts with the on-disk size of the readings to keep task size bounded.

    Readings take fifty times their on-disk size in memory, far more than Spark's defaults allow for. The settings
    persist for the session and are reapplied on the next call if unset. Values set by the caller or the cluster
    are left unchanged.
    """
    num_partitions = reading_bytes // READING_BYTES_PER_TASK
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return
    shuffle_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    target_config = {
        "spark.sql.files.minPartitionNum": num_partitions,
        # Each file also adds an open cost, so many small files would inflate the split size of large ones.
        "spark.sql.files.openCostInBytes": READING_BYTES_PER_TASK // 16,
        "spark.sql.files.maxPartitionBytes": 2 * READING_BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * READING_BYTES_PER_TASK,
        # Otherwise a cluster-level advisory size would coalesce partitions into tasks of many millions of rows.
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_partitions,
    }
    current_config = spark.conf.getAll
    for key, value in target_config.items():
        # This copy distinguishes values set here from the caller's. It remains when the setting itself is unset.
        last_tuned = current_config.get(f"loadlens.{key}")
        if key not in current_config or (
            current_config[key] == last_tuned and value > int(last_tuned)
        ):
            spark.conf.set(key, value)
            spark.conf.set(f"loadlens.{key}", value)
