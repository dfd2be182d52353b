"""Build each warehouse layer from its persisted upstream layer, resuming safely after an interruption."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    count_distinct,
    lit,
    xxhash64,
    zeroifnull,
)

from loadlens.operators import (
    cleaning,
    forecast,
    growth,
    load_audit,
    quality,
    reports,
    rollups,
    tallies,
    widening,
)
from loadlens.session import tune_partitioning
from loadlens.settings import Settings
from loadlens.sources import landing, text_files
from loadlens.sources.tables import (
    COVERAGE,
    DAILY,
    FORECAST_EVAL,
    GROWTH,
    HOURLY,
    MONTHLY,
    QUARANTINE,
    RAW,
    RAW_MERGED,
    Table,
)
from loadlens.sources.warehouse import Warehouse, arrange
from loadlens.storage import materialize, total_bytes

log = logging.getLogger(__name__)

# Maps each derived table to its upstream table, in build order.
UPSTREAM_TABLES = {
    HOURLY: RAW,
    COVERAGE: HOURLY,
    DAILY: HOURLY,
    MONTHLY: HOURLY,
    GROWTH: MONTHLY,
    FORECAST_EVAL: DAILY,
}

# Pre-aggregate statistics for tables that are too large to rescan for every report.
_STATS_COLLECTORS = {RAW: tallies.tally_raw, HOURLY: tallies.tally_hourly}

# The pre-aggregated statistic or column summed as each table's control total, for quickly comparing two builds.
_CONTROL_METRICS = {
    RAW: "rescued",
    HOURLY: "usable_mwh",
    COVERAGE: "hours_expected",
    DAILY: "peak_load_mw",
    MONTHLY: "energy_mwh",
    GROWTH: "avg_load_last_12_mw",
    FORECAST_EVAL: "days_scored",
}


def _get_table_settings(table: Table, settings: Settings) -> tuple:
    """Return the settings that a derived table depends on, with the run date truncated to the month."""
    s = settings
    return {
        HOURLY: (s.spike_factor, s.drop_factor, s.strict),
        GROWTH: (s.run_date.replace(day=1), s.total_code, s.cagr_years),
        FORECAST_EVAL: (s.window_days, s.min_hours),
    }.get(table, ())


def derive(table: Table, upstream_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute a derived table from the rows of its upstream table."""
    transforms = {
        HOURLY: lambda *inputs: cleaning.clean_hourly(*inputs).drop("median_mwh"),
        COVERAGE: lambda hourly_df: quality.coverage_report(
            quality.coverage(hourly_df)
        ),
        DAILY: rollups.daily_rollup,
        MONTHLY: rollups.monthly_rollup,
        GROWTH: growth.growth_report,
        FORECAST_EVAL: forecast.backtest,
    }
    return transforms[table](upstream_df, *_get_table_settings(table, settings))


def build_table(
    warehouse: Warehouse,
    table: Table,
    upstream_df: DataFrame,
    settings: Settings,
    **facts: str | int,
) -> DataFrame:
    """Overwrite a derived table and read it back. Building the hourly table also quarantines rejected rows."""
    if table != HOURLY:
        return warehouse.publish(table, derive(table, upstream_df, settings), **facts)
    rejected_df = cleaning.get_rejected_rows(cleaning.select_series(upstream_df))
    warehouse.publish(QUARANTINE, rejected_df.withColumn("load_id", lit("rebuild")))
    hourly_df = cleaning.clean_hourly(
        upstream_df,
        *_get_table_settings(table, settings),
        arrange=partial(arrange, table),
    )
    return warehouse.publish(
        table, hourly_df.drop("median_mwh"), arranged=True, **facts
    )


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**text_files.recursive_read_options("*"))
        .load(path)
        .drop("content")
    )
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{path}:{file_count}:{digest}"


def rebuild(
    warehouse: Warehouse, raw_df: DataFrame, raw_fingerprint: str, settings: Settings
) -> dict[str, int]:
    """Bring the six derived tables up to date with ``raw_df`` and return the run number that built each.

    Once fully written, a table records its input version and settings, and is skipped while these are unchanged.
    Its previous rows remain readable until it is replaced, including when the write fails.
    """
    run_number = warehouse.state("rebuild").get("runs", 0) + 1
    warehouse.set_state("rebuild", {"runs": run_number})
    for table, upstream in UPSTREAM_TABLES.items():
        input_version = (
            raw_fingerprint if upstream == RAW else warehouse.version(upstream)
        )
        build_metadata = {
            "input": input_version,
            "parameters": repr(_get_table_settings(table, settings)),
        }
        if not build_metadata.items() <= warehouse.facts(table).items():
            log.info("run %d builds %s", run_number, warehouse.name(table))
            upstream_df = raw_df if upstream == RAW else warehouse.read(upstream)
            build_table(
                warehouse,
                table,
                upstream_df,
                settings,
                built_in_run=run_number,
                **build_metadata,
            )
    return {
        table.name: warehouse.facts(table)["built_in_run"] for table in UPSTREAM_TABLES
    }


def get_raw_tables(warehouse: Warehouse) -> list[Table]:
    """Return the raw table and, if it exists, the table of rows merged since the raw table was written."""
    return [RAW, RAW_MERGED] if warehouse.exists(RAW_MERGED) else [RAW]


def read_stored_raw(warehouse: Warehouse) -> DataFrame:
    """Union the tables from :func:`get_raw_tables` and tune the session's partitioning for their size."""
    spark = warehouse.spark
    raw_tables = get_raw_tables(warehouse)
    tune_partitioning(
        spark, sum(total_bytes(spark, warehouse.path(table)) for table in raw_tables)
    )
    return reduce(
        DataFrame.union,
        [warehouse.read(table).select(*cleaning.RAW_COLUMNS) for table in raw_tables],
    )


def rebuild_from_stored(warehouse: Warehouse, settings: Settings) -> dict[str, int]:
    """Run :func:`rebuild` on stored raw rows. Files are fingerprinted because streams append without a new version."""
    versions = [
        (
            warehouse.version(t),
            compute_path_fingerprint(warehouse.spark, warehouse.path(t)),
        )
        for t in get_raw_tables(warehouse)
    ]
    return rebuild(warehouse, read_stored_raw(warehouse), repr(versions), settings)


@dataclass(frozen=True)
class RefreshReport:
    """Cross-layer quality checks, the growth leaderboard and the best forecast methods, read from stored tables.

    The raw and cleaned tables are each scanned once. ``tallied`` holds their pre-aggregated stats and is not exported.
    """

    rescue_audit: DataFrame
    cleaning_audit: DataFrame
    flag_counts: DataFrame
    coverage: DataFrame
    leaderboard: DataFrame
    best_methods: DataFrame
    tallied: Mapping[Table, DataFrame] = field(default_factory=dict, compare=False)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "RefreshReport":
        """Build the report from a warehouse that contains all seven tables."""
        table_stats = {
            table: materialize(collector(warehouse.read(table)))
            for table, collector in _STATS_COLLECTORS.items()
        }
        raw_stats_df = table_stats[RAW]
        hourly_stats_df = table_stats[HOURLY]
        return cls(
            rescue_audit=load_audit.rescue_audit(raw_stats_df),
            cleaning_audit=quality.audit_cleaning(raw_stats_df, hourly_stats_df),
            flag_counts=quality.flag_counts(hourly_stats_df).orderBy(
                "region_code", "quality_flag"
            ),
            coverage=warehouse.read(COVERAGE).orderBy("pct_usable", "region_code"),
            leaderboard=reports.build_growth_leaderboard(warehouse.read(GROWTH)),
            best_methods=reports.best_methods(warehouse.read(FORECAST_EVAL)).orderBy(
                "mape_pct"
            ),
            tallied=table_stats,
        )

    def save(self, folder: str) -> None:
        """Write each report section in full as JSON Lines to a subfolder named after it."""
        for name, df in vars(self).items():
            if name != "tallied":
                df.write.mode("overwrite").option("timeZone", "UTC").json(
                    f"{folder}/{name}"
                )


def full_refresh(
    warehouse: Warehouse,
    landing_folder: str,
    settings: Settings,
    history: DataFrame | None = None,
    ingested_at: datetime | None = None,
    pattern: str = landing.DATA_FILES,
    adopt_new_fields: bool = False,
) -> RefreshReport:
    """Overwrite all seven tables from the landing files and any previously loaded raw rows in ``history``.

    Data from earlier refreshes and merges is discarded. The report is returned and also saved under ``_reports``
    in the warehouse location. With ``adopt_new_fields``, rescued fields are promoted to raw table columns.
    """
    raw_df = landing.read_with_rescue(
        warehouse.spark, landing_folder, ingested_at, pattern
    )
    if history is not None:
        raw_df = history.select(*cleaning.RAW_COLUMNS).union(
            raw_df.select(*cleaning.RAW_COLUMNS)
        )
    warehouse.publish(
        RAW,
        (
            widening.promote_rescued_fields(materialize(raw_df))
            if adopt_new_fields
            else raw_df
        ),
    )
    if warehouse.exists(RAW_MERGED):
        warehouse.publish(
            RAW_MERGED,
            warehouse.spark.createDataFrame([], warehouse.read(RAW_MERGED).schema),
        )
    rebuild_from_stored(warehouse, settings)
    report = RefreshReport.of(warehouse)
    report.save(f"{warehouse.location}/_reports")
    return report


def control_totals(
    warehouse: Warehouse,
    tables: Sequence[Table] = tuple(_CONTROL_METRICS),
    tallied: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return each table's row count, region count and control total. The hourly and monthly totals should match.

    Tables with stats in ``tallied`` (see :class:`RefreshReport`) are not rescanned, so those stats must be current.
    """

    def summarize_table(table: Table) -> DataFrame:
        region_col = "respondent" if table == RAW else "region_code"
        df = tallied[table] if tallied and table in tallied else warehouse.read(table)
        metric = _CONTROL_METRICS[table]
        control_total = (
            tallies.total(df, metric) if table in _STATS_COLLECTORS else F.sum(metric)
        )
        return df.agg(
            lit(table.name).alias("table_name"),
            tallies.total(df, "rows").alias("row_count"),
            count_distinct(region_col).alias("regions"),
            zeroifnull(control_total.cast("double")).alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))
