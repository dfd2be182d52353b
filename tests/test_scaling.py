"""Test that jobs avoid unnecessary computation, shuffles and broadcasts. All data is synthetic."""

import json
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    spark_partition_id,
    xxhash64,
)

from loadlens import session
from loadlens.functions import buckets, json_text
from loadlens.jobs import refresh
from loadlens.models import hourly_forecast
from loadlens.operators import cleaning, growth, quality, widening
from loadlens.plans import forecasts, models, steps
from loadlens.plans.layers import DEFAULT_SETTINGS
from loadlens.sources import landing, tables
from loadlens.sources import warehouse as warehouses
from loadlens.sources.inputs import input_path, read_input
from loadlens.storage import materialize, total_bytes
from tests.rows import (
    day,
    hour,
    period,
    raw_row,
    make_raw_table_from_series,
    make_raw_table,
    source_record,
    values,
)
from tests.rows import table as input_table


@pytest.fixture
def plan(capsys):
    """Return a helper that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df, mode="simple"):
        df.collect()
        df.explain(mode=mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def moved(plan):
    """Return a helper that gets the row count of a DataFrame's largest shuffle or broadcast."""

    def get_max_exchange_rows(df, exchange_type="Shuffle"):
        row_counts = re.findall(
            rf"{exchange_type}QueryStage .*rowCount=([\d.E+]+)", plan(df, "formatted")
        )
        return max(map(float, row_counts))

    return get_max_exchange_rows


@pytest.fixture(scope="module")
def two_days(spark):
    """Return two days of readings for each of two regions, stored in a single file."""
    return materialize(
        make_raw_table_from_series(
            spark, {region: dict.fromkeys(range(48), 100) for region in "AB"}
        ).coalesce(1)
    )


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_upserted_hours_are_not_broadcast(warehouse, two_days, moved):
    hourly_df = materialize(refresh.derive(tables.HOURLY, two_days, DEFAULT_SETTINGS))
    warehouse.publish(tables.HOURLY, hourly_df)
    warehouse.upsert(
        tables.HOURLY,
        hourly_df.filter("region_code = 'A'").withColumn("units", lit("kWh")),
    )
    assert moved(warehouse.read(tables.HOURLY), "Broadcast") == 1
    assert (
        values(warehouse.read(tables.HOURLY), "region_code", "units")
        == [("A", "kWh")] * 48 + [("B", "MWh")] * 48
    )


def test_lookups_are_exact_despite_bucket_collisions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 1)
    monkeypatch.setattr(warehouses, "BROADCAST_KEYS", 0)

    def make_hourly_df(*rows):
        return spark.createDataFrame(
            list(rows), "region_code string, hour_utc timestamp, n int"
        )

    warehouse.publish(
        tables.HOURLY,
        make_hourly_df(("A", hour(0), 1), ("B", hour(0), 2), (None, hour(0), 3)),
    )
    warehouse.upsert(
        tables.HOURLY, make_hourly_df((None, hour(0), 4), ("A", hour(1), 5))
    )
    lookup_keys_df = make_hourly_df(
        ("A", hour(0), 0), ("A", hour(0), 0), (None, hour(0), 0)
    ).drop("n")
    assert values(warehouse.matching(tables.HOURLY, lookup_keys_df), "n") == [1, 4]


def test_deduplication_shuffles_one_row_per_region_day(two_days, moved):
    assert moved(cleaning.get_latest_readings(two_days)) == 4


def test_hourly_timestamps_round_trip_through_daily_packing(spark):
    hours = [datetime(1969, 12, 31, 23), datetime(1970, 1, 1), hour(23), hour(24)]
    latest_df = cleaning.get_latest_readings(
        make_raw_table(
            spark, [raw_row("A", timestamp, None) for timestamp in hours * 2]
        )
    )
    assert values(latest_df, "hour_utc", "deliveries") == [
        (timestamp, 2) for timestamp in hours
    ]


def test_cleaning_shuffles_one_row_per_region_day(two_days, moved):
    assert moved(cleaning.clean_hourly(two_days)) == 4


def test_as_of_readings_shuffle_one_row_per_region_day(two_days, moved):
    assert (
        moved(
            growth.get_readings_as_of(
                cleaning.parse_readings(two_days), [day(600), day(700)]
            )
        )
        == 4
    )


def test_revision_audit_counts_distinct_values_only_for_revised_hours(
    spark, two_days, plan
):
    raw_df = two_days.union(make_raw_table(spark, [raw_row("A", 0, None, load=2)]))
    audit_df = quality.audit_revisions(cleaning.parse_readings(raw_df))
    assert re.search(
        r"SortMergeJoin \[region_code#\d+, day_utc#\d+\].*array_contains",
        plan(audit_df),
    )
    assert values(audit_df, "hour_utc", "distinct_values", "displaced_good") == [
        (hour(0), 2, True)
    ]


def test_rows_without_rescued_data_skip_json_parsing(spark, plan):
    raw_df = materialize(
        make_raw_table(
            spark, [raw_row("A", 0, 1), raw_row("B", 0, 1, rescued='{"a.b":1}')]
        )
    )
    promoted_df = widening.promote_rescued_fields(raw_df)
    assert "IsNull(rescued_data)" in plan(promoted_df)
    unpivoted_df = widening.unpivot_promoted_columns(
        widening.promote_rescued_fields(materialize(promoted_df))
    )
    assert values(unpivoted_df, "respondent", "column_name", "column_value") == [
        ("A", None, None),
        ("B", "a.b", "1"),
    ]


def test_hourly_model_does_not_materialize_label_column(two_days, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        hourly_forecast,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    predictions_df = hourly_forecast.fit_predict_day_ahead(
        cleaning.clean_hourly(two_days)
    )
    assert values(predictions_df, "prediction_mwh") == [100] * 48
    assert "naive_mwh" in materialized_columns and "step" not in materialized_columns


def test_partition_count_scales_with_input_size_and_preserves_user_config(
    spark, two_days, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", 1)
    new_session = spark.newSession()
    partition_counts = []
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    for _ in range(2):
        two_days.write.mode("append").parquet(input_path(str(tmp_path), "raw_demand"))
        read_input(new_session, str(tmp_path), "raw_demand")
        partition_counts.append(
            int(new_session.conf.get("spark.sql.files.minPartitionNum"))
        )
    assert partition_counts[1] == pytest.approx(2 * partition_counts[0], rel=0.01)
    assert (
        int(
            new_session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        == partition_counts[1]
    )
    assert (
        new_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"
    )


def test_hourly_table_write_shuffles_one_row_per_region_day(
    warehouse, two_days, moved, monkeypatch
):
    written_dfs, original_write = {}, warehouse._write
    monkeypatch.setattr(
        warehouse,
        "_write",
        lambda table, df, dest: original_write(
            table, written_dfs.setdefault(table, df), dest
        ),
    )
    assert (
        refresh.build_table(
            warehouse, tables.HOURLY, two_days, DEFAULT_SETTINGS
        ).count()
        == 96
    )
    assert moved(written_dfs[tables.HOURLY]) == 4


def test_daily_packing_preserves_per_hour_values_on_write(spark, warehouse):
    rows = [
        *[
            raw_row(
                "A", n, 100 + n, name=None if n == 5 else "Alpha", file="ab"[n > 40]
            )
            for n in range(48)
        ],
        *[raw_row("B", n, 7 if n < 24 else 1000, units=None) for n in range(30)],
        *[raw_row("C", n, None) for n in (*range(24), 30, 2000)],
        raw_row("A", datetime(1969, 12, 31, 23), "x"),
        raw_row("A", 3, 900, load=2),
    ]
    raw_df = make_raw_table(spark, rows * 2)
    stored_rows = refresh.build_table(
        warehouse, tables.HOURLY, raw_df, DEFAULT_SETTINGS
    ).collect()
    assert set(stored_rows) == set(
        refresh.derive(tables.HOURLY, raw_df, DEFAULT_SETTINGS).collect()
    )
    expected = {
        (region, raw_period): (name, value, units, file)
        for region, raw_period, name, _, value, units, _, file, _ in rows
    }
    assert len(stored_rows) == len(expected)
    for row in stored_rows:
        actual = row.region_name, row.demand_raw, row.units, row.source_file
        assert actual == expected[row.region_code, period(row.hour_utc)]
    assert [
        row.demand_mwh
        for row in stored_rows
        if row.region_code == "B" and row.quality_flag != "ok"
    ] == [1000] * 6


def test_tables_use_zstd_unless_codec_is_configured(spark):
    new_session, codecs = spark.newSession(), []
    for _ in range(2):
        stored_df = warehouses.Warehouse.scratch(new_session).publish(
            tables.RAW, make_raw_table(new_session, [raw_row("A", 0, 100)])
        )
        codecs.append({path.split(".")[-2] for path in stored_df.inputFiles()})
        new_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert codecs == [{"zstd"}, {"snappy"}]


def test_schema_conforming_records_skip_fallback_parser(spark, monkeypatch):
    monkeypatch.setattr(
        json_text,
        "verbatim_fields",
        lambda text: create_map(lit("value"), lit("careful")),
    )
    lines = [(json.dumps(source_record("A", 0, value)),) for value in ("1.50", 1.5)]
    assert values(
        landing.parse_records(spark.createDataFrame(lines, "line string")), "value"
    ) == ["1.50", "careful"]


def test_fast_path_parser_matches_fallback_parser(spark):
    # Synthetic JSON lines, most of them intentionally malformed.
    literals = [
        '"1"',
        '""',
        "null",
        "1.50",
        r'"å\"\\\n"',
        r'"\ud800"',
        r'"\x"',
        r'"\u12"',
        '"\t"',
        '"a, 1.5:["',
    ]
    objects = [
        f'{{"a.b": {value},"c":"é"}}'
        for value in (*literals, '"1", "a.b": "2"', '"1" "2"')
    ]
    lines = [
        (text + suffix,)
        for text in (*objects, '{"axb":"1","c":"2"}')
        for suffix in ("", " \r", "\f", "}", ",{}")
    ]
    line_col = col("line")
    parsed_df = spark.createDataFrame([*lines, (None,)], "line string").select(
        json_text.record_fields(line_col, ["a.b", "c"]).alias("single"),
        json_text.verbatim_fields(line_col).alias("careful"),
    )
    fast_path_results, fallback_results = zip(*parsed_df.collect())
    assert fast_path_results == fallback_results and fast_path_results[0] == {
        "a.b": "1",
        "c": "é",
    }


def test_partition_count_scales_with_stored_raw_table_size(spark, monkeypatch):
    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", 1)
    scratch_warehouse = warehouses.Warehouse.scratch(spark.newSession())
    scratch_warehouse.publish(
        tables.RAW, make_raw_table(scratch_warehouse.spark, [raw_row("A", 0, 100)])
    )
    refresh.read_stored_raw(scratch_warehouse)
    assert (
        int(scratch_warehouse.spark.conf.get("spark.sql.files.minPartitionNum"))
        > spark.sparkContext.defaultParallelism
    )


def test_anomaly_scoring_shuffles_one_row_per_region_day(
    spark, two_days, tmp_path, moved, large_tables
):
    two_days.write.parquet(input_path(str(tmp_path), "raw_demand"))
    input_table(spark, "grid_areas", [("A", "Alpha", "UTC")]).write.parquet(
        input_path(str(tmp_path), "grid_areas")
    )
    scores_df = models.contextual_anomaly_scores(spark, str(tmp_path))
    assert moved(scores_df) == 4
    assert values(scores_df, "expected_mwh", "anomaly_score") == [(100, 0)] * 96


def test_small_files_do_not_inflate_large_file_split_size(
    spark, two_days, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", 4096)
    path = input_path(str(tmp_path), "raw_demand")
    history_df = (
        spark.range(1000)
        .crossJoin(two_days)
        .withColumn("value", xxhash64("id", "period").cast("string"))
    )
    history_df.drop("id").coalesce(1).write.option(
        "parquet.block.size", 16_384
    ).parquet(path)
    two_days.write.option("maxRecordsPerFile", 2).mode("append").parquet(path)
    raw_df = read_input(spark.newSession(), str(tmp_path), "raw_demand")
    rows_per_task = Counter(
        values(raw_df.select(spark_partition_id().alias("task")), "task")
    )
    assert rows_per_task.total() == 96_096 and max(rows_per_task.values()) < 10_000


def test_attach_median_shuffles_one_row_per_region_day(
    spark, two_days, tmp_path, moved, large_tables
):
    two_days.write.parquet(input_path(str(tmp_path), "raw_demand"))
    with_median_df = steps.attach_median(spark, str(tmp_path))
    assert moved(with_median_df) == 4
    assert values(with_median_df, "median_mwh") == [100] * 96


@pytest.mark.parametrize("query", [steps.attach_bounds, forecasts.backtest_sweep])
def test_queries_limit_input_bytes_per_task(
    spark, two_days, tmp_path, monkeypatch, query
):
    path = input_path(str(tmp_path), "raw_demand")
    new_session = spark.newSession()
    two_days.write.parquet(path)
    bytes_per_task = total_bytes(spark, path) // (
        spark.sparkContext.defaultParallelism + 1
    )
    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", bytes_per_task)
    query(new_session, str(tmp_path))
    assert (
        max(
            row[0]
            for row in new_session.read.parquet(path)
            .select("_metadata.file_block_length")
            .collect()
        )
        <= 2 * bytes_per_task
    )


@pytest.fixture
def regions_per_task(spark, two_days, tmp_path, monkeypatch):
    """Return a helper that counts regions per rollup task, given a target of ten and a large advisory partition size."""

    def count_regions_per_task(module, query):
        path = input_path(str(tmp_path), "raw_demand")
        new_session = spark.newSession()
        num_regions = 100 * spark.sparkContext.defaultParallelism
        captured_dfs = []
        raw_df = (
            spark.range(num_regions // 2)
            .crossJoin(two_days)
            .withColumn("respondent", concat("respondent", "id"))
        )
        raw_df.drop("id").coalesce(1).write.parquet(path)
        monkeypatch.setattr(
            session,
            "READING_BYTES_PER_TASK",
            10 * total_bytes(spark, path) // num_regions,
        )
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or df
        )
        new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
        new_session.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        )
        query(new_session, str(tmp_path))
        partition_by_region = dict(
            captured_dfs[0].select("region_code", spark_partition_id()).collect()
        )
        assert len(partition_by_region) == num_regions
        return Counter(partition_by_region.values()).values()

    return count_regions_per_task


def test_monthly_rollup_tasks_stay_small_regardless_of_advisory_size(regions_per_task):
    assert max(regions_per_task(steps, steps.attach_bounds)) < 50


def test_sweep_daily_rollup_tasks_stay_small_regardless_of_advisory_size(
    regions_per_task,
):
    assert max(regions_per_task(forecasts, forecasts.backtest_sweep)) < 50


def sweep_in_a_reused_session(spark, data_dir):
    """Run the backtest sweep in a session whose partition settings were tuned by an earlier job and then unset."""
    original_keys = spark.conf.getAll.keys()
    read_input(spark, data_dir, "raw_demand")
    for key in spark.conf.getAll.keys() - original_keys:
        if key.startswith("spark."):
            spark.conf.unset(key)
    return forecasts.backtest_sweep(spark, data_dir)


def test_sweep_daily_rollup_tasks_stay_small_in_reused_session(regions_per_task):
    assert max(regions_per_task(forecasts, sweep_in_a_reused_session)) < 50


def test_input_bytes_per_task_stay_bounded_in_reused_session(
    spark, two_days, tmp_path, monkeypatch
):
    path = input_path(str(tmp_path), "raw_demand")
    new_session = spark.newSession()
    two_days.coalesce(1).write.parquet(path)
    bytes_per_task = total_bytes(spark, path) // (
        4 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(session, "READING_BYTES_PER_TASK", bytes_per_task)
    sweep_in_a_reused_session(new_session, str(tmp_path))
    assert (
        max(
            row[0]
            for row in new_session.read.parquet(path)
            .select("_metadata.file_block_length")
            .collect()
        )
        <= 2 * bytes_per_task
    )


def test_tune_partitioning_reapplies_unset_config_and_preserves_user_overrides(spark):
    new_session = spark.newSession()
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    session.tune_partitioning(
        new_session, 2 * num_tasks * session.READING_BYTES_PER_TASK
    )
    new_session.conf.unset("spark.sql.files.minPartitionNum")
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.tune_partitioning(new_session, num_tasks * session.READING_BYTES_PER_TASK)
    assert new_session.conf.get("spark.sql.files.minPartitionNum") == str(num_tasks)
    assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert new_session.conf.get(
        "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    ) == str(2 * num_tasks)
