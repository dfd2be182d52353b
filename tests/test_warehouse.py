"""Test warehouse table overwrites, upserts, failure recovery and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadlens import storage
from loadlens.sources import warehouse as warehouses
from loadlens.sources.tables import Partitioning, Table
from loadlens.sources.warehouse import Warehouse
from tests.rows import values, write_lines

UNPARTITIONED_TABLE = Table("plain", "It's a test table")
COUNTS_TABLE = Table(
    "counts", "Counts by part and key", Partitioning("part"), ("key", "part")
)


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n long, part string")


def add_up(rows):
    return rows.groupBy("key", "part").agg(F.sum("n").alias("n"))


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def list_table_files(warehouse, table, pattern="**/*.parquet"):
    return set(to_local_path(warehouse.path(table)).glob(pattern))


def test_publish_overwrites_rows_and_schema_and_sets_comment(spark, warehouse):
    warehouse.publish(UNPARTITIONED_TABLE, spark.range(5))
    warehouse.publish(UNPARTITIONED_TABLE, counts(spark, ("a", 1, "x")))
    assert values(spark.table(warehouse.name(UNPARTITIONED_TABLE))) == [("a", 1, "x")]
    assert (
        spark.catalog.getTable(warehouse.name(UNPARTITIONED_TABLE)).description
        == UNPARTITIONED_TABLE.comment
    )


def test_namespace_can_use_default_catalog_location(spark):
    assert (
        Warehouse(spark, "own_folder")
        .publish(UNPARTITIONED_TABLE, spark.range(3))
        .count()
        == 3
    )


def test_tables_can_be_reopened_without_metastore(spark, warehouse):
    warehouse.publish(COUNTS_TABLE, counts(spark, ("a", 1, "007")))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", warehouse.location)
    assert values(reopened.read(COUNTS_TABLE)) == [("a", 1, "007")]
    warehouse.upsert(COUNTS_TABLE, counts(spark, ("a", 2, "007")))
    assert values(reopened.read(COUNTS_TABLE)) == [("a", 2, "007")]


def test_failed_write_leaves_previous_table_readable_via_catalog(spark, warehouse):
    warehouse.publish(UNPARTITIONED_TABLE, spark.range(5))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.publish(
            UNPARTITIONED_TABLE,
            spark.range(5).filter("id < 4 OR raise_error('made-up failure') IS NULL"),
        )
    assert (
        values(spark.table(warehouse.name(UNPARTITIONED_TABLE)), "id")
        == values(warehouse.read(UNPARTITIONED_TABLE), "id")
        == [0, 1, 2, 3, 4]
    )
    assert (
        spark.catalog.getTable(warehouse.name(UNPARTITIONED_TABLE)).description
        == UNPARTITIONED_TABLE.comment
    )
    with pytest.raises(LookupError):
        warehouse.read(COUNTS_TABLE)


def test_publish_does_not_overwrite_unowned_directory(spark, tmp_path):
    unowned_file = tmp_path / UNPARTITIONED_TABLE.name / "precious.txt"
    write_lines(unowned_file, ["keep me"])
    with pytest.raises(FileExistsError):
        Warehouse(spark, "shared_folder", str(tmp_path)).publish(
            UNPARTITIONED_TABLE, spark.range(1)
        )
    assert unowned_file.exists()


def test_publish_does_not_drop_unowned_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.name(UNPARTITIONED_TABLE, "_draft"))
    with pytest.raises(FileExistsError):
        warehouse.publish(UNPARTITIONED_TABLE, spark.range(1))
    assert spark.table(warehouse.name(UNPARTITIONED_TABLE, "_draft")).count() == 2


def test_replace_partition_overwrites_or_clears_only_target_partition(spark, warehouse):
    warehouse.publish(
        COUNTS_TABLE, counts(spark, ("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"))
    )
    untouched_files = list_table_files(warehouse, COUNTS_TABLE, "part=z/*.parquet")
    warehouse.replace_partition(COUNTS_TABLE, counts(spark, ("b", 9, "x")), "x")
    warehouse.replace_partition(COUNTS_TABLE, counts(spark), "y")
    assert values(warehouse.read(COUNTS_TABLE)) == [("a", 3, "z"), ("b", 9, "x")]
    assert untouched_files and untouched_files <= list_table_files(
        warehouse, COUNTS_TABLE
    )


def test_upserts_are_visible_via_catalog_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_CHANGE_SETS", 2)
    warehouse.publish(
        COUNTS_TABLE,
        counts(spark, ("a", 1, "x"), ("b", 1, "x"), (None, 1, "x"), ("d", 1, "x")),
    )
    original_path = warehouse.path(COUNTS_TABLE)
    warehouse.upsert(COUNTS_TABLE, counts(spark, ("b", 2, "x"), (None, 2, "x")))
    warehouse.upsert(
        COUNTS_TABLE,
        counts(spark, ("b", 3, "x")),
        removed=counts(spark, ("d", 0, "x")).drop("n"),
    )
    assert values(warehouse.read(COUNTS_TABLE)) == [
        (None, 2, "x"),
        ("a", 1, "x"),
        ("b", 3, "x"),
    ]
    warehouse.upsert(COUNTS_TABLE, counts(spark, ("c", 4, "y"), (None, 4, "x")))
    assert warehouse.state(COUNTS_TABLE.name)["changes"] == [3]

    expected = [(None, 4, "x"), ("a", 1, "x"), ("b", 3, "x"), ("c", 4, "y")]
    for _ in range(2):
        assert values(spark.table(warehouse.name(COUNTS_TABLE))) == expected
        assert (
            spark.catalog.getTable(warehouse.name(COUNTS_TABLE)).description
            == COUNTS_TABLE.comment
        )
        warehouse.compact(COUNTS_TABLE)
    assert [
        (t.name, t.tableType) for t in spark.catalog.listTables(warehouse.namespace)
    ] == [("counts", "EXTERNAL")]
    assert warehouse.unused_folders(COUNTS_TABLE) == [
        original_path,
        f"{original_path}-changes",
    ]


@pytest.mark.parametrize("first_write", ["publish", "upsert"])
def test_lookup_excludes_superseded_and_deleted_rows(spark, warehouse, first_write):
    initial_df = counts(
        spark, ("a", 1, "x"), ("b", 1, "x"), (None, 1, "x"), ("b", 1, "y")
    )
    getattr(warehouse, first_write)(COUNTS_TABLE, initial_df)
    warehouse.upsert(
        COUNTS_TABLE,
        counts(spark, (None, 2, "x")),
        removed=counts(spark, ("b", 0, "x")).drop("n"),
    )
    expected = [(None, 2, "x"), ("a", 1, "x"), ("b", 1, "y")]
    assert (
        values(warehouse.matching(COUNTS_TABLE, initial_df.union(initial_df).drop("n")))
        == values(warehouse.read(COUNTS_TABLE))
        == expected
    )
    assert warehouse.matching(COUNTS_TABLE, counts(spark).drop("n")).isEmpty()


@pytest.mark.parametrize("crashing", ["set_state", "_define_view"])
def test_accumulate_applies_changes_exactly_once_after_crash(
    spark, warehouse, monkeypatch, crashing
):
    warehouse.accumulate(
        COUNTS_TABLE, counts(spark, ("a", 1, "x"), ("b", 1, "x")), add_up, "first"
    )

    def crash(*_args):
        raise InterruptedError

    changes_df = counts(spark, ("a", 10, "x"), ("a", 5, "y"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, crashing, crash)
        warehouse.accumulate(COUNTS_TABLE, changes_df, add_up, "second")
    assert values(spark.table(warehouse.name(COUNTS_TABLE))) == [
        ("a", 1, "x"),
        ("b", 1, "x"),
    ]
    for _ in range(2):
        assert values(
            warehouse.accumulate(COUNTS_TABLE, changes_df, add_up, "second")
        ) == [("a", 5, "y"), ("a", 11, "x")]
    assert values(warehouse.read(COUNTS_TABLE)) == [
        ("a", 5, "y"),
        ("a", 11, "x"),
        ("b", 1, "x"),
    ]


def test_rejects_sql_injection_and_path_traversal_in_names(spark, warehouse):
    with pytest.raises(ValueError):
        Warehouse(spark, "a`; DROP")
    with pytest.raises(ValueError):
        warehouse.replace_partition(COUNTS_TABLE, counts(spark), "x/../..")


def test_materialize_uses_checkpoint_dir_or_falls_back_to_warehouse_dir(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")

    def materializes_under(directory):
        files = storage.materialize(session.range(3)).inputFiles()
        return {to_local_path(file).is_relative_to(directory) for file in files} == {
            True
        }

    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materializes_under(tmp_path)
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materializes_under(to_local_path(spark.conf.get("spark.sql.warehouse.dir")))


def test_scratch_namespaces_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(warehouses, "_scratch_warehouses", [])
    scratch = Warehouse.scratch(spark)
    scratch.publish(UNPARTITIONED_TABLE, spark.range(1))
    warehouses.drop_scratch_warehouses()
    assert (
        not spark.catalog.databaseExists(scratch.namespace)
        and not to_local_path(scratch.location).exists()
    )
