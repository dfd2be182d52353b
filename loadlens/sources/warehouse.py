"""Parquet tables in a catalog namespace, with full overwrites and upserts by key.

New rows are always written to a new directory first. A small state file is then updated, followed by the catalog.
A failed write therefore leaves the table unchanged, and a session without a persistent metastore can recover it.

Upserts are merge-on-read and write only the changed rows. Until ``compact`` runs, the table name refers to a
view that merges them with the base rows. Each table supports one writer at a time.
"""

import atexit
import hashlib
import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, max_by, struct

from loadlens import storage
from loadlens.functions import buckets
from loadlens.functions.expressions import join_null_safe
from loadlens.sources.tables import Table

Partitions = Sequence[int | str]
State = dict[str, Any]

# At this many change sets, the next upsert merges them into one to limit the directories that readers open.
MAX_CHANGE_SETS = 16
# Broadcast up to this many lookup keys (about 5 MB); larger lookups use a shuffle join.
BROADCAST_KEYS = 50_000
# Table compression, unless the session sets a codec. Spark's default barely compresses digits and dictionary codes.
CODEC = "zstd"

# Table property that records which directory and change sets a catalog entry points to.
_VERSION_PROPERTY = "loadlens.rows"
_CURRENT_ROWS_SQL = """
WITH changes AS (SELECT * FROM {changes} WHERE _change BETWEEN {first} AND {last})
SELECT * FROM {base} AS base ANTI JOIN changes ON {same_key}
UNION ALL
SELECT * EXCEPT (_removed, _change, _age)
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _change DESC) AS _age FROM changes)
WHERE _age = 1 AND NOT _removed
"""
# A block is one value of the first key column in a partition, e.g. a region's month. Only changed blocks are shuffled.
_CURRENT_ROWS_BY_BLOCK_SQL = """
WITH changes AS (SELECT * FROM {changes} WHERE _change BETWEEN {first} AND {last}),
touched AS (SELECT DISTINCT {bucket} AS _bucket FROM changes),
versions AS (
    SELECT * FROM changes
    UNION ALL
    SELECT /*+ BROADCAST(touched) */ *, false, 0 FROM {base} AS base SEMI JOIN touched ON {bucket} = _bucket
)
SELECT /*+ BROADCAST(touched) */ * FROM {base} AS base ANTI JOIN touched ON {bucket} = _bucket
UNION ALL
SELECT * EXCEPT (_removed, _change, _newer)
FROM (
    SELECT *, lag(_change, 1, 0) OVER (PARTITION BY {key} ORDER BY _change DESC) AS _newer
    FROM (SELECT * FROM versions DISTRIBUTE BY {block})
)
WHERE _newer = 0 AND NOT _removed
"""
# A table created empty has no base rows, so no extra scan is needed to find the changed blocks.
_CURRENT_CHANGES_BY_BLOCK_SQL = """
SELECT * EXCEPT (_removed, _change, _newer)
FROM (
    SELECT *, lag(_change, 1, 0) OVER (PARTITION BY {key} ORDER BY _change DESC) AS _newer
    FROM (SELECT * FROM {changes} WHERE _change BETWEEN {first} AND {last} DISTRIBUTE BY {block})
)
WHERE _newer = 0 AND NOT _removed
"""

_scratch_warehouses: list["Warehouse"] = []


@atexit.register
def drop_scratch_warehouses() -> None:
    """Drop the namespaces created by ``Warehouse.scratch``. Runs at exit; call it if you stop Spark earlier."""
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            warehouse.spark.sql(
                f"DROP SCHEMA IF EXISTS `{warehouse.namespace}` CASCADE"
            )


class Warehouse:
    """A namespace of tables, created if missing. ``location`` defaults to its location in the catalog."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        create_sql = f"CREATE SCHEMA IF NOT EXISTS `{namespace}` COMMENT 'Hourly electricity demand by region'"
        if location:
            self.location = storage.qualify_path(spark, location)
            spark.sql(f"{create_sql} LOCATION :folder", {"folder": self.location})
        else:
            spark.sql(create_sql)
            self.location = spark.catalog.getDatabase(namespace).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty namespace in shared scratch space that is dropped when the application exits."""
        warehouse = cls(
            spark,
            f"loadlens_{uuid.uuid4().hex}",
            storage.scratch_path(spark, "warehouse"),
        )
        _scratch_warehouses.append(warehouse)
        return warehouse

    def name(self, table: Table, suffix: str = "") -> str:
        """Return the table's quoted, qualified SQL name."""
        return f"`{self.namespace}`.`{table.name}{suffix}`"

    def path(self, table: Table) -> str:
        """Return the directory of the table's base files, which excludes uncompacted changes."""
        return f"{self.location}/{self.state(table.name).get('folder', table.name)}"

    def state(self, state_name: str) -> State:
        """Return the state of a table or job, or an empty dict if there is none."""
        return storage.read_state(
            self.spark, f"{self.location}/_state/{state_name}.json"
        )

    def set_state(self, state_name: str, state: State) -> None:
        """Overwrite the state file of a table or job."""
        storage.write_state(
            self.spark, f"{self.location}/_state/{state_name}.json", state
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or successfully published."""
        return "schema" in self.state(table.name)

    def version(self, table: Table) -> str | None:
        """Return a version ID that changes on every write, or None if the table does not exist."""
        return self.state(table.name).get("version")

    def facts(self, table: Table) -> State:
        """Return the commit metadata of the table's latest write."""
        return self.state(table.name).get("facts", {})

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table by name, optionally filtered to ``partitions``. The result is valid until the next write."""
        return _drop_derived_partition_column(table, self._scan(table, partitions))

    def _scan(self, table: Table, partitions: Partitions | None) -> DataFrame:
        state = self.state(table.name)
        if "schema" not in state:
            raise LookupError(
                f"table {self.name(table)} is absent or was never written to the end"
            )
        self._register(table, state)
        self.spark.catalog.refreshTable(
            self.name(table, "_base" if state["changes"] else "")
        )
        rows = self.spark.table(self.name(table))
        partitioning = table.partitioning
        if partitions is not None:
            rows = rows.filter(col(partitioning.column).isin(list(partitions)))
        return rows

    def _versions(self, table: Table, partitions: Partitions | None) -> DataFrame:
        """Like ``_scan``, but return all row versions, identified by ``_change``, if there are uncompacted changes."""
        state = self.state(table.name)
        base_name = self.name(table, "_base")
        if not state.get("changes"):
            return self._scan(table, partitions)
        self._register(table, state)
        rows = self._change_sets(state, state["changes"])
        if self._has_base_files(state):
            self.spark.catalog.refreshTable(base_name)
            rows = rows.unionByName(
                self.spark.table(base_name).withColumns(
                    {"_removed": lit(False), "_change": lit(0)}
                )
            )
        return (
            rows
            if partitions is None
            else rows.filter(col(table.partitioning.column).isin(list(partitions)))
        )

    def matching(
        self, table: Table, keys: DataFrame, on: Sequence[Column] = ()
    ) -> DataFrame:
        """Semi-join the table with ``keys``, whose columns must be key columns that determine the partition.

        If given, ``on`` supplies the join expressions instead, such as region and day. They must determine the
        first column and the partition. Rows that match no key on those two are filtered out before the shuffle.
        ``keys`` is evaluated up to three times and not deduplicated, so it should be cheap to read and distinct.
        """
        partitioning = table.partitioning
        first_key_col = col(keys.columns[0])
        partitions_agg = collect_set(partitioning.value() if partitioning else lit(0))
        key_count, min_key, max_key, partitions = keys.agg(
            count("*"), F.min(first_key_col), F.max(first_key_col), partitions_agg
        ).first()
        existing = self._versions(table, partitions if partitioning else None).filter(
            first_key_col.isNull() | first_key_col.between(min_key, max_key)
        )
        use_broadcast = key_count <= BROADCAST_KEYS
        join_key = struct(*on or keys.columns)
        if partitioning and not use_broadcast:
            blocks = keys.withColumn(partitioning.column, partitioning.value())
            existing, _ = buckets.split_by_possible_match(
                existing, blocks, [first_key_col, col(partitioning.column)]
            )
        lookup_keys = keys.select(join_key.alias("_key")).hint(
            "broadcast" if use_broadcast else "merge"
        )
        matched = existing.withColumn("_key", join_key).join(
            lookup_keys, "_key", "left_semi"
        )
        if "_change" in matched.columns:
            # Compare versions only among matched rows. Including ``_key`` lets the window reuse the join's shuffle.
            latest_change = F.max("_change").over(
                Window.partitionBy("_key", *table.key)
            )
            matched = matched.withColumn("_newest", latest_change).filter(
                "_change = _newest AND NOT _removed"
            )
        return _drop_derived_partition_column(
            table, matched.drop("_key", "_removed", "_change", "_newest")
        )

    def publish(
        self, table: Table, rows: DataFrame, arranged: bool = False, **facts: Any
    ) -> DataFrame:
        """Replace the table's data, schema and comment once ``rows`` is fully written, and return the new contents.

        Set ``arranged`` if ``rows`` came from :func:`arrange`, to avoid a second shuffle.
        """
        if not self.state(table.name):
            self._require_vacant(table)
        folder = f"{table.name}-{uuid.uuid4().hex}"
        prepared = _prepare_for_write(table, rows, arranged)
        self._write(table, prepared, f"{self.location}/{folder}")
        self._commit(table, _initial_table_state(prepared, folder), facts)
        return self.read(table)

    def create(self, table: Table, template: DataFrame, **facts: Any) -> None:
        """Create an empty table with the schema of ``template`` in a directory named after it, unless it exists."""
        if not self.exists(table):
            self._require_vacant(table)
            storage.make_folder(self.spark, self.path(table))
            self._commit(
                table,
                _initial_table_state(_prepare_for_write(table, template), table.name),
                facts,
            )

    def replace_partition(self, table: Table, rows: DataFrame, partition: str) -> None:
        """Overwrite one named partition, such as a load, with ``rows``. Safe to retry if interrupted."""
        if not re.fullmatch(r"[\w-]+", partition, re.ASCII):
            raise ValueError(
                f"partitions are named by letters, digits, hyphens and underscores: {partition!r}"
            )
        column = table.partitioning.column
        self.create(table, rows.withColumn(column, lit(partition)))
        rows.drop(column).hint("rebalance").write.mode("overwrite").parquet(
            f"{self.path(table)}/{column}={partition}"
        )
        self._commit(table, self.state(table.name))
        self._add_partitions(self.name(table), column, [partition])

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Insert only rows whose key is not yet in the table, so the call is idempotent."""
        self.create(table, rows)
        existing = self.matching(table, rows.select(*table.key))
        self.upsert(
            table, join_null_safe(rows, existing.hint("merge"), table.key, "left_anti")
        )

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        removed: DataFrame | None = None,
        **facts: Any,
    ) -> DataFrame:
        """Upsert ``rows`` by key and delete the ``removed`` keys. Keys must be unique across both inputs.

        Returns the upserted rows, read from the new change set.
        """
        self.create(table, rows)
        state = self.state(table.name)
        changes = rows.withColumn("_removed", lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.withColumn("_removed", lit(True)), allowMissingColumns=True
            )
        if partitioning := table.partitioning:
            changes = changes.withColumn(partitioning.column, partitioning.value())

        pending = state["changes"]
        change_number = max(state["changes"], default=0) + 1
        if len(pending) >= MAX_CHANGE_SETS:
            changes = self._with_earlier_changes(table, state, changes)
            pending = []
        changes.write.mode("overwrite").parquet(
            f"{self._changes_path(state)}/_change={change_number}"
        )
        self._commit(table, state | {"changes": [*pending, change_number]}, facts)
        return self._latest_changes(table)

    def replace_groups(
        self,
        table: Table,
        groups: DataFrame,
        rows: DataFrame,
        on: Sequence[Column] = (),
    ) -> None:
        """Replace all rows in ``groups`` with ``rows``. Groups are partial keys, such as region and day.

        If ``on`` is given, each group covers all keys that match it on those expressions, as in ``matching``.
        """
        self.create(table, rows)
        existing_keys = self.matching(table, groups, on).select(*table.key)
        self.upsert(
            table,
            rows,
            removed=join_null_safe(
                existing_keys, rows.hint("merge"), table.key, "left_anti"
            ),
        )

    def accumulate(
        self,
        table: Table,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        change_id: str,
        on: Sequence[Column] = (),
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate ``rows`` with the existing rows for their keys, then upsert and return the result.

        Repeating the previous call's ``change_id`` is a no-op, so a replayed batch is counted once.
        If ``on`` is given, as in ``matching``, all existing rows of each affected group are included.
        If ``keys`` is given, with one row per affected group, it drives the lookup and ``rows`` is read only once.
        """
        if self.facts(table).get("change_id") == change_id:
            return self._latest_changes(table)
        if self.exists(table):
            rows = rows.unionByName(
                self.matching(
                    table, rows.select(*table.key) if keys is None else keys, on
                )
            )
        return self.upsert(
            table, aggregate(rows).select(*rows.columns), change_id=change_id
        )

    def compact(self, table: Table) -> None:
        """Merge the table's change sets into its base rows so that reads no longer need a join.

        Tables that a stream appends to are skipped, because the stream is bound to their directory.
        """
        if self.state(table.name).get("changes") and not self.facts(table).get(
            "streamed"
        ):
            self.publish(table, self.read(table), **self.facts(table))

    def unused_folders(self, table: Table) -> list[str]:
        """List directories left by superseded or failed writes. They can be deleted once no query is reading them."""
        folder_pattern = re.compile(rf"{table.name}(-[0-9a-f]{{32}})?(-changes)?")
        current_folder = self.state(table.name).get("folder", table.name)
        names = [
            name
            for name in storage.list_entry_names(self.spark, self.location)
            if folder_pattern.fullmatch(name)
        ]
        return [
            f"{self.location}/{name}"
            for name in names
            if name.removesuffix("-changes") != current_folder
        ]

    def _has_base_files(self, state: State) -> bool:
        return bool(
            storage.list_entry_names(self.spark, f"{self.location}/{state['folder']}")
        )

    def _changes_path(self, state: State) -> str:
        return f"{self.location}/{state['folder']}-changes"

    def _change_sets(self, state: State, change_numbers: Sequence[int]) -> DataFrame:
        folder = self._changes_path(state)
        reader = self.spark.read.schema(_change_schema(state)).option(
            "basePath", folder
        )
        return reader.parquet(
            *(f"{folder}/_change={number}" for number in change_numbers)
        )

    def _latest_changes(self, table: Table) -> DataFrame:
        """Return the non-deleted rows of the latest change set, or the whole table if it has been compacted."""
        state = self.state(table.name)
        if not state["changes"]:
            return self.read(table)
        rows = (
            self._change_sets(state, state["changes"][-1:])
            .filter("NOT _removed")
            .drop("_removed", "_change")
        )
        return _drop_derived_partition_column(table, rows)

    def _with_earlier_changes(
        self, table: Table, state: State, changes: DataFrame
    ) -> DataFrame:
        previous_changes = self._change_sets(state, state["changes"])
        latest = (
            previous_changes.groupBy(*table.key)
            .agg(max_by(struct("*"), "_change").alias("_row"))
            .select("_row.*")
        )
        still_current = join_null_safe(
            latest.drop("_change"), changes.hint("merge"), table.key, "left_anti"
        )
        return changes.unionByName(still_current, allowMissingColumns=True)

    def _require_vacant(self, table: Table) -> None:
        """Raise if the directory is not empty, so untracked files are never overwritten or read as table data."""
        if storage.list_entry_names(self.spark, self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} holds files that are not a finished table of this warehouse"
            )

    def _write(self, table: Table, prepared: DataFrame, path: str) -> None:
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
        writer = prepared.write.option("compression", codec)
        writer.parquet(
            path, partitionBy=table.partitioning and table.partitioning.column
        )

    def _commit(self, table: Table, state: State, facts: State | None = None) -> None:
        state = state | {"version": uuid.uuid4().hex, "facts": facts or {}}
        self.set_state(table.name, state)
        self._register(table, state)

    def _register(self, table: Table, state: State) -> None:
        """Sync the catalog with ``state``. A new entry is created under a staging name and then renamed."""
        name, staging_name, base_name, changes_name = (
            self.name(table, suffix) for suffix in ("", "_draft", "_base", "_changes")
        )
        is_registered = self.spark.catalog.tableExists(name)
        properties = (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if is_registered
            else {}
        )
        registered_digest, registered_changes = json.loads(
            properties.get(_VERSION_PROPERTY, "[null, null]")
        )
        change_numbers = state["changes"]
        same_folder = registered_digest == _folder_digest(state)
        if same_folder and registered_changes == change_numbers:
            return
        if same_folder and registered_changes:
            self._add_partitions(changes_name, "_change", change_numbers)
            self._define_view(name, table, state)
            return

        self._drop(staging_name)
        base_spec = (
            state["schema"],
            f"{self.location}/{state['folder']}",
            table.partitioning and table.partitioning.column,
        )
        if change_numbers:
            self._drop(base_name, changes_name)
            self._define_table(base_name, *base_spec)
            self._define_table(
                changes_name,
                _change_schema(state),
                self._changes_path(state),
                "_change",
            )
            self._define_view(staging_name, table, state)
        else:
            self._define_table(
                staging_name, *base_spec, _table_metadata_ddl(table, state)
            )
        self._drop(name)
        self.spark.sql(
            f"ALTER {'VIEW' if change_numbers else 'TABLE'} {staging_name} RENAME TO {name}"
        )
        if registered_changes and not change_numbers:
            self._drop(base_name, changes_name)

    def _define_table(
        self,
        name: str,
        schema: str,
        folder: str,
        partition_column: str | None,
        description: str = "",
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        create_sql = f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION :folder {description}"
        self.spark.sql(create_sql, {"folder": folder})
        if partition_column:
            self.spark.catalog.recoverPartitions(name)

    def _define_view(self, name: str, table: Table, state: State) -> None:
        # Include the partition column in the key so that partition filters are also pushed down to the changes.
        key_columns = [
            *table.key,
            *([table.partitioning.column] if table.partitioning else []),
        ]
        block = f"{key_columns[0]}, {key_columns[-1]}"
        if not table.partitioning:
            template = _CURRENT_ROWS_SQL
        elif self._has_base_files(state):
            template = _CURRENT_ROWS_BY_BLOCK_SQL
        else:
            template = _CURRENT_CHANGES_BY_BLOCK_SQL
        query = template.format(
            base=self.name(table, "_base"),
            changes=self.name(table, "_changes"),
            first=state["changes"][0],
            last=state["changes"][-1],
            key=", ".join(key_columns),
            block=block,
            bucket=f"pmod(xxhash64({block}), {buckets.BUCKETS})",
            same_key=" AND ".join(
                f"base.{column} <=> changes.{column}" for column in key_columns
            ),
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} {_table_metadata_ddl(table, state)} AS {query}"
        )

    def _add_partitions(self, name: str, column: str, values: Partitions) -> None:
        partition_specs = " ".join(
            f"PARTITION ({column} = '{value}')" for value in values
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")

    def _drop(self, *names: str) -> None:
        """Drop catalog entries. Reject managed tables: they are not ours, and dropping them deletes their files."""
        for name in filter(self.spark.catalog.tableExists, names):
            table_type = self.spark.catalog.getTable(name).tableType
            if table_type == "MANAGED":
                raise FileExistsError(
                    f"{name} is a table that this warehouse did not write"
                )
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _drop_derived_partition_column(table: Table, rows: DataFrame) -> DataFrame:
    partitioning = table.partitioning
    return (
        rows.drop(partitioning.column) if partitioning and partitioning.derive else rows
    )


def _initial_table_state(prepared: DataFrame, folder: str) -> State:
    return {
        "schema": prepared.schema.toNullable().toDDL(),
        "folder": folder,
        "changes": [],
    }


def _folder_digest(state: State) -> str:
    """Hash the directory name for a table property, since Spark redacts values containing "url", such as "hourly"."""
    return hashlib.sha256(state["folder"].encode()).hexdigest()


def _table_metadata_ddl(table: Table, state: State) -> str:
    escaped_comment = table.comment.replace("'", r"\'")
    version_json = json.dumps([_folder_digest(state), state["changes"]])
    return f"COMMENT '{escaped_comment}' TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version_json}')"


def _change_schema(state: State) -> str:
    return f"{state['schema']}, _removed boolean, _change int"


def arrange(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition and sort ``rows`` to match the file layout of ``table``."""
    return _drop_derived_partition_column(table, _prepare_for_write(table, rows))


def _prepare_for_write(
    table: Table, rows: DataFrame, arranged: bool = False
) -> DataFrame:
    """Put the partition column last, then rebalance and sort the rows for writing.

    Rebalancing splits large partitions and merges small ones. The writer sorts by partition anyway, and
    also sorting by region and time makes the files smaller and lets scans skip other regions.
    """
    if not (partitioning := table.partitioning):
        return rows
    sort_columns = [
        name for name in ("region_code", "hour_utc", "day_utc") if name in rows.columns
    ]
    rows = rows.select(
        *rows.drop(partitioning.column).columns,
        partitioning.value().alias(partitioning.column),
    )
    return (
        rows if arranged else rows.hint("rebalance", partitioning.column)
    ).sortWithinPartitions(partitioning.column, *sort_columns)
