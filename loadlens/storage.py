"""Shared storage helpers for small state files, scratch directories and intermediate results.

All access goes through the Hadoop FileSystem API, so paths may be on HDFS or an object store.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(context: SparkContext, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that all readers resolve it the same way."""
    return _get_fs_and_path(spark.sparkContext, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI."""
    return _get_fs_and_path(spark.sparkContext, path)[1].toUri().toString()


def resolve_physical_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of an existing path with Hadoop mount points resolved, for clients that cannot resolve them."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    fs.mkdirs(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def get_task_filesystem(root_uri: str) -> FileSystem:
    """Return a PyArrow file system rooted at a ``resolve_physical_uri`` result, as Python tasks cannot use Hadoop's."""
    fs, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root_uri))
    return SubTreeFileSystem(root, fs)


def read_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the JSON file at ``path``, or return an empty dict if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_state(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Replace the JSON file at ``path`` by renaming a temporary file, so readers never see a partial write."""
    context = spark.sparkContext
    fs, target_path = _get_fs_and_path(context, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(state, indent=2).encode())
    finally:
        stream.close()
    hadoop = context._jvm.org.apache.hadoop.fs
    options = context._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target_path.toUri(), fs.getConf()).rename(
        temp_path, target_path, options
    )


class OwnFolder:
    """A uniquely named temporary directory, created by this run and safe for only this run to delete."""

    def __init__(self, context: SparkContext, parent: str, prefix: str) -> None:
        self._file_system, self._location = _get_fs_and_path(
            context, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self.path: str = self._location.toString()

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


@cache
def _get_app_scratch_root(context: SparkContext, shared: str) -> str:
    root = OwnFolder(context, shared, "_loadlens")
    root.remove_on_exit()
    return root.path


def _scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir`` or, where that is unset, in Spark's warehouse."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    return _get_app_scratch_root(
        context, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch space that is cleaned up when the application exits."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a directory in shared scratch space for results that can be deleted before the application exits."""
    return OwnFolder(spark.sparkContext, _scratch_root(spark), prefix)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions on a lost executor are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space for reuse by several downstream branches.

    Unlike a cache, the copy survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, "rows"))
