"""Shared helpers for corpus operators: table readers, document keys and Arrow-based text processing."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the document join key, ``doc``, which sorts by ID with nulls last.

    The key is non-null and independent of partitioning, so it is stable across task retries. Rows with the same
    ID but different text get different keys; rows with the same ID and text count as one document.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc")


def doc_id_from_key(key: str) -> Column:
    """Extract the original ``doc_id`` from the document key in column ``key``."""
    return when(~col(key)["anonymous"], col(key)["id"])


def to_keyed_rows(docs: DataFrame, carry: Sequence[str] = ("*",)) -> DataFrame:
    """Select the ``doc`` key and nest the ``carry`` columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), struct(*carry).alias("row"))


def index_array(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    With Spark's default of 64 MB, each task allocates several times that amount in both the JVM and Python.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most ``max_bytes`` of ``column`` data, not counting each slice's last row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = np.unique(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def map_values(
    df: DataFrame,
    column: str,
    make_mapper: Callable[[], Callable[[Any], tuple]],
    fields: str,
) -> DataFrame:
    """Map a function over a string or binary ``column``, replacing it with the output ``fields`` (a DDL schema).

    ``make_mapper`` builds the function once per task. Values are converted to Python objects about 1 MB at a time.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            for batch_slice in slice_batch(batch, column, SLICE_BYTES):
                result_columns = zip(*map(mapper, batch_slice[column].to_pylist()))
                for field, values in zip(arrow_schema, result_columns):
                    batch_slice = batch_slice.append_column(
                        field, pa.array(values, field.type)
                    )
                yield batch_slice.drop_columns(column)

    return df.mapInArrow(
        map_batches, StructType([*df.drop(column).schema, *result_schema])
    )


class BoundedCache(dict):
    """Memoisation cache for short keys such as words. Evicts all entries when full to bound memory use."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int = 600_000,
        max_key_length: int = 64,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
