"""Parallel reads and writes of text files with explicit file names.

Spark's writer generates its own file names, but a landing folder relies on names to select data files and track
lineage, so tasks write the files directly. Each task first stages its text chunks, regardless of target file, and
only the chunk locations are shuffled. Each file's chunks are then concatenated and moved to the target path.
The result is a single plain file at any size, and readers never see a partial write.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    instr,
    lit,
    replace,
    size,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loadlens import storage
from loadlens.operators.skew import get_shuffle_partitions
from loadlens.storage import get_task_filesystem

_FILE_ENTRY_SCHEMA = (
    "stored_path string, is_file boolean, size_bytes long, modified_at timestamp"
)


def _encode_path(file_path: str) -> str:
    """Encode a relative file path for storage. Paths that are already safe are unchanged.

    Special characters and a leading dot or underscore are percent-encoded, so that no path escapes the
    folder or is hidden from Spark; ``%00`` represents an empty path segment.
    """
    segments = [quote(segment, safe="") or "%00" for segment in file_path.split("/")]
    return "/".join(
        f"%{ord(segment[0]):02X}{segment[1:]}" if segment[0] in "._" else segment
        for segment in segments
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _decode_path(stored_path: Column) -> Column:
    return replace(_percent_decode(stored_path), lit("\0"))


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the decoded path of a scanned row's source file, relative to ``folder``."""
    root = urlsplit(storage.to_uri(spark, folder))
    prefix = f"{root.netloc}{root.path.rstrip('/')}/"
    file_uri = col("_metadata.file_path")
    rel_path = substr(file_uri, instr(file_uri, prefix) + len(prefix))
    # Spark reports a URI, which percent-encodes the stored path a second time.
    return when(
        file_uri.contains("%"), _decode_path(_percent_decode(rel_path))
    ).otherwise(rel_path)


def write_files(chunks: DataFrame, folder: str) -> int:
    """Write rows of ``file_path``, ``piece`` and a ``lines`` array as files under ``folder``; return the file count.

    Each file's chunks are concatenated in ascending ``piece`` order, overwriting any existing file. A chunk with
    no lines adds no content and can be used to write an empty file.
    """
    spark = chunks.sparkSession
    text = when(
        size("lines") > 0, concat(array_join("lines", "\n"), lit("\n"))
    ).otherwise("")
    location_schema = f"{chunks.select('file_path', 'piece').schema.toNullable().toDDL()}, store string, start long, size long"
    with storage.OwnFolder(spark.sparkContext, folder, "_staging") as staging:
        root_uri = storage.resolve_physical_uri(spark, folder)
        stage = posixpath.basename(staging.path)
        file_counts = (
            chunks.select("file_path", "piece", text.alias("text"))
            .mapInArrow(partial(_stage_chunks, root_uri, stage), location_schema)
            # Use a fixed partition count, because the size of these location rows does not reflect the data volume.
            .repartition(
                min(
                    get_shuffle_partitions(chunks),
                    spark.sparkContext.defaultParallelism,
                ),
                "file_path",
            )
            .sortWithinPartitions("file_path", "piece")
            .mapInArrow(partial(_assemble_files, root_uri, stage), "files long")
        )
        return file_counts.agg(F.sum("files")).first()[0] or 0


def _stage_chunks(
    root_uri: str, stage: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = get_task_filesystem(root_uri)
    for batch in batches:
        text = batch["text"].cast(pa.large_binary())
        staged_path = f"{stage}/{uuid.uuid4().hex}"
        offsets = np.frombuffer(text.buffers()[1], np.int64)[
            text.offset : text.offset + len(text) + 1
        ]
        with fs.open_output_stream(staged_path) as stream:
            stream.write(text.buffers()[2])
        columns = [
            batch["file_path"],
            batch["piece"],
            pa.repeat(staged_path, len(batch)),
            offsets[:-1],
            np.diff(offsets),
        ]
        yield pa.record_batch(columns, ["file_path", "piece", "store", "start", "size"])


def _assemble_files(
    root_uri: str, stage: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, file_count = get_task_filesystem(root_uri), 0
    for file_path, locations in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file_path")
    ):
        temp_path = f"{stage}/{uuid.uuid4().hex}"
        target_path = _encode_path(file_path)
        with fs.open_output_stream(temp_path) as stream:
            for location in locations:
                with fs.open_input_file(location["store"]) as staged_file:
                    stream.write(
                        staged_file.read_at(location["size"], location["start"])
                    )
        if parent := posixpath.dirname(target_path):
            fs.create_dir(parent)
        fs.move(temp_path, target_path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def recursive_read_options(pattern: str) -> dict[str, str]:
    """Return reader options that recursively select files whose names match ``pattern``."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Read the matching files into a ``line`` column, one row per line, in batch or streaming mode."""
    return (
        reader.options(**recursive_read_options(pattern))
        .schema("line string")
        .text(folder, lineSep="\n")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, size and modification time of non-hidden files under ``folder`` without opening them.

    Spark's readers skip empty files, so tasks list the folders directly, in parallel.
    """
    list_entries = partial(
        _list_folders,
        storage.resolve_physical_uri(spark, folder),
        to_arrow_schema(StructType.fromDDL(_FILE_ENTRY_SCHEMA)),
    )
    root_entry = spark.range(1, numPartitions=1).select(
        lit("").alias("stored_path"), lit(False).alias("is_file")
    )
    top_level_entries = root_entry.mapInArrow(
        partial(list_entries, False), _FILE_ENTRY_SCHEMA
    ).repartition(spark.sparkContext.defaultParallelism)
    entries = top_level_entries.mapInArrow(
        partial(list_entries, True), _FILE_ENTRY_SCHEMA
    )
    file_path = _decode_path(col("stored_path")).alias("file_path")
    return entries.where("is_file").select(file_path, "size_bytes", "modified_at")


def _list_folders(
    root_uri: str, schema: pa.Schema, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder row into its entries; file rows pass through unchanged."""
    fs = get_task_filesystem(root_uri)

    def list_visible_entries(folder: str) -> list[dict]:
        return [
            {
                "stored_path": info.path,
                "is_file": info.is_file,
                "size_bytes": info.size,
                "modified_at": info.mtime,
            }
            for info in fs.get_file_info(FileSelector(folder, recursive=recursive))
            if not any(
                segment.startswith((".", "_")) for segment in info.path.split("/")
            )
        ]

    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        yield pa.RecordBatch.from_pylist(
            [entry] if entry["is_file"] else list_visible_entries(entry["stored_path"]),
            schema,
        )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return ``file_path``, ``line`` and ``modified_at`` for each line of the matching files under ``folder``."""
    return scan_lines(spark.read, folder, pattern).select(
        relative_path(spark, folder).alias("file_path"),
        "line",
        col("_metadata.file_modification_time").alias("modified_at"),
    )
