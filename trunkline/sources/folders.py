"""Distributed directory listing and file reads on the executors.

Spark's built-in file sources skip empty files and names starting with a dot or an underscore, and they keep
the full listing on the driver. Device archives contain such files and have too many files for a driver-side listing.
Directories can be on any file system that Arrow can open by URI, or on a mount shared by all executors.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trunkline.operators.skew import get_shuffle_partitions
from trunkline.storage.scratch import materialize

_ENTRY_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"
# Number of directory levels listed per Spark job before checking for remaining subdirectories.
_LEVELS_PER_JOB = 3
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 2**20


def open_folder(folder: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at `folder`."""
    if folder.startswith(("/", "file:")):
        return fs.SubTreeFileSystem(
            "/" + folder.removeprefix("file:").lstrip("/"), fs.LocalFileSystem()
        )
    file_system, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, file_system)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative `file_path` and `modified_at` of every file under the absolute path `folder`.

    Entries are repartitioned at each level, so no single task traverses an entire subtree.
    """
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"),
        lit(None).cast("timestamp").alias("modified_at"),
        lit(True).alias("is_folder"),
    )
    while True:
        for _ in range(_LEVELS_PER_JOB - 1):
            entries = _repartition_entries(_expand_subfolders(entries, folder))
        entries = materialize(_expand_subfolders(entries, folder))
        if entries.filter("is_folder").isEmpty():
            return entries.drop("is_folder")
        entries = _repartition_entries(entries)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add a `file_bytes` column with the raw contents of each `file_path`."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(folder)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for read_count, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with file_system.open_input_stream(path, compression=None) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or read_count == len(batch):
                    batch_slice = batch.slice(read_count - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return _repartition_entries(files).mapInArrow(
        read_batches, f"{files.schema.toDDL()}, file_bytes binary"
    )


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition to a fixed count, since AQE would coalesce the small listing into too few tasks for the I/O."""
    return entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "file_path"
    )


def _expand_subfolders(entries: DataFrame, folder: str) -> DataFrame:
    """Replace each directory entry with its immediate children, leaving file entries unchanged."""

    def expand_entry(file_system: fs.FileSystem, entry: dict) -> Iterable[dict]:
        if not entry["is_folder"]:
            return [entry]
        return map(
            _file_info_to_entry,
            file_system.get_file_info(fs.FileSelector(entry["file_path"])),
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(folder)
        for batch in batches:
            expanded_entries = chain.from_iterable(
                expand_entry(file_system, entry) for entry in batch.to_pylist()
            )
            while chunk := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _file_info_to_entry(info: fs.FileInfo) -> dict:
    modified_micros = None if info.mtime_ns is None else info.mtime_ns // 1000
    is_folder = info.type == fs.FileType.Directory
    return {
        "file_path": info.path,
        "modified_at": modified_micros,
        "is_folder": is_folder,
    }
