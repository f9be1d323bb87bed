"""Incremental file ingestion from a landing folder populated by upstream systems.

Each run appends newly discovered paths to an arrivals table. A checkpointed stream over that table then
reads the files, so each is loaded exactly once even if a run is interrupted. Files are assumed to be
complete on arrival and immutable.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trunkline.sources.folders import list_files, read_files
from trunkline.storage.control_files import qualify_path
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize
from trunkline.streaming.runner import start_stream

# Maximum bytes read from the arrivals table per micro-batch (a few million paths).
LISTING_BYTES_PER_BATCH = 64 * 2**20


def load_new_files(
    lake: Lakehouse,
    name: str,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    suffix: str = "",
) -> None:
    """Pass new files ending in `suffix` to `write_batch` as rows of `file_path`, `modified_at` and `file_bytes`."""
    folder = qualify_path(lake.spark, folder)
    arrivals = Table("bronze", f"{name}_arrivals")
    file_listing = list_files(lake.spark, folder).filter(
        col("file_path").endswith(suffix)
    )
    _record_arrivals(lake, arrivals, file_listing)
    reader = lake.spark.readStream.schema(file_listing.schema).option(
        "maxBytesPerTrigger", LISTING_BYTES_PER_BATCH
    )
    new_paths = reader.parquet(lake.location(arrivals))
    start_stream(
        read_files(new_paths, folder), lake, name, write_batch
    ).awaitTermination()


def _record_arrivals(lake: Lakehouse, arrivals: Table, file_listing: DataFrame) -> None:
    """Append new paths to the arrivals table. After the first run, skip empty writes to avoid empty files."""
    if not lake.exists(arrivals):
        lake.append(arrivals, file_listing)
        return
    new_files = materialize(
        file_listing.join(lake.read(arrivals), "file_path", "left_anti")
    )
    if not new_files.isEmpty():
        lake.append(arrivals, new_files)
