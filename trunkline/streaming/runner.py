"""Helpers for starting checkpointed streaming queries that write to the lakehouse."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.storage.lakehouse import Lakehouse

DEFAULT_TRIGGER_INTERVAL = "5 minutes"

# Applied unless already set on the session.
STREAM_DEFAULTS = {
    # State grows with the input, so keep it off-heap in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used in progress reports, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job here relies on the watermark to emit output, so a no-data micro-batch would only rewrite tables.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted filesystem, the default checkpoint file manager spawns several `readlink` processes per commit.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_SETTINGS_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    lake: Lakehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch, resuming from the checkpoint called `name`.

    With a trigger `interval` the query runs until stopped; without one it processes the available data and stops.
    After a restart the last micro-batch may be replayed with the same batch ID, so `write_batch` must be
    idempotent.
    """
    writer = (
        stream_df.writeStream.queryName(lake.prefix + name)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.checkpoint_folder(name))
        .foreachBatch(write_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = STREAM_DEFAULTS | (
        MOUNTED_FOLDER_DEFAULTS if lake.root.startswith("file:") else {}
    )
    with _session_defaults(stream_df.sparkSession, defaults):
        return writer.start()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at start, so reverting is safe."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
