"""A replica of the services table, kept in sync from the CDC feed during an online migration."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.services import SERVICE_VALUE_COLUMNS, is_deletion
from trunkline.migration.catch_up import get_latest_changes
from trunkline.sources.database import TableSource
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import HISTORY_BATCH, Lakehouse, Table
from trunkline.streaming.live_table import DELETED, LiveTable
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream

# Rows are versioned by log position, so out-of-order and duplicate changes are safe to apply.
REPLICA = LiveTable(
    Table("silver", "service_replica"), key=("service_id",), version="last_change_id"
)


def start_replication(
    changes: DataFrame,
    tables: TableSource,
    lake: Lakehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that applies each micro-batch's upserts and deletes to the replica.

    A new replica is seeded from the snapshot in `tables`. Those rows have no log position, so any change supersedes them.
    """
    if not lake.exists(REPLICA.versions):
        null_version = lit(None).cast("long").alias("last_change_id")
        REPLICA.apply(
            lake,
            tables.read("services").select(
                "service_id", *SERVICE_VALUE_COLUMNS, null_version
            ),
            HISTORY_BATCH,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = get_latest_changes(batch_df).select(
            "service_id",
            *SERVICE_VALUE_COLUMNS,
            col("change_id").alias("last_change_id"),
            is_deletion().alias(DELETED)
        )
        REPLICA.apply(lake, versions, batch_id)

    return start_stream(changes, lake, "service_replica", write_batch, interval)


def stream_service_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log onto the services snapshot and return the replica."""
    lake = Lakehouse.sandbox(spark)
    tables = Exports(spark, data_dir)
    change_log = ReplaySource(tables.read("service_changes"), "changed_at")
    replay(partial(start_replication, tables=tables, lake=lake), change_log)
    return REPLICA.read(lake)
