"""Ingestion from a broker with per-partition sequence numbers and late or duplicate deliveries."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from trunkline.bronze.alarms import decode_messages
from trunkline.operators.ordered import previous, running
from trunkline.operators.rows import first_per_key
from trunkline.silver.alarms import enrich_alarms
from trunkline.sources.database import TableSource
from trunkline.sources.exports import Exports, read_table
from trunkline.storage.lakehouse import BATCH_ID, Lakehouse, Table
from trunkline.storage.scratch import cached, materialize
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream

RECEIVED_ALARMS = Table("bronze", "broker_alarms")
ENRICHED_BROKER_ALARMS = Table("silver", "broker_alarms")
MESSAGE_KEY = ["partition_id", "sequence_number"]
# Ingested messages are looked up by one sequence range per partition. Beyond this limit, partitions share ranges.
_SCAN_RANGES = 64


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each message."""
    return first_per_key(deliveries, MESSAGE_KEY, [asc("delivery_id")])


def land_deliveries(
    lake: Lakehouse, tables: TableSource, deliveries: DataFrame, batch_id: int
) -> None:
    """Append new messages to bronze, then enrich this batch's bronze rows into silver.

    Deduplication runs against bronze itself, so no state expires and duplicates are detected however late they arrive.
    """
    with cached(deduplicate_messages(deliveries)) as messages:
        range_filter = _build_sequence_range_filter(messages)
        if lake.exists(RECEIVED_ALARMS):
            messages = messages.join(
                lake.read(RECEIVED_ALARMS).filter(range_filter),
                MESSAGE_KEY,
                "left_anti",
            )
        alarms = decode_messages(messages, "delivery_id").sortWithinPartitions(
            MESSAGE_KEY
        )
        lake.append_batch(RECEIVED_ALARMS, alarms, batch_id, MESSAGE_KEY)
    bronze_df = lake.read(RECEIVED_ALARMS).filter(
        range_filter & (col(BATCH_ID) == batch_id)
    )
    enriched_df = enrich_alarms(bronze_df, tables.read("network_elements"))
    lake.append_batch(ENRICHED_BROKER_ALARMS, enriched_df, batch_id, MESSAGE_KEY)


def _build_sequence_range_filter(messages: DataFrame) -> Column:
    """Build a predicate covering all keys in `messages`, so scans can skip files with older sequence numbers."""
    bounds = (agg_func(name) for name in MESSAGE_KEY for agg_func in (F.min, F.max))
    key_ranges = (
        messages.groupBy(pmod("partition_id", lit(_SCAN_RANGES))).agg(*bounds).collect()
    )
    partition, sequence = map(col, MESSAGE_KEY)
    return reduce(
        or_,
        (
            partition.between(*row[1:3]) & sequence.between(*row[3:])
            for row in key_ranges
        ),
        lit(False),
    )


def start_partitioned_ingestion(
    deliveries: DataFrame,
    tables: TableSource,
    lake: Lakehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each message into bronze and silver exactly once. The stream must be in `delivery_id` order."""
    return start_stream(
        deliveries,
        lake,
        "partitioned_feed",
        partial(land_deliveries, lake, tables),
        interval,
    )


def find_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers per partition, with the adjacent messages' enqueue times."""
    messages = materialize(
        deduplicate_messages(deliveries).select(*MESSAGE_KEY, "enqueued_time")
    )
    lag_df = running(
        messages,
        ["partition_id"],
        ["sequence_number"],
        last=previous("sequence_number", "enqueued_time"),
    )
    return lag_df.filter("last.sequence_number + 1 < sequence_number").selectExpr(
        "partition_id",
        "last.sequence_number + 1 AS first_missing",
        "sequence_number - 1 AS last_missing",
        "sequence_number - 1 - last.sequence_number AS missing_count",
        "last.enqueued_time AS enqueued_before",
        "enqueued_time AS enqueued_after",
    )


def ingest_partitioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the partitioned broker's deliveries and return the deduplicated messages from silver."""
    lake = Lakehouse.sandbox(spark)
    tables = Exports(spark, data_dir)
    source = ReplaySource(tables.read("broker_deliveries"), "delivery_id")
    replay(partial(start_partitioned_ingestion, tables=tables, lake=lake), source)
    return lake.read(ENRICHED_BROKER_ALARMS).select(
        *MESSAGE_KEY,
        "delivery_id",
        "ingestion_time",
        "alarm_id",
        "severity",
        "equipment_id",
        "event_time",
        "element_id",
        "region_id",
        "event_category",
    )


def alarm_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of messages lost by the broker in each partition of the alarm feed."""
    return find_gaps(read_table(spark, data_dir, "broker_deliveries"))
