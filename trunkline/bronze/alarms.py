"""Alarm feed ingestion: message decoding, exactly-once writes to bronze and quarantine of invalid messages."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.evaluation import pushdown_barrier
from trunkline.functions.json import json_integer, json_string, json_text, parse_object
from trunkline.functions.text import null_if_empty
from trunkline.functions.time import from_epoch_seconds, parse_iso_time, utc_day
from trunkline.sources.exports import Exports, read_table
from trunkline.storage.control_files import read_progress, write_progress
from trunkline.storage.lakehouse import BATCH_ID, HISTORY_BATCH, Lakehouse, Table
from trunkline.storage.leases import lease
from trunkline.storage.scratch import cached
from trunkline.streaming.runner import start_stream

ALARMS = Table("bronze", "network_events", ("ingestion_date",))
ACCEPTED_ALARMS = Table("bronze", "accepted_alarms")
QUARANTINED_MESSAGES = Table("bronze", "alarm_message_quarantine")
INGESTION = "alarm_ingestion"

# Each message has these fields, plus a `timestamp` in ISO 8601 format or integer epoch seconds.
TEXT_FIELDS = ("alarm_id", "severity", "alarm_type", "equipment_id", "details")
ALARM_COLUMNS = (
    "alarm_id",
    "severity",
    "alarm_type",
    "equipment_id",
    "event_time",
    "details",
    "ingestion_time",
)
LANDED_COLUMNS = ("partition_id", "sequence_number", *ALARM_COLUMNS, "ingestion_date")


def decode_messages(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Decode each batch or streaming message into one alarm row, retaining `passthrough_columns`.

    A body that is not a valid UTF-8 JSON object yields null fields. A missing `partition_id` defaults to 0.
    """
    return _with_decoded_alarm(messages).select(*LANDED_COLUMNS, *passthrough_columns)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded alarm columns and a `reason` for the first failed check (null for valid messages)."""
    reason = (
        when(coalesce(length("body"), lit(0)) == 0, "EMPTY")
        .when(~col("is_object"), "MALFORMED")
        .when(null_if_empty(col("alarm_id")).isNull(), "NO_ALARM_ID")
        .when(null_if_empty(col("equipment_id")).isNull(), "NO_EQUIPMENT")
        .when(isnull("event_time"), "NO_TIME")
    )
    return _with_decoded_alarm(messages).withColumn("reason", reason).drop("is_object")


def _with_decoded_alarm(messages: DataFrame) -> DataFrame:
    body_text = try_validate_utf8(col("body").cast("string"))
    alarm = col("alarm")
    timestamp = col("alarm.timestamp")
    partition = col("partition_id") if "partition_id" in messages.columns else lit(None)
    parsed = messages.withColumn(
        "alarm", pushdown_barrier(parse_object(body_text, [*TEXT_FIELDS, "timestamp"]))
    )
    return parsed.withColumns(
        {
            "partition_id": coalesce(partition, lit(0)),
            **{name: json_text(alarm[name]) for name in TEXT_FIELDS},
            "is_object": alarm.isNotNull(),
            "event_time": coalesce(
                parse_iso_time(json_string(timestamp)),
                from_epoch_seconds(json_integer(timestamp)),
            ),
            "ingestion_time": col("enqueued_time"),
            "ingestion_date": utc_day("enqueued_time"),
        }
    ).drop("alarm")


def append_alarms(lake: Lakehouse, alarms: DataFrame, batch_id: int) -> None:
    """Append a batch of decoded alarms to bronze, rebalancing by ingestion date to avoid small files."""
    lake.append_batch(ALARMS, alarms.hint("rebalance", "ingestion_date"), batch_id)
    if batch_id != HISTORY_BATCH:
        write_progress(
            lake.spark, f"{lake.checkpoint_folder(INGESTION)}_landed", batch_id
        )


def last_landed_batch(lake: Lakehouse) -> int:
    """Return the ID of the last feed batch fully written to bronze. A later batch may be partially written."""
    return max(
        read_progress(lake.spark, f"{lake.checkpoint_folder(INGESTION)}_landed"),
        default=HISTORY_BATCH,
    )


def landed_batches(
    lake: Lakehouse, first_batch_id: int, last_batch_id: int
) -> DataFrame:
    """Read the bronze alarms for an inclusive range of batch IDs."""
    return (
        lake.read(ALARMS)
        .filter(col(BATCH_ID).between(first_batch_id, last_batch_id))
        .select(*ALARM_COLUMNS)
    )


def feed_lease(lake: Lakehouse, wait: bool = True) -> AbstractContextManager[bool]:
    """Return a context manager for the lease required to consume the feed and write bronze alarms."""
    return lease(lake.spark, f"{lake.checkpoint_folder(INGESTION)}_lease", wait)


def load_alarm_history(lake: Lakehouse, events: DataFrame) -> None:
    """Backfill alarms that predate the feed. The load is idempotent."""
    null_offsets = {
        "partition_id": lit(None).cast("int"),
        "sequence_number": lit(None).cast("long"),
    }
    history = events.withColumns(
        {**null_offsets, "ingestion_date": utc_day("ingestion_time")}
    )
    append_alarms(lake, history.select(*LANDED_COLUMNS), HISTORY_BATCH)


def start_alarm_ingestion(
    messages: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each feed message to the bronze alarm table exactly once."""
    alarms = decode_messages(messages)
    return start_stream(alarms, lake, INGESTION, partial(append_alarms, lake), interval)


def quarantine_messages(messages: DataFrame, lake: Lakehouse) -> None:
    """Split messages into the accepted and quarantine tables. Quarantined rows keep their raw body for replay."""
    with cached(validate_messages(messages)) as validated:
        is_invalid = col("reason").isNotNull()
        correction_defaults = (
            "bigint(NULL) AS correction_id",
            "string(NULL) AS first_reason",
        )
        lake.overwrite(
            ACCEPTED_ALARMS,
            validated.filter(~is_invalid).selectExpr(
                *LANDED_COLUMNS, *correction_defaults
            ),
        )
        lake.overwrite(
            QUARANTINED_MESSAGES,
            validated.filter(is_invalid).select(*messages.columns, "reason"),
        )


def ingest_alarm_stream(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest the captured alarm feed into bronze and return the ingested messages. Reruns add only new messages."""
    lake = lake or Lakehouse.sandbox(spark)
    start_alarm_ingestion(
        Exports(spark, data_dir).stream("alarm_messages"), lake
    ).awaitTermination()
    return (
        lake.read(ALARMS)
        .filter(col("sequence_number").isNotNull())
        .select(*LANDED_COLUMNS)
        .drop("partition_id")
    )


def alarm_message_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Quarantine invalid alarm messages and return them with their rejection reasons."""
    lake = lake or Lakehouse.sandbox(spark)
    quarantine_messages(read_table(spark, data_dir, "alarm_messages"), lake)
    body_size = length("body").cast("long").alias("body_size")
    return lake.read(QUARANTINED_MESSAGES).select(
        "sequence_number", "enqueued_time", "reason", body_size
    )
