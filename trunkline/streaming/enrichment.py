"""Streaming enrichment of alarm messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.bronze.alarms import decode_messages
from trunkline.silver.alarms import enrich_alarms
from trunkline.sources.database import TableSource
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream

LIVE_ALARMS = Table("silver", "live_alarms")


def start_enrichment(
    messages: DataFrame,
    tables: TableSource,
    lake: Lakehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each message exactly once, enriched with the same element, category and value as in the batch job.

    The element inventory is reloaded for each batch, so changes take effect without a restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_alarms(batch_df, tables.read("network_elements"))
        lake.append_batch(
            LIVE_ALARMS,
            enriched_df,
            batch_id,
            key=["partition_id", "sequence_number", "ingestion_time"],
        )

    return start_stream(
        decode_messages(messages), lake, "alarm_enrichment", write_batch, interval
    )


def stream_alarm_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm feed through the enrichment stream and return the enriched alarms."""
    lake = Lakehouse.sandbox(spark)
    tables = Exports(spark, data_dir)
    source = ReplaySource(tables.read("alarm_messages"), "sequence_number")
    replay(partial(start_enrichment, tables=tables, lake=lake), source)
    return lake.read(LIVE_ALARMS).select(
        "sequence_number",
        "alarm_id",
        "severity",
        "equipment_id",
        "event_time",
        "element_id",
        "region_id",
        "hostname",
        "event_category",
        "alarm_value",
    )
