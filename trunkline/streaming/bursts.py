"""Streaming detection of alarm bursts per piece of equipment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.alarms import is_critical, is_within_clock_tolerance
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.streaming.lateness import MicroBatch, start_aggregation
from trunkline.streaming.live_table import LiveTable
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.state import with_event_watermark

BURSTS = LiveTable(Table("gold", "alarm_bursts"), key=("equipment_id", "window_start"))
WINDOW_LENGTH = "15 minutes"
WINDOW_STEP = "5 minutes"
MIN_BURST_ALARMS = 10


def find_burst_windows(alarms: DataFrame) -> DataFrame:
    """Return the sliding windows where a piece of equipment has sent ten or more alarms within clock tolerance."""
    return (
        with_event_watermark(
            alarms.filter(isnotnull("equipment_id") & is_within_clock_tolerance())
        )
        .groupBy("equipment_id", window("event_time", WINDOW_LENGTH, WINDOW_STEP))
        .agg(
            count("*").alias("alarm_rows"),
            count_if(is_critical()).alias("critical_alarms"),
        )
        .filter(col("alarm_rows") >= MIN_BURST_ALARMS)
        .select(
            "equipment_id",
            col("window.start").alias("window_start"),
            "alarm_rows",
            "critical_alarms",
        )
    )


def start_burst_detection(
    alarms: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Publish each burst as soon as it reaches the threshold, and upsert its counts as more alarms arrive."""
    return start_aggregation(
        alarms, find_burst_windows(alarms), lake, "alarm_bursts", _write_batch, interval
    )


def _write_batch(lake: Lakehouse, batch: MicroBatch) -> None:
    BURSTS.apply(lake, batch.updates, batch.number)


def stream_alarm_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm history through the burst detection stream and return all bursts."""
    lake = Lakehouse.sandbox(spark)
    source = ReplaySource(
        read_table(spark, data_dir, "network_events").drop("details", "alarm_id"),
        "ingestion_time",
    )
    replay(partial(start_burst_detection, lake=lake), source)
    return BURSTS.read(lake)
