"""Streaming counts of distinct alarms per hour and category."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.alarms import (
    event_category,
    is_critical,
    is_within_clock_tolerance,
)
from trunkline.operators.rows import union_all
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.streaming.lateness import MicroBatch, start_aggregation
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.state import (
    is_first_seen_in_batch,
    with_batch_time,
    with_event_watermark,
)

HOURLY_COUNTS = Table("gold", "live_hourly_counts")
UNTIMELY_ALARMS = Table("silver", "untimely_alarms")
_GROUP_COLUMNS = ("hour_start", "event_category")
_COUNT_COLUMNS = ("distinct_alarms", "distinct_critical")


def compute_count_increments(timely_alarms: DataFrame) -> DataFrame:
    """Return distinct count increments per hour, category and alarm ID: 1 if the ID first qualifies in this batch."""
    has_alarm_id = isnotnull("alarm_id")
    return (
        with_batch_time(with_event_watermark(timely_alarms))
        .groupBy(
            window("event_time", "1 hour"),
            event_category().alias("event_category"),
            "alarm_id",
        )
        .agg(
            is_first_seen_in_batch(has_alarm_id).cast("long").alias("distinct_alarms"),
            is_first_seen_in_batch(has_alarm_id & is_critical())
            .cast("long")
            .alias("distinct_critical"),
        )
        .select(
            col("window.start").alias("hour_start"), "event_category", *_COUNT_COLUMNS
        )
    )


def start_hourly_counts(
    alarms: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly counts and quarantine alarms with more than a day of clock skew.

    Both outputs share one stream and checkpoint, so every alarm is accounted for in exactly one of them.
    """
    increments_df = compute_count_increments(alarms.filter(is_within_clock_tolerance()))
    return start_aggregation(
        alarms, increments_df, lake, "hourly_counts", _write_batch, interval
    )


def _write_batch(lake: Lakehouse, batch: MicroBatch) -> None:
    lake.append_batch(
        UNTIMELY_ALARMS, batch.alarms.filter(~is_within_clock_tolerance()), batch.number
    )
    if lake.has_batch(HOURLY_COUNTS, batch.number):
        return
    count_dfs = (
        [batch.updates, lake.read(HOURLY_COUNTS)]
        if lake.exists(HOURLY_COUNTS)
        else [batch.updates]
    )
    totals = (
        union_all(count_dfs)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    lake.overwrite(HOURLY_COUNTS, totals, last_batch=batch.number)


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm history through the hourly aggregation and return the final counts."""
    lake = Lakehouse.sandbox(spark)
    source = ReplaySource(
        read_table(spark, data_dir, "network_events"), "ingestion_time"
    )
    replay(partial(start_hourly_counts, lake=lake), source)
    return lake.read(HOURLY_COUNTS)
