"""Streaming deduplication of re-sent alarms."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.time import DAY, micros_between
from trunkline.operators.rows import first_per_key, union_all
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import BATCH_ID, Lakehouse, Table
from trunkline.streaming.lateness import MicroBatch, start_aggregation
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.state import (
    is_first_seen_in_batch,
    with_arrival_watermark,
    with_batch_time,
)

DEDUPLICATED_ALARMS = Table("silver", "deduplicated_alarms")
# Alarms at the latest arrival time stay pending: a duplicate in the next batch could still win the tie-break.
PENDING_ALARMS = DEDUPLICATED_ALARMS.sibling("held")
OUTPUT_COLUMNS = (
    "alarm_id",
    "severity",
    "alarm_type",
    "equipment_id",
    "event_time",
    "ingestion_time",
)
_ARRIVAL_KEY = ["alarm_id", "ingestion_time"]
_TIE_BREAKERS = ("event_time", "severity", "alarm_type", "equipment_id")


def deduplicate_alarms(alarms: DataFrame) -> DataFrame:
    """Return alarms whose ID was not seen, even as a duplicate, in the previous 24 hours, with an `is_new` flag.

    `dropDuplicatesWithinWatermark` is unsuitable: it measures from the first occurrence, whereas here every
    duplicate resets the TTL. Only an ID's first row of a day can be kept, so the state of each two-day window
    is the first row of its second day and the last arrival time of its first day.
    """
    arrival = col("ingestion_time")
    is_second_day = micros_between("days.start", arrival) >= DAY
    nulls_last_keys = (
        expr for name in _TIE_BREAKERS for expr in (isnull(name), col(name))
    )
    first_arrivals_df = (
        with_batch_time(with_arrival_watermark(alarms.filter(isnotnull("alarm_id"))))
        .withColumn("days", window(arrival, "2 days", "1 day"))
        .withColumn("second_day", is_second_day)
        .groupBy("alarm_id", "days")
        .agg(
            F.max(when(~col("second_day"), arrival)).alias("last_arrival"),
            F.min(when(col("second_day"), struct(arrival, *nulls_last_keys))).alias(
                "first"
            ),
            is_first_seen_in_batch(col("second_day")).alias("is_new"),
        )
    )
    is_outside_ttl = isnull("last_arrival") | (
        micros_between("last_arrival", "first.ingestion_time") > DAY
    )
    deduped_df = first_arrivals_df.filter(isnotnull("first") & is_outside_ttl).select(
        "alarm_id", "first.*", "is_new"
    )
    return deduped_df.select(*OUTPUT_COLUMNS, "is_new")


def start_deduplication(
    alarms: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated alarms from a stream ordered by arrival. Alarms with a null ID are always kept."""
    return start_aggregation(
        alarms,
        deduplicate_alarms(alarms),
        lake,
        "alarm_deduplication",
        _write_batch,
        interval,
    )


def read_deduplicated_alarms(lake: Lakehouse) -> DataFrame:
    """Return all deduplicated alarms so far, including pending ones."""
    final_df = lake.read(DEDUPLICATED_ALARMS).filter(
        col(BATCH_ID) <= lake.properties(PENDING_ALARMS)["last_batch"]
    )
    return final_df.select(*OUTPUT_COLUMNS).unionByName(lake.read(PENDING_ALARMS))


def _write_batch(lake: Lakehouse, batch: MicroBatch) -> None:
    if lake.has_batch(PENDING_ALARMS, batch.number):
        return
    deduped_df = batch.updates.filter("is_new")
    if lake.exists(PENDING_ALARMS):
        pending_df = lake.read(PENDING_ALARMS)
        ties_df = union_all(
            [pending_df, batch.updates.join(pending_df, _ARRIVAL_KEY, "left_semi")]
        )
        deduped_df = union_all(
            [
                deduped_df,
                first_per_key(
                    ties_df, _ARRIVAL_KEY, [*map(asc_nulls_last, _TIE_BREAKERS)]
                ),
            ]
        )
    is_final = unix_micros("ingestion_time") < lit(batch.newest_arrival)
    final_df = union_all(
        [deduped_df.filter(is_final), batch.alarms.filter(isnull("alarm_id"))]
    )
    lake.append_batch(
        DEDUPLICATED_ALARMS, final_df.select(*OUTPUT_COLUMNS), batch.number
    )
    lake.overwrite(
        PENDING_ALARMS,
        deduped_df.filter(~is_final).select(*OUTPUT_COLUMNS),
        last_batch=batch.number,
    )


def stream_alarm_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm history through the deduplication stream and return the deduplicated alarms."""
    lake = Lakehouse.sandbox(spark)
    source = ReplaySource(
        read_table(spark, data_dir, "network_events").drop("details"), "ingestion_time"
    )
    replay(partial(start_deduplication, lake=lake), source)
    return read_deduplicated_alarms(lake)
