"""The operations centre's view of open alarms: those raised and not yet cleared."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.alarms import is_clear
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.streaming.live_table import DELETED, LiveTable
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream

OPEN_ALARMS = LiveTable(
    Table("gold", "open_alarms"), key=("equipment_id", "alarm_type")
)


def compute_alarm_states(alarms: DataFrame) -> DataFrame:
    """Return the latest raise and clear per equipment and alarm type, flagged `deleted` unless the alarm is open.

    There is no watermark, because a raise event that arrives weeks late must still match its clear event. The
    state holds one row per equipment and type, so it is bounded by network size rather than event volume.
    """
    event_time = col("event_time")
    latest_first_key = struct(
        -unix_micros(event_time), isnull("severity"), "severity", event_time
    )
    raised_at = col("last_raised_at")
    cleared_at = col("last_cleared_at")
    return (
        alarms.dropna(subset=[*OPEN_ALARMS.key, "event_time"])
        .groupBy(*OPEN_ALARMS.key)
        .agg(
            F.min(when(~is_clear(), latest_first_key)).alias("raised"),
            F.max(when(is_clear(), event_time)).alias("last_cleared_at"),
        )
        .selectExpr(
            *OPEN_ALARMS.key,
            "raised.severity",
            "raised.event_time AS last_raised_at",
            "last_cleared_at"
        )
        .withColumn(
            DELETED, raised_at.isNull() | (raised_at <= cleared_at).eqNullSafe(True)
        )
    )


def start_open_alarms(
    alarms: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the open alarms view. Events may arrive in any order."""
    write_batch = partial(OPEN_ALARMS.apply, lake)
    return start_stream(
        compute_alarm_states(alarms),
        lake,
        "open_alarms",
        write_batch,
        interval,
        "update",
    )


def stream_open_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm history through the open alarms stream and return the alarms that remain open."""
    lake = Lakehouse.sandbox(spark)
    source = ReplaySource(
        read_table(spark, data_dir, "network_events").drop("details", "alarm_id"),
        "ingestion_time",
    )
    replay(partial(start_open_alarms, lake=lake), source)
    return OPEN_ALARMS.read(lake)
