"""Streaming alerts on the exact message that moves an element into a worse health band.

A stateful Python function would have to process a hot element's entire batch in a single task. Instead, a
streaming aggregation maintains totals per element, and each batch derives running counts backwards from them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from trunkline.bronze.alarms import decode_messages
from trunkline.functions.alarms import is_critical, named_element
from trunkline.functions.scores import network_health_score
from trunkline.operators.ordered import RunningAggregate, running
from trunkline.operators.rows import union_all
from trunkline.silver.inventory import get_inventory_ids
from trunkline.sources.database import TableSource
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import BATCH_ID, Lakehouse, Table
from trunkline.storage.scratch import cached
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream

HEALTH_ALERTS = Table("gold", "health_alerts")


def compute_increments_and_totals(messages: DataFrame) -> DataFrame:
    """Return the per-message increments to `alarms` and `criticals`, unioned with the cumulative totals per element.

    Totals have a null `sequence_number`. In update mode they are emitted only for elements present in the batch.
    """
    deltas = (
        decode_messages(messages)
        .select(
            "sequence_number",
            named_element().alias("element_id"),
            isnotnull("alarm_id").cast("long").alias("alarms"),
            is_critical().cast("long").alias("criticals"),
        )
        .filter(isnotnull("element_id"))
    )
    totals = deltas.groupBy("element_id").agg(
        F.sum("alarms").alias("alarms"), F.sum("criticals").alias("criticals")
    )
    return union_all([deltas, totals])


def find_alerts(batch_df: DataFrame) -> DataFrame:
    """Return the messages in a batch from `compute_increments_and_totals` that change their element's score."""
    is_message = isnotnull("sequence_number")
    sign = when(is_message, -1).otherwise(1)
    # Start from the total, which sorts first, and subtract the increments in reverse sequence order.
    running_counts_df = running(
        batch_df.withColumn("age", bitwise_not("sequence_number")),
        ["element_id"],
        ["age"],
        alarms_before=RunningAggregate(F.sum, sign * col("alarms")),
        criticals_before=RunningAggregate(F.sum, sign * col("criticals")),
    )
    alarms_before = col("alarms_before")
    criticals_before = col("criticals_before")
    alarms_after = alarms_before + col("alarms")
    criticals_after = criticals_before + col("criticals")
    scored_df = running_counts_df.filter(is_message).select(
        "sequence_number",
        "element_id",
        alarms_after.alias("alarm_count"),
        criticals_after.alias("critical_alarms"),
        network_health_score(alarms_before, criticals_before).alias("old_score"),
        network_health_score(alarms_after, criticals_after).alias("new_score"),
    )
    return scored_df.filter(col("old_score") != col("new_score"))


def start_health_alerts(
    messages: DataFrame,
    tables: TableSource,
    lake: Lakehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each alert for an inventory element exactly once. Batches must arrive in `sequence_number` order."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts = find_alerts(batch_df)
            matched_df = alerts.join(
                get_inventory_ids(tables.read("network_elements")),
                "element_id",
                "left_semi",
            )
            lake.append_batch(
                HEALTH_ALERTS,
                matched_df.select(alerts.columns),
                batch_id,
                ["element_id", "new_score"],
            )

    return start_stream(
        compute_increments_and_totals(messages),
        lake,
        "health_alerts",
        write_batch,
        interval,
        "update",
    )


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alarm feed through the health alert stream and return its alerts."""
    lake = Lakehouse.sandbox(spark)
    tables = Exports(spark, data_dir)
    source = ReplaySource(tables.read("alarm_messages"), "sequence_number")
    replay(partial(start_health_alerts, tables=tables, lake=lake), source)
    return lake.read(HEALTH_ALERTS).drop(BATCH_ID)
