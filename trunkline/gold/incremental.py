"""Incremental updates to the network metrics from new alarms."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from trunkline.bronze.alarms import (
    INGESTION,
    append_alarms,
    decode_messages,
    landed_batches,
    last_landed_batch,
)
from trunkline.gold.network import (
    NETWORK_METRICS,
    aggregate_alarms,
    merge_aggregate_exprs,
    score_elements,
)
from trunkline.operators.rows import union_all, upsert
from trunkline.silver.alarms import classify_alarms
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import HISTORY_BATCH, Lakehouse, Table
from trunkline.storage.leases import lease
from trunkline.storage.scratch import cached, materialize
from trunkline.streaming.runner import start_stream

ALARM_AGGREGATES = Table("gold", "network_alarm_figures")


def seed_metrics(
    lake: Lakehouse, inventory: DataFrame, history: DataFrame
) -> DataFrame:
    """Initialize the metrics and their underlying aggregates from a one-time scan of the alarm history."""
    return _write_metrics(
        lake, inventory, aggregate_alarms(classify_alarms(history)), HISTORY_BATCH
    )


def rebuild_metrics(
    lake: Lakehouse, inventory: DataFrame, classified_alarms: DataFrame, last_batch: int
) -> DataFrame:
    """Rebuild the metrics from the alarms up to `last_batch`. Safe to run alongside the streaming job.

    The streaming job is blocked only while the tables are overwritten. Any newer batches it has ingested are merged in.
    """
    aggregates = materialize(aggregate_alarms(classified_alarms))
    with _metrics_lease(lake):
        if (last_ingested_batch := last_landed_batch(lake)) > last_batch:
            increment = aggregate_alarms(
                classify_alarms(
                    landed_batches(lake, last_batch + 1, last_ingested_batch)
                )
            )
            aggregates = (
                union_all([aggregates, increment])
                .groupBy("element_id")
                .agg(*merge_aggregate_exprs())
            )
        return _write_metrics(
            lake, inventory, aggregates, max(last_ingested_batch, last_batch)
        )


def _write_metrics(
    lake: Lakehouse, inventory: DataFrame, aggregates: DataFrame, last_batch: int
) -> DataFrame:
    stored_aggregates = lake.overwrite(
        ALARM_AGGREGATES,
        aggregates.withColumn("changed_in", lit(last_batch)),
        last_batch=last_batch,
    )
    return lake.overwrite(
        NETWORK_METRICS,
        score_elements(inventory, stored_aggregates),
        last_batch=last_batch,
    )


def _metrics_lease(lake: Lakehouse) -> AbstractContextManager[bool]:
    return lease(lake.spark, lake.checkpoint_folder("metrics_lease"))


def fold_alarms(lake: Lakehouse, alarms: DataFrame, batch_id: int) -> None:
    """Merge a batch of alarms into the stored aggregates, then upsert metrics for the changed elements.

    Batch IDs must be increasing. Each table commits the last batch ID together with its data, so replays are
    idempotent: they complete any interrupted writes without double counting.
    """
    if "last_batch" not in lake.properties(NETWORK_METRICS):
        raise RuntimeError(
            "The metrics were not written by seed_metrics, so the stored figures do not match."
        )
    if not lake.has_batch(ALARM_AGGREGATES, batch_id):
        increment = aggregate_alarms(classify_alarms(alarms)).withColumn(
            "changed_in", lit(batch_id)
        )
        grouped = union_all([lake.read(ALARM_AGGREGATES), increment]).groupBy(
            "element_id"
        )
        aggregates = grouped.agg(
            *merge_aggregate_exprs(), F.max("changed_in").alias("changed_in")
        )
        lake.overwrite(ALARM_AGGREGATES, aggregates, last_batch=batch_id)

    last_published_batch = lake.properties(NETWORK_METRICS)["last_batch"]
    if batch_id > last_published_batch:
        metrics = lake.read(NETWORK_METRICS)
        changed_aggregates = lake.read(ALARM_AGGREGATES).filter(
            col("changed_in") > last_published_batch
        )
        updates = score_elements(
            metrics.join(changed_aggregates, "element_id", "left_semi"),
            changed_aggregates,
        )
        lake.overwrite(
            NETWORK_METRICS,
            upsert(metrics, updates, ["element_id"]),
            last_batch=batch_id,
        )


def start_metric_updates(
    messages: DataFrame, lake: Lakehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends alarms to bronze and merges each micro-batch into the metrics once they are seeded.

    Runs in place of `start_alarm_ingestion`. They share a checkpoint, so a message gets the same batch ID in either.
    """
    return start_stream(
        decode_messages(messages),
        lake,
        INGESTION,
        partial(_append_and_merge_batch, lake),
        interval,
    )


def _append_and_merge_batch(lake: Lakehouse, alarms: DataFrame, batch_id: int) -> None:
    with cached(alarms):
        append_alarms(lake, alarms, batch_id)
        with _metrics_lease(lake):
            if "last_batch" in lake.properties(NETWORK_METRICS):
                next_batch = lake.properties(ALARM_AGGREGATES)["last_batch"] + 1
                pending_alarms = (
                    alarms
                    if next_batch >= batch_id
                    else landed_batches(lake, next_batch, batch_id)
                )
                fold_alarms(lake, pending_alarms, batch_id)


def incremental_network_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Merge new alarm messages into the metrics and return each element's previous and updated health score."""
    lake = lake or Lakehouse.sandbox(spark)
    network_elements, history, messages = read_tables(
        spark, data_dir, "network_elements", "network_events", "alarm_messages"
    )
    baseline = seed_metrics(lake, get_inventory_elements(network_elements), history)
    previous_scores = baseline.select(
        "element_id", col("network_health_score").alias("previous_health_score")
    )
    fold_alarms(lake, decode_messages(messages), batch_id=0)
    return lake.read(NETWORK_METRICS).join(previous_scores, "element_id")
