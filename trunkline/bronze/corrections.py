"""Replay of quarantined alarm messages using corrected bodies supplied by operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, isnull, lit, when

from trunkline.bronze.alarms import (
    ACCEPTED_ALARMS,
    ALARM_COLUMNS,
    LANDED_COLUMNS,
    QUARANTINED_MESSAGES,
    validate_messages,
    quarantine_messages,
)
from trunkline.operators.rows import first_per_key, union_all
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse
from trunkline.storage.scratch import materialize

_KEY = "sequence_number"


def replay_corrections(lake: Lakehouse, corrections: DataFrame) -> None:
    """Apply each quarantined message's first valid correction, or record the latest failure if none is valid.

    Corrected messages are appended to the accepted table, unless already present, before they are removed from
    quarantine. An interrupted run can therefore be retried without data loss or duplicates.
    """
    quarantined = lake.read(QUARANTINED_MESSAGES)
    originals = quarantined.selectExpr(_KEY, "enqueued_time", "reason AS first_reason")
    candidates = skew_join(
        corrections.select(_KEY, "correction_id", "body"),
        originals,
        _KEY,
        "correction_id",
        "inner",
    )
    valid_first = when(isnull("reason"), col("correction_id")).asc_nulls_last()
    selected = first_per_key(
        validate_messages(candidates).drop("body"),
        [_KEY],
        [valid_first, desc("correction_id")],
    )
    selected = materialize(selected)

    corrected = selected.filter("reason IS NULL").select(
        *LANDED_COLUMNS, "correction_id", "first_reason"
    )
    lake.append(
        ACCEPTED_ALARMS, corrected.join(_replayed_keys(lake), _KEY, "left_anti")
    )

    failures = selected.selectExpr(_KEY, "struct(correction_id, reason) AS failure")
    remaining = quarantined.join(_replayed_keys(lake), _KEY, "left_anti").join(
        failures, _KEY, "left"
    )
    previous_failure = (
        col("last_failure") if "last_failure" in quarantined.columns else lit(None)
    )
    updated_quarantine = remaining.withColumn(
        "last_failure", greatest("failure", previous_failure)
    )
    lake.overwrite(QUARANTINED_MESSAGES, updated_quarantine.drop("failure"))


def _replayed_keys(lake: Lakehouse) -> DataFrame:
    return lake.read(ACCEPTED_ALARMS).filter("correction_id IS NOT NULL").select(_KEY)


def quarantine_replay(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Apply corrections to quarantined alarm messages and report the outcome of every message."""
    lake = lake or Lakehouse.sandbox(spark)
    messages, corrections = read_tables(
        spark, data_dir, "alarm_messages", "alarm_corrections"
    )
    if not lake.exists(QUARANTINED_MESSAGES):
        quarantine_messages(messages, lake)
    replay_corrections(lake, corrections)
    outcome = when(isnull("correction_id"), "ACCEPTED").otherwise("REPLAYED")
    quarantined = lake.read(QUARANTINED_MESSAGES).selectExpr(
        _KEY,
        "'QUARANTINED' AS outcome",
        "last_failure.correction_id",
        "reason AS first_reason",
        "coalesce(last_failure.reason, reason) AS last_reason",
        "enqueued_time AS ingestion_time",
    )
    return union_all(
        [lake.read(ACCEPTED_ALARMS).withColumn("outcome", outcome), quarantined]
    ).select(
        _KEY, "outcome", "correction_id", "first_reason", "last_reason", *ALARM_COLUMNS
    )
