"""Per-device alarm time series: rolling counts, gaps and alarm storms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from trunkline.functions.alarms import is_critical
from trunkline.functions.numbers import floor_div
from trunkline.functions.time import DAY, MINUTE, SECOND, micros_between
from trunkline.operators.intervals import merge_intervals
from trunkline.operators.ordered import (
    SkewAwareWindow,
    RunningAggregate,
    previous,
    running,
)
from trunkline.operators.rows import replicate_rows, union_all
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

STORM_GAP = 5 * MINUTE
STORM_MIN_ALARMS = 10
_ALARM_COLUMNS = ("alarm_id", "equipment_id", "event_time")


def filter_sequenceable_alarms(alarms: DataFrame) -> DataFrame:
    """Keep alarms with a non-null `equipment_id` and `event_time`, both of which sequencing requires."""
    return alarms.filter(isnotnull("equipment_id") & isnotnull("event_time"))


def rolling_counts(alarms: DataFrame) -> DataFrame:
    """For each alarm, count its device's total and critical alarms in the trailing 24 hours, bounds inclusive.

    Each alarm emits +1 at its event time and -1 just over a day later, so the counts are running sums.
    A sliding window frame would be fully re-aggregated for every row of a noisy device.
    """
    sign = col("sign")
    deltas = (
        filter_sequenceable_alarms(alarms)
        .withColumn("sign", explode(lit([1, -1])))
        .select(
            when(sign > 0, col("alarm_id")).alias("alarm_id"),
            "equipment_id",
            (unix_micros("event_time") + when(sign > 0, 0).otherwise(DAY + 1)).alias(
                "time"
            ),
            sign,
            is_critical().cast("int").alias("critical"),
        )
    )
    running_counts = running(
        deltas,
        ["equipment_id"],
        ["time"],
        alarms_24h=RunningAggregate(F.sum, sign),
        critical_24h=RunningAggregate(F.sum, sign * col("critical")),
    )
    alarm_rows = running_counts.filter(sign > 0).withColumn(
        "event_time", timestamp_micros("time")
    )
    return alarm_rows.select(*_ALARM_COLUMNS, "alarms_24h", "critical_24h")


def compute_gaps(alarms: DataFrame) -> DataFrame:
    """For each alarm, return the previous alarm on the same device and the gap in seconds.

    Ties are ordered by `alarm_id`, nulls last, and duplicate rows are consecutive. No sort key distinguishes
    duplicates, so for hot keys they are deduplicated before the window scan and replicated afterwards.
    """
    events = filter_sequenceable_alarms(alarms).select(
        *_ALARM_COLUMNS, isnull("alarm_id").alias("unnamed")
    )
    order_by = ["event_time", "unnamed", "alarm_id"]
    window = SkewAwareWindow(events, ["equipment_id"], order_by)
    hot_row_counts = (
        events.filter(window.hot.matches())
        .groupBy(events.columns)
        .agg(count("*").alias("copies"))
    )
    window_input = union_all(
        [events.filter(~window.hot.matches()), hot_row_counts.drop("copies")]
    )
    with_previous = window.running(window_input, before=previous(*order_by))
    duplicates = replicate_rows(hot_row_counts, col("copies") - 1).withColumn(
        "before", struct(*order_by)
    )
    return union_all([with_previous, duplicates]).select(
        *_ALARM_COLUMNS,
        col("before.alarm_id").alias("previous_alarm_id"),
        col("before.event_time").alias("previous_event_time"),
        (micros_between("before.event_time", "event_time") / SECOND).alias(
            "gap_seconds"
        ),
    )


def detect_storms(
    alarms: DataFrame, max_gap: int = STORM_GAP, min_alarms: int = STORM_MIN_ALARMS
) -> DataFrame:
    """Find per-device sessions of at least `min_alarms` alarms, with consecutive alarms at most `max_gap` apart."""
    time = unix_micros("event_time")
    # Alarms in a bucket no wider than the gap share a session, so the table is scanned and aggregated only once.
    buckets = filter_sequenceable_alarms(alarms).groupBy(
        "equipment_id", "alarm_type", floor_div(time, max_gap + 1).alias("bucket")
    )
    buckets = buckets.agg(
        F.min(time).alias("start"),
        F.max(time).alias("end"),
        count("*").alias("alarms"),
        count_if(is_critical()).alias("critical"),
    )
    sessions = merge_intervals(
        materialize(buckets.drop("bucket")),
        ["equipment_id"],
        F.sum("alarms").alias("alarm_rows"),
        F.sum("critical").alias("critical_alarms"),
        count_distinct("alarm_type").alias("type_count"),
        gap=max_gap,
    )
    return sessions.filter(col("alarm_rows") >= min_alarms).select(
        "equipment_id",
        timestamp_micros("start").alias("storm_start"),
        timestamp_micros("end").alias("storm_end"),
        "alarm_rows",
        "critical_alarms",
        "type_count",
    )


def alarm_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each alarm with its device's rolling 24-hour alarm counts."""
    return rolling_counts(read_table(spark, data_dir, "network_events"))


def alarm_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each alarm with its device's previous alarm and the elapsed time."""
    return compute_gaps(read_table(spark, data_dir, "network_events"))


def alarm_storm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-device sessions of ten or more alarms with no gap longer than five minutes."""
    return detect_storms(read_table(spark, data_dir, "network_events"))
