"""Watermarks and emit-once flags for streaming aggregations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from trunkline.functions.alarms import CLOCK_TOLERANCE
from trunkline.functions.time import HOUR

ALLOWED_LATENESS_SETTING = "spark.trunkline.arrivalDisorderHours"
DEFAULT_ALLOWED_LATENESS_HOURS = 6
_BATCH_TIME = "_batch_time"


def get_allowed_lateness_micros(spark: SparkSession) -> int:
    """Return the maximum lag between broker partitions, in microseconds, before rows count as late."""
    return round(
        float(
            spark.conf.get(ALLOWED_LATENESS_SETTING, None)
            or DEFAULT_ALLOWED_LATENESS_HOURS
        )
        * HOUR
    )


def with_arrival_watermark(alarms: DataFrame) -> DataFrame:
    """Add a watermark on `ingestion_time` so that windowed state can be evicted."""
    return alarms.withWatermark(
        "ingestion_time",
        f"{get_allowed_lateness_micros(alarms.sparkSession)} microseconds",
    )


def with_event_watermark(valid_alarms: DataFrame) -> DataFrame:
    """Add a watermark on `event_time` that evicts windowed state without dropping alarms within clock tolerance.

    Clocks may be skewed by the full tolerance in either direction, so the delay includes twice the tolerance.
    Alarms outside the tolerance must be filtered out first, or a single bad timestamp could evict all state.
    """
    delay = 2 * CLOCK_TOLERANCE + get_allowed_lateness_micros(valid_alarms.sparkSession)
    return valid_alarms.withWatermark("event_time", f"{delay} microseconds")


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp column required by `is_first_seen_in_batch`.

    In a stream, `current_timestamp` is the micro-batch timestamp, which Spark checkpoints and reuses on retries.
    """
    return stream_df.withColumn(_BATCH_TIME, current_timestamp())


def is_first_seen_in_batch(condition: Column) -> Column:
    """Return an aggregate that is true if the group has rows matching `condition` and all are from this batch.

    In update mode a group is emitted on every update, but this flag is true only once. It replaces
    `dropDuplicates`, because partial aggregation collapses large numbers of duplicates before the shuffle.
    """
    seen_at = when(condition, col(_BATCH_TIME))
    batch_time = current_timestamp()
    return F.min(seen_at).eqNullSafe(batch_time) & F.max(seen_at).eqNullSafe(batch_time)
