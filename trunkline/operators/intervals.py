"""Operators for merging time intervals, splitting them at calendar boundaries, and counting events within them.

Intervals are rows with the columns `start` and `end` in epoch microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from trunkline.defaults import Period
from trunkline.functions.time import DAY, day_of_micros, midnight_micros
from trunkline.operators.ordered import SkewAwareWindow, RunningAggregate, running
from trunkline.operators.rows import union_all
from trunkline.storage.scratch import materialize


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *agg_exprs: Column, gap: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent or are at most `gap` apart.

    Returns the keys, `start`, `end` and `agg_exprs` evaluated over the merged rows. With zero-length intervals
    this performs sessionization, and unlike `session_window` it does not process a whole key in a single task.
    """
    window = SkewAwareWindow(intervals, keys, ["start"])
    with_max_end = window.running(
        intervals, _reach=RunningAggregate(F.max, col("end"), exclusive=True)
    )
    if window.hot:
        # With hot keys each pass reads its input several times, and two passes would multiply those reads.
        with_max_end = materialize(with_max_end)
    is_group_start = isnull("_reach") | (col("start") > col("_reach") + gap)
    labelled = window.running(
        with_max_end,
        _opened=RunningAggregate(F.max, when(is_group_start, col("start"))),
    )
    merged = labelled.groupBy(*keys, "_opened").agg(
        F.max("end").alias("end"), *agg_exprs
    )
    return merged.withColumnRenamed("_opened", "start")


def clip_to_period(intervals: DataFrame, period: Period) -> DataFrame:
    """Clip intervals to the period and drop those left empty. A null `end` is treated as open-ended."""
    clipped = intervals.withColumns(
        {
            "start": greatest("start", midnight_micros(period.first)),
            "end": least("end", midnight_micros(period.last) + DAY),
        }
    )
    return clipped.filter(col("start") < col("end"))


def split_by_day(intervals: DataFrame, day_col: str) -> DataFrame:
    """Split positive-length intervals at midnight (UTC), adding each row's date as `day_col`."""
    days = sequence(day_of_micros(col("start")), day_of_micros(col("end") - 1))
    return _split_by_period(intervals, day_col, days, date_add(day_col, 1))


def split_by_month(intervals: DataFrame, month_col: str) -> DataFrame:
    """Split positive-length intervals at month boundaries, adding the first day of the month as `month_col`."""
    first_month, last_month = (
        trunc(day_of_micros(time), "month") for time in (col("start"), col("end") - 1)
    )
    months = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    return _split_by_period(intervals, month_col, months, add_months(month_col, 1))


def _split_by_period(
    intervals: DataFrame,
    period_col: str,
    period_starts: Column,
    next_period_start: Column,
) -> DataFrame:
    return intervals.withColumn(period_col, explode(period_starts)).withColumns(
        {
            "start": greatest("start", midnight_micros(col(period_col))),
            "end": least("end", midnight_micros(next_period_start)),
        }
    )


def count_events_in_intervals(
    intervals: DataFrame, events: DataFrame, key: str, interval_id_col: str
) -> DataFrame:
    """Count the events with a matching key in each interval (bounds inclusive), without a range join.

    `events` has the key, `time` and a `weight`. Each count is the cumulative weight at the interval's end minus
    the cumulative weight before its start. Returns `interval_id_col`, the key, `events`, `first_time` and
    `last_time` for the intervals that contain events.
    """
    # At equal times, starts sort before events and ends after them.
    timeline = union_all(
        [
            intervals.select(
                interval_id_col, key, col("start").alias("time"), lit(-1).alias("side")
            ),
            events.select(key, "time", "weight", lit(0).alias("side")),
            intervals.select(
                interval_id_col, key, col("end").alias("time"), lit(1).alias("side")
            ),
        ]
    )
    side = col("side")
    event_time = when(side == 0, col("time"))
    windowed = running(
        timeline,
        [key],
        ["time", "side"],
        so_far=RunningAggregate(F.sum, col("weight")),
        latest=RunningAggregate(F.max, event_time),
        upcoming=RunningAggregate(F.min, event_time, backward=True),
    )
    return (
        windowed.filter(side != 0)
        .groupBy(interval_id_col, key)
        .agg(
            F.sum(side * col("so_far")).alias("events"),
            F.min(when(side < 0, col("upcoming"))).alias("first_time"),
            F.max(when(side > 0, col("latest"))).alias("last_time"),
        )
        .filter(col("events") > 0)
    )
