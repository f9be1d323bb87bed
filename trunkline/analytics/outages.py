"""Outage intervals and availability metrics derived from connectivity alarms and their clear events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    try_divide,
    unix_micros,
    when,
)

from trunkline.analytics.alarm_sequences import filter_sequenceable_alarms
from trunkline.defaults import ALARM_PERIOD, Period
from trunkline.functions.alarms import in_category, is_clear, named_element
from trunkline.functions.time import DAY, SECOND, date_sequence
from trunkline.operators.intervals import clip_to_period, merge_intervals, split_by_day
from trunkline.operators.ordered import RunningAggregate, running
from trunkline.operators.skew import hint_sort_merge_join
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_table, read_tables
from trunkline.storage.scratch import materialize


def find_outages(alarms: DataFrame) -> DataFrame:
    """Return one row per outage for each equipment ID and connectivity alarm type.

    Raise events are grouped into outages by their next clear event, including a clear with the same timestamp.
    Raise events with no subsequent clear form an open outage with a null `outage_end`.
    """
    keys = ["equipment_id", "alarm_type"]
    events = filter_sequenceable_alarms(alarms).filter(in_category("CONNECTIVITY"))
    events = events.select(*keys, "event_time", is_clear().alias("clears"))
    next_clear = RunningAggregate(
        F.min, when(col("clears"), col("event_time")), backward=True
    )
    return (
        running(events, keys, ["event_time"], outage_end=next_clear)
        .filter(~col("clears"))
        .groupBy(*keys, "outage_end")
        .agg(F.min("event_time").alias("outage_start"), count("*").alias("raise_count"))
        .select(*keys, "outage_start", "outage_end", "raise_count")
    )


def element_outages(alarms: DataFrame) -> DataFrame:
    """Return materialized outage intervals by `element_id`, excluding equipment that maps to no element."""
    intervals = find_outages(alarms).select(
        named_element().alias("element_id"),
        unix_micros("outage_start").alias("start"),
        unix_micros("outage_end").alias("end"),
    )
    return materialize(intervals.filter(isnotnull("element_id")))


def downtime_intervals(alarms: DataFrame, period: Period) -> DataFrame:
    """Clip each element's outages to the period and merge them into non-overlapping intervals."""
    return merge_intervals(
        clip_to_period(element_outages(alarms), period), ["element_id"]
    )


def daily_availability(
    inventory: DataFrame, intervals: DataFrame, period: Period
) -> DataFrame:
    """Compute availability per region and day of the period as the fraction of element time without an outage."""
    regions = inventory.select("element_id", "region_id")
    daily_downtime = (
        split_by_day(intervals, "report_date")
        .groupBy("element_id", "report_date")
        .agg(F.sum(col("end") - col("start")).alias("down"))
        .join(hint_sort_merge_join(regions), "element_id")
        .groupBy("region_id", "report_date")
        .agg(
            count("*").alias("elements_down"),
            F.sum(col("down").cast("decimal(18,0)")).alias("down"),
        )
    )
    downtime = coalesce(col("down").cast("double"), lit(0.0))
    return (
        regions.groupBy("region_id")
        .agg(count("*").alias("element_count"))
        .withColumn("report_date", explode(date_sequence(period)))
        .join(daily_downtime, ["region_id", "report_date"], "left")
        .select(
            "region_id",
            "report_date",
            "element_count",
            coalesce("elements_down", lit(0)).alias("elements_down"),
            (downtime / SECOND).alias("down_seconds"),
            (1 - downtime / DAY / col("element_count")).alias("availability"),
        )
    )


def compute_reliability(
    inventory: DataFrame, intervals: DataFrame, period: Period
) -> DataFrame:
    """Compute availability, MTTR and MTBF for each element over the period.

    Each downtime interval counts as one failure. MTTR and MTBF are null for elements with no failures.
    """
    totals = intervals.groupBy("element_id").agg(
        count("*").alias("failure_count"),
        F.sum(col("end") - col("start")).alias("down"),
    )
    period_duration = period.day_count() * DAY
    downtime = col("down")
    uptime = period_duration - col("down")
    return (
        inventory.select("element_id", "region_id", "element_type")
        .join(totals, "element_id", "left")
        .fillna(0, ["failure_count", "down"])
        .withColumns(
            {
                "down_seconds": downtime / SECOND,
                "availability": uptime / period_duration,
                "mean_seconds_to_repair": try_divide(
                    downtime / SECOND, "failure_count"
                ),
                "mean_seconds_between_failures": try_divide(
                    uptime / SECOND, "failure_count"
                ),
            }
        )
        .drop("down")
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair connectivity alarms with their clear events to get each outage's start and end."""
    return find_outages(read_table(spark, data_dir, "network_events"))


def region_daily_availability(
    spark: SparkSession, data_dir: str, period: Period = ALARM_PERIOD
) -> DataFrame:
    """Report daily network availability per region."""
    elements, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    return daily_availability(
        get_inventory_elements(elements), downtime_intervals(alarms, period), period
    )


def element_reliability(
    spark: SparkSession, data_dir: str, period: Period = ALARM_PERIOD
) -> DataFrame:
    """Report availability, mean time to repair (MTTR) and mean time between failures (MTBF) per element."""
    elements, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    return compute_reliability(
        get_inventory_elements(elements), downtime_intervals(alarms, period), period
    )
