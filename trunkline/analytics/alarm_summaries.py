"""Exact alarm totals for trend charts, drill-down, feed monitoring and inventory clean-up."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    isnull,
    when,
)

from trunkline.functions.alarms import event_category, is_critical
from trunkline.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    utc_day,
    utc_hour,
)
from trunkline.silver.inventory import deduplicate_elements
from trunkline.sources.exports import read_table, read_tables

# Inclusive upper bound on the event-to-ingestion delay for each bucket. Longer delays are labeled LATER.
DELAY_BUCKETS = {
    "CLOCK_AHEAD": -1,
    "WITHIN_MINUTE": MINUTE,
    "WITHIN_HOUR": HOUR,
    "WITHIN_DAY": DAY,
    "WITHIN_WEEK": 7 * DAY,
}


def hourly_counts(alarms: DataFrame) -> DataFrame:
    """Count alarms, critical alarms and affected devices per event-time hour (device clock) and category."""
    return (
        alarms.filter(isnotnull("event_time"))
        .groupBy(
            utc_hour("event_time").alias("hour_start"),
            event_category().alias("event_category"),
        )
        .agg(
            count("*").alias("alarm_rows"),
            count_if(is_critical()).alias("critical_alarms"),
            count_distinct("equipment_id").alias("equipment_count"),
        )
    )


def arrival_delays(alarms: DataFrame) -> DataFrame:
    """Count alarms per ingestion date and delay bucket, with their share of the day. Null delays are UNDATED."""
    delay = micros_between("event_time", "ingestion_time")
    alarm_count = col("alarm_rows")
    bucket_cases = (
        when(delay <= max_delay, name) for name, max_delay in DELAY_BUCKETS.items()
    )
    delay_bucket = coalesce(
        *bucket_cases, when(delay.isNull(), "UNDATED").otherwise("LATER")
    )
    return (
        alarms.groupBy(
            utc_day("ingestion_time").alias("ingestion_date"),
            delay_bucket.alias("delay_band"),
        )
        .agg(
            count("*").alias("alarm_rows"),
            (F.min(delay) / SECOND).alias("least_seconds"),
            (F.max(delay) / SECOND).alias("greatest_seconds"),
        )
        .withColumn(
            "share_of_day",
            alarm_count / F.sum(alarm_count).over(Window.partitionBy("ingestion_date")),
        )
    )


def summary_cube(alarms: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build a cube of alarm totals over region, category and severity.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Alarms are pre-aggregated per
    device, so the join and grouping sets process counts instead of raw alarms. Each device belongs to only one
    region, so even the distinct counts are additive across regions.
    """
    dims = ("event_category", "severity")
    counts = alarms.groupBy(
        "equipment_id", event_category().alias("event_category"), "severity"
    ).count()
    regional_grouping_sets = [
        ("region_id", *subset) for subset in (dims, dims[:1], dims[1:], ())
    ]
    region_totals = (
        counts.join(_equipment_regions(inventory), "equipment_id", "left")
        .groupingSets(regional_grouping_sets, "region_id", *dims)
        .agg(
            F.grouping_id().alias("level"),
            F.sum("count").alias("alarm_rows"),
            count_distinct("equipment_id").alias("equipment_count"),
        )
    )
    metrics = ("alarm_rows", "equipment_count")
    grouping_id = (4 * grouping("region_id") + col("level")).cast("int")
    return (
        region_totals.groupingSets(
            [("region_id", "level", *dims), ("level", *dims)],
            "region_id",
            "level",
            *dims
        )
        .agg(
            grouping_id.alias("rolled_up"),
            *(F.sum(name).alias(name) for name in metrics)
        )
        .select("rolled_up", "region_id", *dims, *metrics)
    )


def missing_from_inventory(alarms: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find alarming devices that are missing from the inventory (UNKNOWN) or have no region in it (NO_REGION)."""
    device_stats = (
        alarms.filter(isnotnull("equipment_id"))
        .groupBy("equipment_id")
        .agg(
            count("*").alias("alarm_rows"),
            count_if(is_critical()).alias("critical_alarms"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
    reason = when(isnull("element_id"), "UNKNOWN").otherwise("NO_REGION")
    return (
        device_stats.join(_equipment_regions(inventory), "equipment_id", "left")
        .filter(isnull("region_id"))
        .select("equipment_id", reason.alias("reason"), *device_stats.columns[1:])
    )


def _equipment_regions(inventory: DataFrame) -> DataFrame:
    equipment_id = col("element_id").cast("string").alias("equipment_id")
    return deduplicate_elements(inventory).select(
        equipment_id, "element_id", "region_id"
    )


def alarm_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms and affected devices per hour and category."""
    return hourly_counts(read_table(spark, data_dir, "network_events"))


def alarm_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily alarm ingestion delays, for monitoring the feed and choosing streaming watermarks."""
    return arrival_delays(read_table(spark, data_dir, "network_events"))


def alarm_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute alarm totals and subtotals by region, category and severity."""
    return summary_cube(
        *read_tables(spark, data_dir, "network_events", "network_elements")
    )


def uninventoried_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that send alarms but are missing from the inventory, and therefore from all health metrics."""
    return missing_from_inventory(
        *read_tables(spark, data_dir, "network_events", "network_elements")
    )
