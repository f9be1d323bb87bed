"""Alarm metrics and health scores per network element, and the dashboards built on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    desc,
    try_divide,
    when,
)

from trunkline.functions.alarms import CATEGORIES, is_critical, named_element
from trunkline.functions.scores import network_health_score
from trunkline.operators.rows import top_per_key
from trunkline.silver.alarms import classify_alarms
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

# The streaming job overwrites the metrics every five minutes, so readers have 30 minutes before a version expires.
NETWORK_METRICS = Table("gold", "network_performance_metrics", folders=7)
DASHBOARD = Table("gold", "network_performance_dashboard")
ELEMENT_COLUMNS = ("element_id", "hostname", "network_status", "region_id")

DASHBOARD_QUERY = """
    SELECT region_id, network_status,
           count(*) AS element_count, avg(network_health_score) AS avg_health_score,
           sum(critical_alarms) AS total_critical_alarms, sum(alarm_count) AS total_alarms
    FROM {metrics}
    GROUP BY ALL
"""


def aggregate_alarms(alarms: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates of classified alarms per `element_id`.

    The mean is stored as a sum and a count, and the set of categories as a bitmask. The bitmask also avoids
    the second shuffle of a distinct count.
    """
    category = col("event_category")
    reading = when(category == "PERFORMANCE", col("alarm_value"))
    category_bit = coalesce(
        *(when(category == name, 1 << bit) for bit, name in enumerate(CATEGORIES))
    )
    return (
        alarms.withColumn("reading", reading)
        .groupBy(named_element().alias("element_id"))
        .agg(
            F.count("alarm_id").alias("alarm_count"),
            count_if(is_critical()).alias("critical_alarms"),
            F.sum("reading").alias("reading_sum"),
            F.count("reading").alias("reading_count"),
            F.max("event_time").alias("last_event_time"),
            bit_or(category_bit).alias("category_mask"),
        )
    )


def merge_aggregate_exprs() -> list[Column]:
    """Return the expressions that merge partial aggregates from `aggregate_alarms`."""
    sum_columns = ("alarm_count", "critical_alarms", "reading_sum", "reading_count")
    return [
        *(F.sum(name).alias(name) for name in sum_columns),
        F.max("last_event_time").alias("last_event_time"),
        bit_or("category_mask").alias("category_mask"),
    ]


def score_elements(elements: DataFrame, alarm_aggregates: DataFrame) -> DataFrame:
    """Build the gold metrics row for each element. Elements without aggregates get zero alarm counts."""
    return (
        elements.select(*ELEMENT_COLUMNS)
        .join(alarm_aggregates, "element_id", "left")
        .fillna(0, ["alarm_count", "critical_alarms", "category_mask"])
        .select(
            *ELEMENT_COLUMNS,
            "alarm_count",
            "critical_alarms",
            try_divide(col("reading_sum").cast("double"), "reading_count").alias(
                "avg_performance_value"
            ),
            "last_event_time",
            bit_count("category_mask").cast("long").alias("event_category_count"),
            network_health_score(col("alarm_count"), col("critical_alarms")).alias(
                "network_health_score"
            ),
        )
    )


def build_metrics(inventory: DataFrame, alarms: DataFrame) -> DataFrame:
    """Score each inventory element. Alarms are pre-aggregated to avoid join skew from high-volume elements."""
    return score_elements(inventory, aggregate_alarms(alarms))


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics directly from the exported tables."""
    elements, alarms = read_tables(
        spark, data_dir, "network_elements", "network_events"
    )
    return build_metrics(get_inventory_elements(elements), classify_alarms(alarms))


def publish_dashboard(lake: Lakehouse) -> DataFrame:
    """Create the dashboard view, which reflects each overwrite of the metrics table."""
    return lake.create_view(DASHBOARD, DASHBOARD_QUERY, metrics=NETWORK_METRICS)


def worst_elements(metrics: DataFrame, count: int) -> DataFrame:
    """Return the `count` elements with the lowest health scores in each region."""
    worst_first = [
        asc("network_health_score"),
        desc("critical_alarms"),
        desc("alarm_count"),
    ]
    return top_per_key(
        metrics, ["region_id"], [*worst_first, asc("element_id")], count
    ).select(
        "region_id",
        "place",
        "element_id",
        "hostname",
        "network_health_score",
        "critical_alarms",
        "alarm_count",
    )


def network_performance_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute and write alarm metrics and a health score for every inventory element."""
    return (lake or Lakehouse.sandbox(spark)).overwrite(
        NETWORK_METRICS, read_metrics(spark, data_dir)
    )


def network_performance_dashboard(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish and read the view of network health by region and availability."""
    lake = lake or Lakehouse.sandbox(spark)
    network_performance_metrics(spark, data_dir, lake)
    return publish_dashboard(lake)


def worst_elements_per_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the elements with the lowest health scores in each region."""
    return worst_elements(read_metrics(spark, data_dir), count)
