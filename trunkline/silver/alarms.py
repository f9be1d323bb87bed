"""Alarm enrichment with network element attributes, event category and measured value."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trunkline.functions.alarms import alarm_value, event_category, named_element
from trunkline.functions.time import utc_day
from trunkline.operators.skew import skew_join
from trunkline.silver.inventory import deduplicate_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

ENRICHED_ALARMS = Table("silver", "network_events_enriched", ("ingestion_date",))
ELEMENT_COLUMNS = ("element_id", "region_id", "hostname", "operational_status")


def classify_alarms(alarms: DataFrame) -> DataFrame:
    """Add `event_category` and `alarm_value`, neither of which requires a join."""
    return alarms.withColumns(
        {"event_category": event_category(), "alarm_value": alarm_value()}
    )


def attach_elements(alarms: DataFrame, raw_elements: DataFrame) -> DataFrame:
    """Left join each alarm to the element it references. No alarms are dropped or duplicated."""
    elements = deduplicate_elements(raw_elements).selectExpr(
        "element_id AS named_element", *ELEMENT_COLUMNS
    )
    keyed_alarms = alarms.withColumn("named_element", named_element())
    joined = skew_join(
        keyed_alarms, elements, "named_element", spread_by="ingestion_time"
    )
    return joined.select(*alarms.columns, *ELEMENT_COLUMNS)


def enrich_alarms(alarms: DataFrame, raw_elements: DataFrame) -> DataFrame:
    """Enrich each alarm with its element attributes, event category and measured value."""
    return classify_alarms(attach_elements(alarms, raw_elements))


def read_enriched_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich exported alarms lazily, so Spark can prune the columns that the caller does not use."""
    return enrich_alarms(
        *read_tables(spark, data_dir, "network_events", "network_elements")
    )


def store_enriched_alarms(
    lake: Lakehouse, enriched_alarms: DataFrame, **properties: Any
) -> DataFrame:
    """Overwrite the silver alarm table. Rows are in ingestion order, so partitioning by date needs no shuffle."""
    alarms_with_date = enriched_alarms.withColumn(
        "ingestion_date", utc_day("ingestion_time")
    )
    return lake.overwrite(ENRICHED_ALARMS, alarms_with_date, **properties)


def network_events_enriched(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build and write the silver alarm table. The large `details` column is written but not returned."""
    lake = lake or Lakehouse.sandbox(spark)
    return store_enriched_alarms(lake, read_enriched_alarms(spark, data_dir)).drop(
        "details", "ingestion_date"
    )
