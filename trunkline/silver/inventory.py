"""Network inventory with one golden record per element."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.scores import data_quality_score, network_status
from trunkline.operators.rows import first_per_key
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

INVENTORY = Table("silver", "network_inventory", ("region_id",))
RECORD_COLUMNS = (
    "region_id",
    "hostname",
    "ip_address",
    "operational_status",
    "element_type",
)


def deduplicate_elements(raw_elements: DataFrame) -> DataFrame:
    """Return one record per non-null `element_id` from the source table, which has no primary key.

    Records with a region take priority, then the most recently updated. Remaining ties are broken by column
    values, so the result is deterministic regardless of row order or partitioning.
    """
    sort_order = [
        isnull("region_id"),
        desc_nulls_last("updated_at"),
        *map(asc_nulls_last, RECORD_COLUMNS),
    ]
    deduplicated = first_per_key(
        raw_elements.filter(isnotnull("element_id")), ["element_id"], sort_order
    )
    return deduplicated.select("element_id", *RECORD_COLUMNS)


def get_inventory_elements(raw_elements: DataFrame) -> DataFrame:
    """Return the deduplicated elements that have a region, with their `network_status`."""
    elements_with_region = deduplicate_elements(
        raw_elements.filter(isnotnull("region_id"))
    )
    return elements_with_region.withColumn(
        "network_status", network_status(col("operational_status"))
    )


def get_inventory_ids(raw_elements: DataFrame) -> DataFrame:
    """Return the same `element_id` values as `get_inventory_elements`, without ranking duplicate records."""
    return (
        raw_elements.dropna(subset=["element_id", "region_id"])
        .select("element_id")
        .distinct()
    )


def build_inventory(
    raw_elements: DataFrame, circuits: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each inventory element with its lowest outgoing circuit ID and a data completeness score."""
    min_circuit_ids = circuits.groupBy(
        col("source_element_id").alias("element_id")
    ).agg(F.min("circuit_id").alias("circuit_id"))
    return (
        get_inventory_elements(raw_elements)
        .join(min_circuit_ids, "element_id", "left")
        .select(
            "element_id",
            *RECORD_COLUMNS,
            "circuit_id",
            "network_status",
            data_quality_score(col("hostname"), col("ip_address")).alias(
                "data_quality_score"
            ),
            lit(run_time).alias("last_updated"),
        )
    )


def store_inventory(lake: Lakehouse, inventory: DataFrame) -> DataFrame:
    """Overwrite the silver inventory. Rebalancing splits large regions and writes each small one as a single file."""
    return lake.overwrite(INVENTORY, inventory.hint("rebalance", "region_id"))


def network_inventory(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and write the silver inventory: one deduplicated, quality-scored row per network element."""
    raw_elements, circuits = read_tables(
        spark, data_dir, "network_elements", "circuits"
    )
    return store_inventory(
        lake or Lakehouse.sandbox(spark),
        build_inventory(raw_elements, circuits, run_time),
    )
