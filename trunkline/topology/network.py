"""The undirected network graph, with inventory elements as nodes and active circuits as edges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trunkline.functions.scores import UNAVAILABLE
from trunkline.operators.skew import skew_join
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize


@dataclass(frozen=True)
class Network:
    """A graph of `elements`, with `is_core` and `works` flags, and `links` between element IDs `a` and `b`."""

    elements: DataFrame
    links: DataFrame

    def cores(self) -> DataFrame:
        """Return the IDs of the core elements in a `node` column."""
        return self.elements.filter("is_core").select(col("element_id").alias("node"))


def build_network(raw_elements: DataFrame, circuits: DataFrame) -> Network:
    """Build the graph from active circuits between distinct inventory elements, regardless of element status."""
    elements = materialize(
        get_inventory_elements(raw_elements).select(
            "element_id",
            "region_id",
            "element_type",
            col("element_type").eqNullSafe("CORE").alias("is_core"),
            (col("network_status") != UNAVAILABLE).alias("works"),
        )
    )
    active_links = circuits.filter(col("circuit_status") == "ACTIVE").selectExpr(
        "circuit_id", "source_element_id AS a", "target_element_id AS b", "latency_us"
    )
    return Network(
        elements,
        materialize(
            filter_links_by_elements(
                elements, active_links.filter(col("a") != col("b"))
            )
        ),
    )


def filter_links_by_elements(elements: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are both in `elements`."""
    for endpoint in "ab":
        element_ids = elements.select(col("element_id").alias(endpoint))
        links = skew_join(
            links, element_ids, endpoint, spread_by="circuit_id", how="left_semi"
        )
    return links


def read_network(spark: SparkSession, data_dir: str) -> Network:
    """Build the network graph from the exported elements and circuits."""
    return build_network(*read_tables(spark, data_dir, "network_elements", "circuits"))
