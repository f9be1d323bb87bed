"""Connectivity and latency from network elements to the core."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from trunkline.functions.numbers import money_or_zero
from trunkline.functions.services import is_active
from trunkline.operators.graph.components import with_components
from trunkline.operators.graph.paths import find_nearest_sources
from trunkline.operators.skew import with_group_aggregates
from trunkline.silver.services import with_serving_element
from trunkline.sources.exports import read_tables
from trunkline.topology.network import Network, filter_links_by_elements, read_network


def find_islands(network: Network) -> DataFrame:
    """Annotate each element with its connected component's minimum element ID, size and `has_core` flag."""
    return with_group_aggregates(
        with_components(network.elements, "element_id", network.links),
        "component",
        F.min("element_id").alias("island_id"),
        count("*").alias("island_size"),
        bool_or("is_core").alias("has_core"),
        spread_by="element_id",
    )


def compute_core_latencies(network: Network) -> DataFrame:
    """Return each element's nearest core and shortest-path latency. Both are null if no core is reachable."""
    weighted_edges = network.links.filter(col("latency_us") >= 0).selectExpr(
        "a", "b", "latency_us AS length"
    )
    nearest_cores = find_nearest_sources(
        weighted_edges, network.cores().withColumn("source", col("node"))
    )
    latencies = nearest_cores.selectExpr(
        "node AS element_id",
        "distance AS total_latency_us",
        "source AS nearest_core_id",
    )
    return network.elements.select("element_id").join(latencies, "element_id", "left")


def find_cut_off_elements(network: Network) -> DataFrame:
    """Return available elements that have a path to a core, but none using only available elements."""
    available = network.elements.filter("works")
    isolated = find_islands(
        Network(available, filter_links_by_elements(available, network.links))
    ).filter(~col("has_core"))
    connected_to_core = find_islands(network).filter("has_core")
    return isolated.select("element_id", "region_id").join(
        connected_to_core, "element_id", "left_semi"
    )


def with_service_load(
    elements: DataFrame, services: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Add the count and total monthly price of each element's active services."""
    service_load = (
        with_serving_element(services.filter(is_active()), circuits)
        .groupBy("element_id")
        .agg(
            count("*").alias("active_services"),
            F.sum("service_price").alias("price_affected"),
        )
    )
    elements_with_load = elements.join(service_load, "element_id", "left").fillna(
        0, ["active_services"]
    )
    return elements_with_load.withColumn(
        "price_affected", money_or_zero("price_affected")
    )


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components and flag whether each contains a core element."""
    return find_islands(read_network(spark, data_dir)).select(
        "element_id", "island_id", "island_size", "has_core"
    )


def latency_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each element's nearest core element and the shortest-path latency to it."""
    return compute_core_latencies(read_network(spark, data_dir))


def elements_cut_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find available elements isolated from the core by unavailable elements, with their service load."""
    isolated = find_cut_off_elements(read_network(spark, data_dir))
    return with_service_load(
        isolated, *read_tables(spark, data_dir, "services", "circuits")
    )
