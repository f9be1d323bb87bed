"""Single points of failure and element criticality in the network topology."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.graph.bridges import find_bridges
from trunkline.operators.graph.pagerank import page_rank
from trunkline.topology.network import Network, read_network

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def find_unprotected_circuits(network: Network) -> DataFrame:
    """Return circuits whose failure alone disconnects elements from all cores. Parallel circuits provide redundancy."""
    bridges = find_bridges(
        network.links.selectExpr("circuit_id AS link_id", "a", "b"), network.cores()
    )
    return bridges.selectExpr(
        "link_id AS circuit_id", "node AS far_element_id", "nodes AS elements_lost"
    )


def compute_criticality(network: Network) -> DataFrame:
    """Return each element's neighbour count and PageRank score. Scores are normalised to a mean of 1."""
    nodes = network.elements.selectExpr("element_id AS node")
    ranks = page_rank(nodes, network.links, PAGERANK_ITERATIONS, PAGERANK_DAMPING)
    return ranks.selectExpr(
        "node AS element_id", "degree AS neighbour_count", "score AS criticality"
    )


def single_point_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circuits that are single points of failure, with the number of elements that depend on each."""
    return find_unprotected_circuits(read_network(spark, data_dir))


def element_criticality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each element's centrality in the circuit topology to prioritise repairs."""
    return compute_criticality(read_network(spark, data_dir))
