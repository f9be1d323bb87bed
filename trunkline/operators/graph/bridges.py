"""Find bridges: edges whose individual removal would disconnect nodes from every root.

Build a spanning forest from the roots and assign each edge a pseudo-random 128-bit label. When the labels
incident to all nodes in a subtree are XORed, internal edges cancel and boundary edges remain. The subtree's
parent edge is therefore a bridge when that XOR equals its label (Pritchard and Thurimella, 2011). There
are no false negatives, and a false positive is as unlikely as a content hash collision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnotnull, least, lit, struct, xxhash64

from trunkline.operators.graph.adjacency import to_bidirectional_edges
from trunkline.operators.graph.paths import LINKS_PER_REGION, find_nearest_sources
from trunkline.operators.rows import union_all
from trunkline.operators.skew import skew_join
from trunkline.storage.scratch import IterationState

_LABEL_COLUMNS = ("label_high", "label_low")


def find_bridges(
    edges: DataFrame, roots: DataFrame, links_per_region: int = LINKS_PER_REGION
) -> DataFrame:
    """Return each bridge's `link_id`, child `node`, and subtree size `nodes` (including the child)."""
    unit_edges = edges.withColumn("length", lit(1))
    depths = find_nearest_sources(
        unit_edges, roots.withColumn("source", lit(0)), links_per_region
    )
    neighbour_depths = depths.selectExpr("node AS neighbour", "distance")
    forest = (
        skew_join(
            to_bidirectional_edges(edges),
            neighbour_depths,
            "neighbour",
            spread_by="link_id",
            how="inner",
        )
        .groupBy("node")
        .agg(
            F.min(struct("distance", "link_id", "neighbour")).alias("parent"),
            *(bit_xor(_edge_label(name)).alias(name) for name in _LABEL_COLUMNS),
        )
        .join(roots, "node", "left_anti")
        .selectExpr(
            "node",
            "parent.link_id",
            "parent.neighbour AS ancestor",
            "1L AS nodes",
            *_LABEL_COLUMNS,
        )
    )
    is_bridge = least(*(col(name) == _edge_label(name) for name in _LABEL_COLUMNS))
    return (
        _aggregate_subtrees(forest).filter(is_bridge).select("link_id", "node", "nodes")
    )


def _edge_label(label_column: str) -> Column:
    return xxhash64(lit(label_column), "link_id")


def _aggregate_subtrees(forest: DataFrame) -> DataFrame:
    """Sum `nodes` and XOR labels over each subtree. Pointer jumping doubles the depth covered per iteration."""
    state = IterationState()
    totals = state.advance(forest)
    while not (active_nodes := totals.filter(isnotnull("ancestor"))).isEmpty():
        next_ancestors = active_nodes.selectExpr(
            "node AS ancestor", "ancestor AS next_ancestor"
        )
        jumps = skew_join(
            active_nodes.select("node", "ancestor"),
            next_ancestors,
            "ancestor",
            spread_by="node",
            how="inner",
        )
        contributions = [
            totals.drop("ancestor"),
            active_nodes.selectExpr("ancestor AS node", "nodes", *_LABEL_COLUMNS),
            jumps.selectExpr("node", "next_ancestor AS ancestor"),
        ]
        totals = state.advance(
            union_all(contributions)
            .groupBy("node")
            .agg(
                F.max("link_id").alias("link_id"),
                F.max("ancestor").alias("ancestor"),
                F.sum("nodes").alias("nodes"),
                *(bit_xor(name).alias(name) for name in _LABEL_COLUMNS),
            )
        )
    return totals
