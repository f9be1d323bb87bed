"""Connected components by randomized graph contraction.

Each iteration assigns pseudo-random priorities to the nodes, labels every node with the lowest-priority
node in its neighbourhood, and contracts each resulting group into one node of a smaller graph. The expected
number of iterations is logarithmic, regardless of graph diameter (Bögeholz, Brand and Todor, ICDE 2020).
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, when, xxhash64

from trunkline.operators.graph.adjacency import to_bidirectional_edges
from trunkline.operators.skew import skew_join
from trunkline.storage.scratch import materialize

# About a million edges at Spark's default Arrow batch size.
_BATCHES_PER_COMBINE = 100


def with_components(nodes: DataFrame, node_id_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that identifies each node's connected component by one of its member ids."""
    labels = _label_linked_nodes(edges).withColumnRenamed("node", node_id_col)
    labelled = nodes.join(labels, node_id_col, "left")
    return materialize(
        labelled.select(
            *nodes.columns, coalesce("group", node_id_col).alias("component")
        )
    )


def _label_linked_nodes(edges: DataFrame) -> DataFrame:
    levels = []
    star_edges = materialize(_combine_local_edges(edges, iteration=0))
    for iteration in itertools.count():
        groups = materialize(choose_groups(star_edges, iteration))
        levels.append(groups)
        star_edges = materialize(
            _combine_local_edges(contract_edges(groups, star_edges), iteration + 1)
        )
        if star_edges.isEmpty():
            break

    labels = levels.pop()
    for groups in reversed(levels):
        final_labels = labels.select(
            col("node").alias("group"), col("group").alias("final_group")
        )
        resolved = skew_join(groups, final_labels, "group", spread_by="node")
        labels = materialize(
            resolved.select("node", coalesce("final_group", "group").alias("group"))
        )
    return labels


def _priority(node_col: str, iteration: int) -> Column:
    """Return a node's pseudo-random priority. Hashing a 64-bit id is one-to-one, so priorities never tie."""
    return xxhash64(lit(iteration), node_col)


def choose_groups(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each `node` in `edges` a `group`: the lowest-priority node among itself and its neighbours."""
    node_priority = _priority("node", iteration)
    neighbour_priority = _priority("neighbour", iteration)
    candidate = when(neighbour_priority < node_priority, col("neighbour")).otherwise(
        col("node")
    )
    return (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(min_by(candidate, least(node_priority, neighbour_priority)).alias("group"))
    )


def contract_edges(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their groups and drop the resulting self-loops."""
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_groups = groups.select(
            col("node").alias(endpoint), col("group").alias(f"group_{endpoint}")
        )
        edges = skew_join(edges, endpoint_groups, endpoint, spread_by=other_endpoint)
    return edges.selectExpr("group_a AS a", "group_b AS b").filter(col("a") != col("b"))


def _combine_local_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Pre-aggregate before the shuffle by reducing each component within a bounded chunk to a star graph."""
    endpoints = edges.select(col("a").cast("long"), col("b").cast("long"))
    prioritized = endpoints.select(
        "a",
        "b",
        *(
            _priority(endpoint, iteration).alias(f"priority_{endpoint}")
            for endpoint in "ab"
        ),
    )
    return prioritized.mapInArrow(_to_stars, "a long, b long")


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_COMBINE)):
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        priorities = np.concatenate([priority_a, priority_b])
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = nodes[_min_reachable_ids(len(nodes), ranks[: len(a)], ranks[len(a) :])]
        is_leaf = nodes != roots
        yield pa.record_batch({"a": nodes[is_leaf], "b": roots[is_leaf]})


def _min_reachable_ids(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id reachable from each id in `range(num_nodes)` over the edges (`left`, `right`)."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
