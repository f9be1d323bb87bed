"""Iterative message passing between neighbouring nodes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from trunkline.operators.skew import SALT, find_hot_keys, get_shuffle_partitions
from trunkline.storage.scratch import cached


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges from `node` to `neighbour`, preserving other columns."""
    endpoints = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(
        inline(array(*endpoints)),
        *(name for name in edges.columns if name not in ("a", "b"))
    )


@contextmanager
def messenger(arcs: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per `node` to that node's outgoing edges.

    The edges are partitioned, sorted and cached once, with high-degree nodes salted, so each iteration
    shuffles only the node values.
    """
    hot_keys = find_hot_keys(arcs, ["node"])
    join_keys = hot_keys.join_columns
    salted_edges = hot_keys.salt(arcs, ["neighbour"]).repartition(
        get_shuffle_partitions(arcs.sparkSession), *join_keys
    )
    with cached(salted_edges.sortWithinPartitions(*join_keys)) as cached_edges:
        yield lambda node_values: cached_edges.join(
            hot_keys.repeat(node_values), join_keys
        ).drop(SALT)
