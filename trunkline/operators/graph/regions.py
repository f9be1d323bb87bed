"""Locality-preserving graph partitioning into regions of bounded size."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, coalesce, col, spark_partition_id

from trunkline.operators.graph.components import choose_groups, contract_edges
from trunkline.operators.skew import skew_join
from trunkline.storage.scratch import materialize


def with_regions(edges: DataFrame, links_per_region: int) -> DataFrame:
    """Add a `region` to each edge. Even a small graph is partitioned across all cores, and a hub may span regions.

    Repeated contraction builds a hierarchy of clusters of neighbouring nodes. Sorting by cluster path makes each
    cluster's edges contiguous regardless of their ids, so range partitions are mostly connected subgraphs.
    """
    edges = materialize(edges)
    num_regions = max(
        math.ceil(edges.count() / links_per_region),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    cluster_paths = _build_cluster_paths(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    partitioned = skew_join(
        edges, cluster_paths, "a", spread_by="b"
    ).repartitionByRange(num_regions, "address", "a", "b")
    return materialize(
        partitioned.select(*edges.columns, spark_partition_id().alias("region"))
    )


def _build_cluster_paths(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `address`: its path through the cluster hierarchy, top level first."""
    levels = []
    for iteration in itertools.count():
        levels.append(materialize(choose_groups(edges, iteration)))
        edges = materialize(contract_edges(levels[-1], edges).distinct())
        if edges.isEmpty():
            break

    cluster_paths = levels.pop().select("node", array("group").alias("address"))
    for groups in reversed(levels):
        with_parent_path = skew_join(
            groups,
            cluster_paths.withColumnRenamed("node", "group"),
            "group",
            spread_by="node",
        )
        cluster_path = array_append(coalesce("address", array()), col("group"))
        cluster_paths = materialize(
            with_parent_path.select("node", cluster_path.alias("address"))
        )
    return cluster_paths
