"""Multi-source shortest paths.

The graph is partitioned into regions. In each iteration, a task computes all shortest paths within a region,
and only the routes to boundary nodes ("gates": sources and nodes shared by several regions) are exchanged. The
number of iterations therefore depends on how often a path crosses regions, not on its hop count.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, struct

from trunkline.operators.graph.adjacency import to_bidirectional_edges
from trunkline.operators.graph.regions import with_regions
from trunkline.operators.rows import union_all
from trunkline.storage.scratch import IterationState, materialize

LINKS_PER_REGION = 100_000
_ROUTE_COLUMNS = ("node", "distance", "source")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, links_per_region: int = LINKS_PER_REGION
) -> DataFrame:
    """Return the nearest `source` and its `distance` for each reachable `node`, breaking ties by lowest label.

    Edges must not be self-loops and must have a non-negative `length`. `sources` has `node` and its label `source`.
    `links_per_region` limits the work per task and does not affect the result.
    """
    edges_by_pair = edges.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    partitioned_edges = with_regions(
        edges_by_pair.agg(F.min("length").alias("length")), links_per_region
    )
    node_regions = (
        to_bidirectional_edges(partitioned_edges).select("node", "region").distinct()
    )
    boundary_ids = (
        union_all([node_regions, sources.select("node")])
        .groupBy("node")
        .count()
        .filter("count > 1")
    )
    boundary_nodes = materialize(node_regions.join(boundary_ids, "node", "left_semi"))

    state = IterationState()
    best = state.advance(
        sources.selectExpr(
            "node", "0L AS distance", "bigint(source) AS source", "true AS improved"
        )
    )
    while not (frontier := best.filter("improved")).isEmpty():
        active_regions = (
            boundary_nodes.join(frontier, "node", "left_semi")
            .select("region")
            .distinct()
        )
        active_inputs = (
            df.join(active_regions, "region", "left_semi")
            for df in (partitioned_edges, boundary_nodes.join(best, "node", "left"))
        )
        best = state.advance(
            _weigh_offers(
                best, _find_shortest_paths_per_region(*active_inputs, gates_only=True)
            )
        )
    region_routes = _find_shortest_paths_per_region(
        partitioned_edges, boundary_nodes.join(best, "node"), gates_only=False
    )
    return materialize(_weigh_offers(best, region_routes).drop("improved"))


def _weigh_offers(best: DataFrame, offers: DataFrame) -> DataFrame:
    # False sorts first, so a candidate that ties with the current best route is not marked as improved.
    routes = union_all(
        [
            best.withColumn("improved", lit(False)),
            offers.withColumn("improved", lit(True)),
        ]
    )
    shortest = F.min(struct("distance", "source", "improved")).alias("route")
    return routes.groupBy("node").agg(shortest).select("node", "route.*")


def _find_shortest_paths_per_region(
    edges: DataFrame, boundary_nodes: DataFrame, gates_only: bool
) -> DataFrame:
    """Find the shortest paths within each region from its boundary nodes, using Dijkstra's algorithm."""

    def run_dijkstra(region_edges: pa.Table, region_boundary: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for a, b, length in zip(
            *region_edges.select(["a", "b", "length"]).to_pydict().values()
        ):
            adjacency[a].append((b, length))
            adjacency[b].append((a, length))
        heap = sorted(
            zip(
                *region_boundary.select(["distance", "source", "node"])
                .drop_null()
                .to_pydict()
                .values()
            )
        )
        routes = {}
        while heap:
            distance, source, node = heapq.heappop(heap)
            if node not in routes:
                routes[node] = dict(zip(_ROUTE_COLUMNS, (node, distance, source)))
                for neighbour, length in adjacency[node]:
                    if neighbour not in routes:
                        heapq.heappush(heap, (distance + length, source, neighbour))
        output_nodes = (
            routes.keys() & region_boundary["node"].to_pylist()
            if gates_only
            else routes
        )
        return pa.Table.from_pylist(
            [routes[node] for node in output_nodes],
            pa.schema(dict.fromkeys(_ROUTE_COLUMNS, pa.int64())),
        )

    regions = edges.groupBy("region").cogroup(boundary_nodes.groupBy("region"))
    return regions.applyInArrow(run_dijkstra, "node long, distance long, source long")
