"""Tests for the graph algorithms on difficult topologies: long chains, rings, stars and parallel links."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.graphs import (
    bridges_by_removal,
    dijkstra,
    reference_components,
    reference_pagerank,
)
from tests.support import (
    assert_same_rows,
    by_key,
    create_df,
    to_records,
    collect_tuples,
)
from trunkline.operators.graph import paths
from trunkline.operators.graph.bridges import find_bridges
from trunkline.operators.graph.components import with_components
from trunkline.operators.graph.pagerank import page_rank
from trunkline.operators.graph.paths import find_nearest_sources
from trunkline.operators.graph.regions import with_regions

NODES = range(-5, 400)
ROOTS = (0, 150, 201, 250, 251, 399)


@pytest.fixture(scope="module")
def links():
    """Return (link_id, a, b, length) rows. Some nodes are isolated, and one ring contains no root."""
    rng = random.Random(7)
    chain = itertools.pairwise([0, *rng.sample(range(1, 100), 99)])
    rings = [
        itertools.pairwise([*range(start, start + 20), start]) for start in (100, 140)
    ]
    attached_ring = itertools.pairwise([50, *range(170, 180), 50])
    star = ((200, leaf) for leaf in range(201, 250))
    random_links = (rng.sample(range(250, 390), 2) for _ in range(160))
    parallel_links = [(202, 200), (-1, -2), (-2, -1)]
    pairs = itertools.chain(
        chain, *rings, attached_ring, star, random_links, parallel_links
    )
    return [
        (link_id, a, b, rng.choice([0, 1, 2, 7, 2**31 - 1]))
        for link_id, (a, b) in enumerate(pairs)
    ]


@pytest.fixture
def scattered(spark, links):
    return create_df(
        spark, "link_id long, a long, b long, length int", links
    ).repartition(8, "link_id")


def make_nodes(spark, nodes):
    return create_df(spark, "node long", [(node,) for node in nodes])


def test_components(spark, at_any_size, links, scattered):
    labels = by_key(
        with_components(make_nodes(spark, NODES), "node", scattered),
        "node",
        "component",
    )
    components = {
        node: {other for other in NODES if labels[other] == label}
        for node, label in labels.items()
    }
    assert components == reference_components(NODES, [(a, b) for _, a, b, _ in links])
    assert all(label in components[node] for node, label in labels.items())


@pytest.mark.parametrize("leaves", [0, 1_000])
def test_small_graph_is_partitioned_across_all_cores(spark, leaves):
    partitioned = with_regions(
        spark.range(leaves).selectExpr("-1L AS a", "id AS b"), paths.LINKS_PER_REGION
    )
    assert partitioned.count() == leaves
    assert partitioned.select("region").distinct().count() == min(
        leaves, spark.sparkContext.defaultParallelism
    )


@pytest.fixture
def few_iterations(monkeypatch):
    original = paths._weigh_offers
    iterations = itertools.count(1)

    def call_with_iteration_limit(*dfs):
        assert next(iterations) < 30
        return original(*dfs)

    monkeypatch.setattr(paths, "_weigh_offers", call_with_iteration_limit)


@pytest.mark.parametrize("links_per_region", [100, 1_000])
def test_nearest_sources(spark, links, scattered, links_per_region):
    sources = make_nodes(spark, ROOTS).withColumn("source", col("node"))
    nearest = find_nearest_sources(scattered, sources, links_per_region)
    expected = dijkstra([link[1:] for link in links], ROOTS)
    assert collect_tuples(nearest) == sorted(
        (node, *route) for node, route in expected.items()
    )


def test_nearest_sources_converges_quickly_on_long_chain_with_branches(
    spark, few_iterations
):
    rng = random.Random(9)
    chain = itertools.pairwise(range(2000))
    branches = [(node, -node) for node in range(1, 2000) if node % 7]
    rings = [
        pair
        for node in range(5, 2000, 50)
        for pair in itertools.combinations(range(node, 6000, 2000), 2)
    ]
    source_ring = itertools.pairwise([-1500, *range(7000, 7500), -1500])
    links = [
        (a, b, rng.randrange(9))
        for a, b in itertools.chain(chain, branches, rings, source_ring)
    ]
    roots = [0, -1500, 7100]
    sources = make_nodes(spark, roots).withColumn("source", col("node"))
    nearest = find_nearest_sources(
        create_df(spark, "a long, b long, length int", links), sources
    )
    assert collect_tuples(nearest) == sorted(
        (node, *route) for node, route in dijkstra(links, roots).items()
    )


@pytest.fixture(scope="module")
def meshes():
    """Return the links of a 2 x 1,000 ladder and a 50 x 50 grid with shuffled node IDs, and a corner node of each."""
    rng = random.Random(3)
    shapes = {"ladder": (2, 1_000), "grid": (50, 50)}
    coords = [
        (name, x, y)
        for name, shape in shapes.items()
        for x, y in itertools.product(*map(range, shape))
    ]
    node_ids = dict(
        zip(coords, rng.sample(range(len(coords)), len(coords)), strict=True)
    )
    neighbor_pairs = (
        ((name, x, y), (name, x + dx, y + 1 - dx))
        for name, x, y in coords
        for dx in (0, 1)
    )
    links = [
        (node_ids[src], node_ids[dst], rng.randrange(1, 9))
        for src, dst in neighbor_pairs
        if dst in node_ids
    ]
    return links, [node_ids[name, 0, 0] for name in shapes]


def test_nearest_sources_converges_quickly_on_multi_region_meshes(
    spark, few_iterations, meshes
):
    links, corners = meshes
    sources = make_nodes(spark, corners).withColumn("source", col("node"))
    nearest = find_nearest_sources(
        create_df(spark, "a long, b long, length int", links),
        sources,
        links_per_region=1_500,
    )
    assert collect_tuples(nearest) == sorted(
        (node, *route) for node, route in dijkstra(links, corners).items()
    )


def test_bridge_detection_converges_quickly_on_high_diameter_meshes(
    spark, few_iterations, meshes
):
    links, (ladder_corner, grid_corner) = meshes
    link_rows = [
        (link_id, a, b)
        for link_id, (a, b, _) in enumerate([(ladder_corner, grid_corner, 0), *links])
    ]
    bridges = find_bridges(
        create_df(spark, "link_id long, a long, b long", link_rows),
        make_nodes(spark, [ladder_corner]),
    )
    assert collect_tuples(bridges) == [(0, grid_corner, 2_500)]


def test_bridges(spark, links, scattered):
    expected = bridges_by_removal(
        {link_id: (a, b) for link_id, a, b, _ in links}, ROOTS
    )
    assert max(disconnected_count for _, _, disconnected_count in expected) > 100
    assert (
        collect_tuples(find_bridges(scattered.drop("length"), make_nodes(spark, ROOTS)))
        == expected
    )


def test_page_rank(spark, links, scattered):
    ranks = page_rank(make_nodes(spark, NODES), scattered, iterations=7, damping=0.85)
    assert_same_rows(
        ranks,
        to_records(
            reference_pagerank(NODES, [(a, b) for _, a, b, _ in links], 7), ranks
        ),
    )
    assert ranks.agg(F.sum("score")).first()[0] == pytest.approx(len(NODES))
