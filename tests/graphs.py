"""Pure-Python reference implementations used to verify the distributed graph algorithms."""

import heapq
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def dijkstra(
    edges: Iterable[tuple[int, int, int]], sources: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each reachable node to (shortest distance, nearest source), breaking ties by lowest source id."""
    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a].append((b, weight))
        adjacency[b].append((a, weight))
    nearest = {}
    queue = sorted((0, source, source) for source in sources)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in nearest:
            nearest[node] = (distance, source)
            for neighbour, weight in adjacency[node]:
                heapq.heappush(queue, (distance + weight, source, neighbour))
    return nearest


def bridges_by_removal(
    edges: Mapping[int, tuple[int, int]], roots: Collection[int]
) -> list[tuple[int, int, int]]:
    """Find bridges by removing each edge in turn and checking reachability from the roots.

    Returns (edge id, disconnected endpoint, disconnected node count) for each bridge.
    """
    adjacency = defaultdict(list)
    for edge_id, (a, b) in edges.items():
        adjacency[a].append((b, edge_id))
        adjacency[b].append((a, edge_id))

    def find_reachable_without(removed_edge_id: int | None) -> set[int]:
        visited, stack = set(roots), list(roots)
        while stack:
            for neighbour, edge_id in adjacency[stack.pop()]:
                if neighbour not in visited and edge_id != removed_edge_id:
                    visited.add(neighbour)
                    stack.append(neighbour)
        return visited

    reachable = find_reachable_without(None)
    disconnected = {
        edge_id: reachable - find_reachable_without(edge_id)
        for edge_id in sorted(edges)
    }
    return [
        (edge_id, *nodes.intersection(edges[edge_id]), len(nodes))
        for edge_id, nodes in disconnected.items()
        if nodes
    ]


def reference_pagerank(
    nodes: Collection[int], edges: Iterable[tuple], iterations: int
) -> list[tuple[int, int, float]]:
    """Return (node, degree, PageRank) for each node, using a damping factor of 0.85."""
    adjacency = {node: set() for node in nodes}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    scores = dict.fromkeys(nodes, 1.0)
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not adjacency[node]
        ) / len(nodes)
        scores = {
            node: 0.15
            + 0.85
            * (
                dangling_share
                + sum(
                    scores[other] / len(adjacency[other]) for other in adjacency[node]
                )
            )
            for node in nodes
        }
    return [(node, len(adjacency[node]), scores[node]) for node in nodes]
