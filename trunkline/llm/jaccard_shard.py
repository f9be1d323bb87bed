"""Executor-side processing of each shard of the similarity join.

A task receives rows of `shard`, `visiting`, `component` and `shingles`, sorted by the first two. The shard's own
sets come first and are indexed; any number of probe rows (`visiting` is true) are then streamed against the index.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trunkline.llm.arrays import flatten_lists, iter_groups
from trunkline.llm.divide_skip import InvertedIndex
from trunkline.llm.shingles import SimilarityConfig


def merge_components(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    among_residents: bool,
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield every `component` connected to a smaller id, with the smallest such id as `joins`."""
    shard = None
    for (_, is_probe), group_batches in iter_groups(batches, "shard", "visiting"):
        if is_probe:
            for probe_batch in group_batches:
                shard.link(probe_batch)
            continue
        if shard:
            yield shard.mergers()
        index_rows = pa.Table.from_batches(group_batches)
        shard = _ShardIndex(index_rows, similarity)
        if among_residents:
            shard.link(index_rows)
    if shard:
        yield shard.mergers()


def list_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each match between a probe and an indexed set with a greater id. `component` must be the set's own id."""
    for (_, is_probe), group_batches in iter_groups(batches, "shard", "visiting"):
        if not is_probe:
            shard = _ShardIndex(pa.Table.from_batches(group_batches), similarity)
            continue
        for probe_batch in group_batches:
            yield from shard.links_upwards(probe_batch)


def _sets(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    shingles, offsets = flatten_lists(rows["shingles"])
    return zip(rows["component"].to_pylist(), np.split(shingles, offsets[1:-1]))


class _ShardIndex:
    """An inverted index over a shard's sets, with a union-find of the components merged so far."""

    def __init__(self, index_rows: pa.Table, similarity: SimilarityConfig):
        shingles, offsets = flatten_lists(index_rows["shingles"])
        self._index = InvertedIndex(shingles, offsets)
        self._sizes = np.diff(offsets)
        self._least_partners = similarity.least_partner(self._sizes)
        self._similarity = similarity
        self._components = index_rows["component"].to_numpy().copy()
        self._merged_into: dict[int, int] = {}

    def link(self, queries: pa.Table | pa.RecordBatch) -> None:
        for component, query in _sets(queries):
            root = self._root(component)
            matches, _ = self._partners(query, self._components != root)
            if len(matches):
                merged = sorted({root, *matches.tolist()})
                self._merged_into.update(dict.fromkeys(merged[1:], merged[0]))
                self._components[np.isin(self._components, merged)] = merged[0]

    def mergers(self) -> pa.RecordBatch:
        merged = list(self._merged_into)
        columns = {
            "component": merged,
            "joins": [self._root(component) for component in merged],
        }
        return pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    def links_upwards(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for set_id, query in _sets(queries):
            matches, jaccard = self._partners(query, self._components > set_id)
            if len(matches):
                yield pa.record_batch(
                    {
                        "set_id": np.full(len(matches), set_id),
                        "other_id": matches,
                        "jaccard": jaccard,
                    }
                )

    def _partners(
        self, query: np.ndarray, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the component and Jaccard similarity of each set in the `wanted` mask that matches the query."""
        query_size = len(query)
        required_overlap = self._similarity.required_overlap
        eligible = (
            wanted
            & (self._sizes >= self._similarity.least_partner(query_size))
            & (self._least_partners <= query_size)
        )
        if not eligible.any():
            return np.empty(0, np.int64), np.empty(0)
        candidates, overlaps = self._index.search(
            query,
            required_overlap(query_size, int(self._sizes[eligible].min())),
            eligible,
        )
        sizes = self._sizes[candidates]
        is_match = overlaps >= required_overlap(query_size, sizes)
        return (
            self._components[candidates[is_match]],
            (overlaps / (query_size + sizes - overlaps))[is_match],
        )

    def _root(self, component: int) -> int:
        path = []
        while component in self._merged_into:
            path.append(component)
            component = self._merged_into[component]
        self._merged_into.update(dict.fromkeys(path, component))
        return component
