"""T-occurrence search: find the sets that appear in at least T of a query's posting lists (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from trunkline.llm.arrays import (
    search_sorted,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    runs,
)

# The paper's coefficient for the cost of probing a list relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Index from each element to the sorted ids of the sets that contain it. Sets must be non-empty."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        self._sets = owners(offsets)[order]
        self._starts, self._lengths = runs(run_start_mask(elements))
        self._elements = elements[self._starts]
        self._set_count = len(offsets) - 1
        # Encode (list id, set id) as one sorted composite key, so that a single binary search can probe any list.
        self._postings = (
            np.repeat(np.arange(len(self._starts)), self._lengths) * self._set_count
            + self._sets
        )

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of `eligible` sets sharing at least `threshold` elements with the query.

        DivideSkip excludes the longest lists from the merge. The short lists are merged with a heap, using a threshold
        reduced by the number of long lists, and only the resulting candidates are looked up in the long lists.
        """
        list_ids, present = search_sorted(self._elements, query)
        list_ids = list_ids[present]
        if len(list_ids) < threshold:
            return np.empty((2, 0), np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        num_long = min(
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)),
            threshold - 1,
        )
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - num_long])

        merged = list(merge_skip(self._read(short_ids, eligible), threshold - num_long))
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        counts += search_sorted(
            self._postings, long_ids[:, None] * self._set_count + candidates
        )[1].sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]

    def _read(self, list_ids: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        lengths = self._lengths[list_ids]
        set_ids = self._sets[concat_ranges(self._starts[list_ids], lengths)]
        is_eligible = eligible[set_ids]
        bounds = np.unique(
            lengths_to_offsets(is_eligible)[lengths_to_offsets(lengths)]
        ).tolist()
        postings = set_ids[is_eligible].tolist()
        return [postings[start:end] for start, end in zip(bounds, bounds[1:])]


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield `(id, count)` for each id in at least `threshold` lists. Lists must be non-empty and sorted ascending."""
    heap = [(postings[0], list_id) for list_id, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            # An id in only `threshold - 1` lists cannot qualify, so advance that many lists to the next heap minimum.
            popped += [
                heapq.heappop(heap)[1] for _ in range(threshold - 1 - len(popped))
            ]
            target = heap[0][0]
        for list_id in popped:
            postings = posting_lists[list_id]
            if postings[-1] >= target:
                heapq.heappush(heap, (postings[bisect_left(postings, target)], list_id))
