"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase sorts suffixes into groups with the same Lyndon prefix: the text from a suffix up to the next
smaller one. It processes the groups in descending order, appending each group's prefix to those of the suffixes
that its previous-smaller pointers reference. The second phase sorts within each group, in ascending group order.

Both phases are sequential within a string, so the work is vectorized across many short strings: each step
processes one group per string in a few array operations.
"""

from typing import NamedTuple

import numpy as np

from trunkline.llm.arrays import owners, concat_ranges, run_start_mask, runs

_POSITION_BITS = 27
MAX_BYTES = 2**_POSITION_BITS


class _GroupingStep(NamedTuple):
    """One finalized group per string, as runs of consecutive prefix repeats and each run's next smaller suffix."""

    members: np.ndarray
    repeats: np.ndarray
    next_smaller: np.ndarray


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. A group's id is its first slot in the suffix array."""

    def __init__(self, suffixes: np.ndarray, is_group_start: np.ndarray):
        num_suffixes = len(suffixes)
        self.of, self.ending_at, self._size, self._list_size = np.zeros(
            (4, num_suffixes), np.int32
        )
        self._list_start = np.zeros(num_suffixes, np.int32)
        # Member lists are write-once, so promoted suffixes are appended again: at most one per finalized suffix.
        self._lists = np.zeros(2 * num_suffixes, np.int32)
        self._listed = 0
        self._found(suffixes, np.arange(num_suffixes), is_group_start)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes that still belong to these groups, in text order."""
        sizes = self._list_size[group_ids]
        candidates = self._lists[
            concat_ranges(self._list_start[group_ids], sizes)
        ].astype(np.int64)
        return candidates[self.of[candidates] == np.repeat(group_ids, sizes)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups directly above their current ones, ordered by ascending `repeats`."""
        old_groups = self.of[suffixes].astype(np.int64)
        sort_keys = old_groups << _POSITION_BITS | repeats
        order = np.argsort(sort_keys, kind="stable")
        old_groups = old_groups[order]
        starts, moved_counts = runs(run_start_mask(old_groups))
        split_groups = old_groups[starts]
        remaining_counts = self._size[split_groups] - moved_counts
        self._size[split_groups] = remaining_counts
        self.ending_at[split_groups + np.maximum(remaining_counts - 1, 0)] = (
            split_groups
        )
        self._found(
            suffixes[order],
            concat_ranges(split_groups + remaining_counts, moved_counts),
            run_start_mask(sort_keys[order]),
        )

    def _found(
        self, suffixes: np.ndarray, slots: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        starts, sizes = runs(is_group_start)
        new_groups = slots[starts]
        self.of[suffixes] = np.repeat(new_groups, sizes)
        self.ending_at[new_groups + sizes - 1] = new_groups
        self._size[new_groups] = self._list_size[new_groups] = sizes
        self._list_start[new_groups] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings delimited by `offsets`, as positions in `data`."""
    # Prepend a sentinel smaller than any byte to each string. It also terminates the previous string.
    sentinels = offsets + np.arange(len(offsets))
    if sentinels[-1] > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at once")
    string_ids = owners(sentinels).astype(np.min_scalar_type(len(offsets)))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    symbol_order = np.argsort(symbols, kind="stable")
    symbol_order = symbol_order[np.argsort(string_ids[symbol_order], kind="stable")]
    groups = _SuffixGroups(
        symbol_order, run_start_mask(string_ids, symbols[symbol_order])
    )

    slots = _order_within_groups(groups, _group_by_lyndon_prefix(groups, sentinels))
    is_data = symbols > 0
    suffix_arrays = np.empty(len(data), np.int64)
    suffix_arrays[(slots - string_ids - 1)[is_data]] = np.arange(len(data))
    return suffix_arrays


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_GroupingStep]:
    # Unprocessed suffixes form a doubly linked list. All finalized suffixes are greater, so a suffix's neighbours
    # outside its own group are its previous and next smaller suffixes.
    prev_links = np.arange(-1, sentinels[-1], dtype=np.int32)
    next_links = prev_links + 2
    steps = []
    min_slot, slot = sentinels[:-1], sentinels[1:] - 1
    while len(active := np.flatnonzero(slot > min_slot)):
        current_groups = groups.ending_at[slot[active]].astype(np.int64)
        min_slot = min_slot[active]
        slot = current_groups - 1
        members = groups.members(current_groups)

        predecessors = prev_links[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        starts, repeats = runs(is_run_start)
        previous_smaller = predecessors[starts].astype(np.int64)
        next_smaller = next_links[members[starts + repeats - 1]].astype(np.int64)
        next_links[previous_smaller], prev_links[next_smaller] = (
            next_smaller,
            previous_smaller,
        )

        groups.promote(previous_smaller, repeats)
        steps.append(_GroupingStep(members, repeats, next_smaller))
    return steps


def _order_within_groups(
    groups: _SuffixGroups, steps: list[_GroupingStep]
) -> np.ndarray:
    """Return each suffix's slot. A member is its repeated prefix followed by an already ranked suffix of a lower group."""
    slots = np.zeros(len(groups.of) + 1, np.int32)
    for members, repeats, next_smaller in reversed(steps):
        group_ids = groups.of[members]
        indices = np.arange(len(members))
        # The number of repeats after a member is less than its group's size, so these keys never collide across groups.
        group_and_repeats = (
            group_ids + np.repeat(np.cumsum(repeats) - 1, repeats) - indices
        )
        order = np.argsort(
            group_and_repeats << _POSITION_BITS
            | np.repeat(slots[next_smaller], repeats),
            kind="stable",
        )
        slots[members[order]] = (
            group_ids
            + indices
            - np.maximum.accumulate(indices * run_start_mask(group_ids))
        )
    return slots[:-1]
