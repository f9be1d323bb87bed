"""Segmentation lattices over a subword vocabulary, with forward-backward likelihoods and expected counts."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np

from trunkline.llm.arrays import lengths_to_offsets

_END_OF_WORD = 256


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a rank file, which has a Base64-encoded piece and its rank on each line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


class PieceTrie:
    """A vocabulary trie stored in flat arrays. All single bytes are added so that every word can be segmented."""

    def __init__(self, vocabulary: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece = np.full(len(prefixes), -1, np.int32)
        self.piece[[node_by_prefix[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

        parents = np.array([node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]])
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_labels = np.full(len(prefixes), 255)
        max_labels = np.zeros(len(prefixes), np.int64)
        np.minimum.at(min_labels, parents, labels)
        np.maximum.at(max_labels, parents, labels)
        # Each node reserves the slots from its lowest to its highest label. Other labels index another node's slots.
        slot_offsets = (
            lengths_to_offsets(np.maximum(max_labels - min_labels + 1, 0))
            + _END_OF_WORD
        )
        self._base = slot_offsets[:-1] - min_labels
        self._child = np.zeros(slot_offsets[-1] + _END_OF_WORD + 1, np.int64)
        self._child[self._base[parents] + labels] = np.arange(1, len(prefixes))
        self._parent = np.concatenate([[-1], parents])

    def step(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by one byte. Return the indices with a valid transition and the child nodes reached."""
        children = self._child[self._base[nodes] + labels]
        valid_indices = np.flatnonzero(self._parent[children] == nodes)
        return valid_indices, children[valid_indices]


class Lattice:
    """A single graph of all segmentations of a batch of words, each prefixed with a space.

    A state is a position in a word, and an edge is a piece between two positions. Edges are grouped by start
    and end position and ordered by start, so one pass over the groups advances all words together.
    """

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        ends = lengths[longest_first] + 1
        words_per_position = np.bincount(ends, minlength=1)[::-1].cumsum()[::-1]
        state_offsets = lengths_to_offsets(words_per_position)
        labels = np.full((len(words_per_position), len(starts)), _END_OF_WORD, np.int16)
        labels[0] = ord(" ")
        for position, count in enumerate(words_per_position[2:], 1):
            labels[position, :count] = data[starts[:count] + position - 1]

        self._states = state_offsets[-1]
        self._final = np.empty(len(starts), np.int64)
        self._final[longest_first] = state_offsets[ends] + np.arange(len(starts))
        self._edges = []
        for start, count in enumerate(words_per_position[1:]):
            words = np.arange(count)
            nodes = np.zeros(count, np.int64)
            end = start
            while len(words):
                valid_indices, nodes = trie.step(nodes, labels[end][words])
                words, end = words[valid_indices], end + 1
                pieces = trie.piece[nodes]
                matched = words[pieces >= 0]
                if len(matched):
                    self._edges.append(
                        (
                            state_offsets[start] + matched,
                            state_offsets[end] + matched,
                            pieces[pieces >= 0],
                        )
                    )

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's probability, summed over its segmentations, under each column of piece probabilities."""
        return self._forward(probabilities)[self._final]

    def expected_counts(
        self, probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation of a word by its posterior."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._states)
        backward[self._final] = occurrences / forward[self._final]
        counts = np.zeros(len(probabilities))
        for sources, targets, pieces in reversed(self._edges):
            edge_backward = probabilities[pieces] * backward[targets]
            backward[sources] += edge_backward
            np.add.at(counts, pieces, forward[sources] * edge_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._states, *probabilities.shape[1:]))
        forward[: len(self._final)] = 1
        for sources, targets, pieces in self._edges:
            edge_forward = forward.take(sources, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[targets] = forward.take(targets, axis=0) + edge_forward
        return forward
