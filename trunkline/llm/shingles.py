"""Word shingle sets for documents, and the overlap thresholds for Jaccard similarity matching."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

from trunkline.llm.arrays import (
    to_list_array,
    chunks,
    hash_patterns,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    hash_uint64,
)
from trunkline.llm.words import tokenize_on_whitespace

Sizes = TypeVar("Sizes", int, np.ndarray)

# Extend the minimum prefix required for prefix filtering by one shingle per this many shingles in the set.
_PREFIX_EXTENSION = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def least_partner(self, size: Sizes) -> Sizes:
        """Return the minimum size of a set that can match one of this size, which is also the minimum overlap."""
        return -(-self.percent * size // 100)

    def required_overlap(self, size: int, other_size: Sizes) -> Sizes:
        """Return the number of shingles that two sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each chunk, yield the document ids, each document's sorted distinct shingle hashes, and their offsets."""
    for chunk in chunks(batches):
        words = tokenize_on_whitespace(chunk["text"])
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
        padded = np.zeros(starts[-1] + word_counts[-1], np.uint64)
        padded[concat_ranges(starts, word_counts)] = words.hashes()
        shingle_counts = np.maximum(
            word_counts - shingle_size + 1, np.minimum(word_counts, 1)
        )
        shingles = hash_uint64(
            hash_patterns(padded, range(shingle_size))[
                concat_ranges(starts, shingle_counts)
            ]
        ).view(np.int64)
        offsets = lengths_to_offsets(shingle_counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        distinct_mask = run_start_mask(shingles, owners(offsets))
        yield chunk["doc_id"], shingles[distinct_mask], lengths_to_offsets(
            distinct_mask
        )[offsets]


def whole_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's full shingle set as `set_id` and `shingles`, sorted by ascending hash."""
    for doc_ids, shingles, offsets in _build_shingle_sets(batches, similarity.words):
        yield pa.record_batch(
            {"set_id": doc_ids, "shingles": to_list_array(shingles, offsets)}
        )


def set_prefixes(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle prefix and `most_private`, the most unshared prefix shingles that allow a match.

    Each prefix is `get_extension` shingles longer than the number a match can miss, so the prefixes of two
    matching sets overlap by at least the smaller of their extensions.
    """

    def get_extension(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            -(-sizes // _PREFIX_EXTENSION), similarity.least_partner(sizes)
        )

    for doc_ids, shingles, offsets in _build_shingle_sets(batches, similarity.words):
        sizes = np.diff(offsets)
        min_match_sizes = similarity.least_partner(sizes)
        prefix_lengths = sizes - min_match_sizes + get_extension(sizes)
        prefix = to_list_array(
            shingles[concat_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "most_private": prefix_lengths - get_extension(min_match_sizes),
                "prefix": prefix,
            }
        )
