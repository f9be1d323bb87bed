"""Block-max WAND on one shard of an inverted index (Ding and Suel, SIGIR 2011).

A document is fully scored only if it is a pivot: the summed upper bounds of the posting lists that may contain it
reach the current k-th best score. As in the paper, the rarest terms drive the search. Their short lists are scanned
posting by posting, while long lists contribute only their block maxima, so their postings are read only at pivots.
Unlike in the paper, cursor advancement is vectorized over the whole shard, and pivots are scored in batches,
highest upper bound first, which raises the threshold early.

Blocks vary in size and their maxima are quantized (Mallia et al., SIGIR 2017). A long query accumulates the
overestimates of many block maxima, so only short documents share a block.
"""

import numpy as np

from trunkline.llm.arrays import to_binary_array, lengths_to_offsets, run_start_mask

# Target block size, as a multiple of the average number of postings per document.
_BLOCK_SIZE = 1.5
# A list is long if it exceeds this fraction of the shard's documents. The cap bounds the score matrix's memory use.
_LONG_LIST_SHARE = 1 / 32
_MAX_LONG_SCORES = 20_000_000
# Block maxima are quantized, rounding up, so that their sum over this many lists fits in one byte.
_LISTS_PER_BYTE = 8
_LISTS_PER_PASS = 32
_WAVE_GROWTH = 4


class _PostingLists:
    """Posting lists stored as one byte string each, so that many lists can be read with a single copy."""

    def __init__(self, offsets: np.ndarray, documents: np.ndarray, scores: np.ndarray):
        self._type = np.dtype([("document", np.int32), ("score", np.float32)])
        postings = np.empty(len(documents), self._type)
        postings["document"], postings["score"] = documents, scores
        self._lists = to_binary_array(
            postings.view(np.uint8), offsets * postings.itemsize
        ).to_numpy(zero_copy_only=False)

    def read(self, list_ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(self._lists[list_ids].tolist()), self._type)


class BlockMaxIndex:
    """Inverted index of scored postings. Scores are integer-valued, so sums do not depend on the order of addition."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
    ):
        """Build the index. List `i` spans `offsets[i]:offsets[i + 1]`, and `documents` holds indices into `doc_ids`."""
        self._doc_ids = doc_ids
        self.pivots_scored = self.postings_read = 0
        scores = scores.astype(np.float32, copy=False)
        lengths = np.diff(offsets)

        long_ids = np.flatnonzero(lengths > max(_LONG_LIST_SHARE * len(doc_ids), 1))
        long_ids = long_ids[
            np.argsort(-lengths[long_ids])[: _MAX_LONG_SCORES // len(doc_ids)]
        ]
        self._long_row = np.full(len(lengths), -1, np.int32)
        self._long_row[long_ids] = np.arange(len(long_ids))
        is_short = np.repeat(self._long_row < 0, lengths)
        self._short_lists = _PostingLists(
            lengths_to_offsets(lengths * (self._long_row < 0)),
            documents[is_short],
            scores[is_short],
        )

        sizes = np.ones(len(doc_ids), np.int64)
        np.add.at(sizes, documents, 1)
        self._block = (
            run_start_mask(
                (sizes.cumsum() - sizes / 2) // (_BLOCK_SIZE * sizes.mean())
            ).cumsum()
            - 1
        )

        # The last row of the block maxima is all zeros and pads a query's lists to a multiple of `_LISTS_PER_BYTE`.
        self._unit = (
            float(scores.max(where=~is_short, initial=0)) // (255 // _LISTS_PER_BYTE)
            + 1
        )
        self._block_maxima = np.zeros(
            (len(long_ids) + 1, self._block[-1] + 1), np.uint8
        )
        self._long_scores = np.zeros((len(doc_ids), len(long_ids)), np.float32)
        for row, postings in enumerate(
            map(slice, offsets[long_ids], offsets[long_ids + 1])
        ):
            self._long_scores[documents[postings], row] = scores[postings]
            levels = np.ceil(scores[postings].astype(float) / self._unit).astype(
                np.uint8
            )
            np.maximum.at(
                self._block_maxima[row], self._block[documents[postings]], levels
            )

    def top(
        self, list_ids: np.ndarray, k: int, min_score: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents in any of the given lists. Ties go to the lower id.

        `list_ids` must be distinct. Documents that score below `min_score` are excluded.
        """
        rows = self._long_row[list_ids]
        postings = self._short_lists.read(list_ids[rows < 0])
        rows = rows[rows >= 0].astype(np.int64)
        self.postings_read += len(postings)
        short_list_scores = np.bincount(
            postings["document"], postings["score"], len(self._doc_ids)
        )
        upper_bounds = self._block_bounds(rows).take(self._block, mode="clip")
        upper_bounds += short_list_scores

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        threshold = max(min_score, 1)
        (candidates,) = (upper_bounds >= threshold).nonzero()
        while len(candidates):
            batch_size *= _WAVE_GROWTH
            if len(candidates) > batch_size:
                candidates = candidates[
                    upper_bounds[candidates].argpartition(-batch_size)
                ]
            candidates, pivots = candidates[:-batch_size], candidates[-batch_size:]
            self.pivots_scored += len(pivots)
            long_list_scores = self._long_scores.take(
                pivots[:, None] * self._long_scores.shape[1] + rows
            )
            ids = np.concatenate([ids, self._doc_ids[pivots]])
            scores = np.concatenate(
                [
                    scores,
                    short_list_scores[pivots]
                    + long_list_scores.sum(axis=1, dtype=float),
                ]
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                threshold = max(threshold, scores[-1])
            candidates = candidates[upper_bounds[candidates] >= threshold]
        return ids[scores >= threshold], scores[scores >= threshold]

    def _block_bounds(self, rows: np.ndarray) -> np.ndarray:
        """Sum the given lists' maxima per block. Each pass reads only as many lists as fit in the CPU cache."""
        padded = np.concatenate([rows, np.full(-len(rows) % _LISTS_PER_BYTE, -1)])
        levels = np.zeros(
            self._block_maxima.shape[1],
            np.min_scalar_type(255 * len(padded) // _LISTS_PER_BYTE),
        )
        for start in range(0, len(padded), _LISTS_PER_PASS):
            pass_rows = padded[start : start + _LISTS_PER_PASS].reshape(
                _LISTS_PER_BYTE, -1
            )
            for sums in np.add.reduce(
                self._block_maxima.take(pass_rows, axis=0), dtype=np.uint8
            ):
                levels += sums
        return levels * self._unit
