"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating Training Data", 2022).

A suffix array over the whole corpus does not fit on one machine. However, identical text windows share the same
anchor (minimizer): their short substring with the smallest hash. Texts are split into segments of consecutive
windows with the same anchor, and a small suffix array is built per anchor, in which identical windows are adjacent.
Anchors that occur only once are skipped. Hashes are used only for partitioning; equality is checked on the bytes.

To avoid skew, anchors with many segments are never grouped into one partition. Their segments are deduplicated,
keeping the first occurrence, and split again with progressively longer anchors, up to the full window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from trunkline.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    chunks,
    sliding_uint64,
    flatten_bytes,
    hash_patterns,
    lengths_to_offsets,
    owners,
    chunk_ranges,
    concat_ranges,
    run_start_mask,
    runs,
    hash_uint64,
)
from trunkline.llm.corpus import select_document_texts, stored
from trunkline.llm.suffix_array import build_suffix_arrays
from trunkline.operators.rows import first_per_key, union_all
from trunkline.operators.skew import skew_join

# A piece is a contiguous byte range of a document, with columns `doc_id`, `start` and `bytes`.
_POSITION_COLUMNS = ["doc_id", "start"]
_CUT_SCHEMA = "doc_id long, start int, anchor long, first int, length int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASHING_CHUNK_BYTES = 2**17


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, segments_per_array: int = 32
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by document ID and then start offset, and may overlap. Substrings are compared against
    the original input and never cross document boundaries. `segments_per_array` limits the work per suffix array
    and does not affect the result.

    Returns one row per document with `doc_id`, `n_bytes`, the merged `removed` spans (UTF-8 byte offsets, end
    exclusive) and the `kept` bytes. A span may split a multibyte character, so decode `kept` with
    `make_valid_utf8`. Null texts are treated as empty, and long texts are never truncated. IDs are handled as in
    `deduplicate_by_id`, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_document_texts(docs).select(
        "doc_id", lit(0).alias("start"), col("text").cast("binary").alias("bytes")
    )
    pieces = texts.filter(F.length("bytes") >= min_bytes)
    duplicate_spans = union_all(
        _find_duplicate_spans(pieces, min_bytes, segments_per_array)
    )
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    joined = texts.join(stored(spans_by_doc), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return joined.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )


def _find_duplicate_spans(
    pieces: DataFrame, window: int, segments_per_array: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `doc_id`, `start` and `end` that together cover all duplicate windows."""
    for anchor_bytes in sorted({max(window // 3, 8), max(4 * window // 5, 8), window}):
        split_pieces = partial(
            _split_by_anchors, window=window, anchor_bytes=anchor_bytes
        )
        splits = stored(
            _deduplicate_pieces(pieces).mapInArrow(split_pieces, _CUT_SCHEMA)
        )
        yield _spans_except(pieces, splits.filter("first = 0"))
        segments = _find_shared_segments(pieces, splits)
        is_skewed = col("segments") > segments_per_array
        # Sort by segment count so that suffix arrays built in the same batch finish at about the same time.
        partitioned = (
            segments.filter(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("segments", "anchor", *_POSITION_COLUMNS)
        )
        yield stored(
            partitioned.mapInArrow(
                partial(_find_duplicate_windows, window=window),
                "doc_id long, start int, end int",
            )
        )
        pieces = segments.filter(is_skewed).select(*_POSITION_COLUMNS, "bytes")
        if pieces.isEmpty():
            return
    yield _spans_except(pieces, _deduplicate_pieces(pieces))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    return first_per_key(pieces, ["bytes"], _POSITION_COLUMNS)


def _spans_except(pieces: DataFrame, excluded: DataFrame) -> DataFrame:
    spans = pieces.select(
        *_POSITION_COLUMNS, (col("start") + F.length("bytes")).alias("end")
    )
    return spans.join(
        excluded.select(_POSITION_COLUMNS), _POSITION_COLUMNS, "left_anti"
    )


def _find_shared_segments(pieces: DataFrame, splits: DataFrame) -> DataFrame:
    """Return segments that share an `anchor`, with its `segments` count. Bytes are copied only for these."""
    counts = stored(
        splits.groupBy("anchor")
        .agg(count("*").alias("segments"))
        .filter("segments > 1")
    )
    by_piece = skew_join(
        splits, counts, "anchor", spread_by=["doc_id", "first"], how="inner"
    ).groupBy(_POSITION_COLUMNS)
    by_piece = stored(
        by_piece.agg(
            sort_array(collect_list(struct("first", "length", *counts))).alias("cuts")
        )
    )
    schema = "doc_id long, start int, bytes binary, anchor long, segments long"
    return stored(
        pieces.join(by_piece, _POSITION_COLUMNS).mapInArrow(_copy_segments, schema)
    )


def _limb_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words (limbs) that cover `length` bytes. The last two may overlap."""
    return [*range(0, length - 8, 8), length - 8]


def _window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)


def _split_by_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "bytes", _HASHING_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["bytes"])
        hashes = hash_patterns(
            hash_uint64(sliding_uint64(data).copy()), _limb_offsets(anchor_bytes)
        )
        # Pack the position into the low 32 bits so each window's minimum is its leftmost smallest hash.
        minimizers = hashes & np.uint64(2**64 - 2**32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        n_candidates = window - anchor_bytes + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        windows = _window_starts(offsets, window)
        run_starts, run_lengths = runs(run_start_mask(minimizers[windows]))
        segment_starts = windows[run_starts]
        piece_idx = np.searchsorted(offsets, segment_starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: chunk[name].take(piece_idx) for name in _POSITION_COLUMNS},
                "anchor": hashes[minimizers[segment_starts].astype(np.uint32)].view(
                    np.int64
                ),
                "first": (segment_starts - offsets[piece_idx]).astype(np.int32),
                "length": (run_lengths + window - 1).astype(np.int32),
            }
        )


def _copy_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "bytes"):
        data, offsets = flatten_bytes(chunk["bytes"])
        all_splits = pa.RecordBatch.from_struct_array(chunk["cuts"].flatten())
        parent_indices = pc.list_parent_indices(chunk["cuts"]).to_numpy()
        for begin, end in chunk_ranges(all_splits["length"].to_numpy(), CHUNK_BYTES):
            splits = all_splits[begin:end]
            piece_idx = parent_indices[begin:end]
            starts = splits["first"].to_numpy()
            lengths = splits["length"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(piece_idx),
                    "start": chunk["start"].to_numpy()[piece_idx] + starts,
                    "bytes": to_binary_array(
                        data[concat_ranges(offsets[piece_idx] + starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                    "anchor": splits["anchor"],
                    "segments": splits["segments"],
                }
            )


def _chunk_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments so that no anchor is split across chunks."""
    pending = []
    for chunk in chunks(batches, "bytes"):
        rows = pa.concat_batches([*pending, chunk])
        last_anchor_start = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))[
            -1
        ]
        pending = [rows[last_anchor_start:]]
        if last_anchor_start:
            yield rows[:last_anchor_start]
    yield from pending


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that also occur in an earlier segment with the same anchor."""
    for chunk in _chunk_by_anchor(batches):
        data, offsets = flatten_bytes(chunk["bytes"])
        anchor_offsets = np.append(
            offsets[:-1][run_start_mask(chunk["anchor"].to_numpy())], offsets[-1]
        )
        suffixes = build_suffix_arrays(data, anchor_offsets)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[_window_starts(offsets, window)] = True
        windows = suffixes[is_window_start[suffixes]]

        limbs = sliding_uint64(data)
        run_starts, group_sizes = runs(
            run_start_mask(
                *(limbs[windows + offset] for offset in _limb_offsets(window))
            )
        )
        # Segments are in corpus order, so the smallest position among identical windows is the first occurrence.
        duplicates = np.sort(
            windows[
                windows
                != np.repeat(np.minimum.reduceat(windows, run_starts), group_sizes)
            ]
        )
        run_starts, run_lengths = runs(
            run_start_mask(duplicates - np.arange(len(duplicates)))
        )
        segment_idx = np.searchsorted(offsets, duplicates[run_starts], "right") - 1
        span_starts = (
            chunk["start"].to_numpy()[segment_idx]
            + duplicates[run_starts]
            - offsets[segment_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(segment_idx),
                "start": span_starts.astype(np.int32),
                "end": (span_starts + run_lengths + window - 1).astype(np.int32),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "bytes"):
        data, offsets = flatten_bytes(chunk["bytes"])
        spans, doc_idx = (
            chunk["spans"].flatten(),
            pc.list_parent_indices(chunk["spans"]).to_numpy(),
        )
        starts, ends = (
            np.sort(offsets[doc_idx] + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        is_new_span = run_start_mask(doc_idx)
        is_new_span[1:] |= starts[1:] > ends[:-1]
        run_starts, run_lengths = runs(is_new_span)
        starts, ends, doc_idx = (
            starts[run_starts],
            ends[run_starts + run_lengths - 1],
            doc_idx[run_starts],
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        retained_bytes = data[owners(bounds) % 2 == 0]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        relative_bounds = [
            (positions - offsets[doc_idx]).astype(np.int32)
            for positions in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
