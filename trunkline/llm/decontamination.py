"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed is a mask over consecutive words whose zeros are ignored (Ma, Tromp and Li, "PatternHunter", 2002).
Benchmark items and documents are hashed under a few fixed masks and joined on the hashes. Each hit includes the
hashes of its surrounding words, so the overlap can be verified without shuffling any text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from trunkline.llm.arrays import to_list_array, chunks, hash_patterns
from trunkline.llm.corpus import (
    select_document_texts,
    join_decisions,
    deduplicate_by_id,
    stored,
)
from trunkline.llm.words import tokenize_by_script
from trunkline.operators.skew import skew_join

_SEED_SCHEMA = "id long, n_words int, seed long, first_word int, context array<long>"

# A Bloom filter prunes most seeds before the join. Its size is capped at 64 MiB; a benchmark too large for that
# lets more false positives reach the join, but the result is the same.
_BLOOM_BITS_PER_SEED = 64
_BLOOM_ADDRESS_BITS = range(16, 30)
_BLOOM_ROTATIONS = (0, 21, 42)

# These masks are lossless for one substitution in seven words or more.
_SHORT_WORDS = 7
_SHORT_MASKS = ("11111", "110111", "111011")


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `words` consecutive words of a benchmark item, with at most `substitutions` changed.

    The masks must be lossless: for any set of substituted positions, some mask placement must avoid them all.
    """

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if any(len(mask) > self.words for mask in self.masks):
            raise ValueError("a mask is longer than the overlap")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for substituted in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with changes at {substituted}"
                )

    def allowed(self, item_length: int) -> int:
        """Return the maximum number of substitutions allowed for an item of `item_length` words."""
        if item_length >= self.words:
            return self.substitutions
        return min(self.substitutions, 1) if item_length >= _SHORT_WORDS else 0

    def masks_for(self, item_length: int) -> tuple[str, ...]:
        """Return a lossless set of masks for an item of `item_length` words."""
        if item_length >= self.words:
            return self.masks
        return (
            _SHORT_MASKS
            if self.allowed(item_length)
            else ("1" * min(item_length, _SHORT_WORDS),)
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_overlap_words` and the sorted matching `item_ids` for every document.

    Matching ignores case and punctuation; in scripts written without spaces, each character is a word. An item
    shorter than the overlap must match in full: with at most one substitution if it has seven words or more, and
    exactly otherwise. An item that is just a common phrase therefore flags every document that contains it. Every
    benchmark row is checked, but a null `item_id` is omitted from `item_ids`.

    Null or empty text is never flagged, and long texts are not truncated. Ids are handled as in `deduplicate_by_id`.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    texts = select_document_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    masks = _lengths_by_mask(overlap, range(1, overlap.words + 1))
    item_seeds = items.mapInArrow(
        partial(_extract_seeds, overlap=overlap, masks=masks, wanted=None), _SEED_SCHEMA
    )
    # Deduplicate identical contexts first to avoid join fan-out from items that share a template.
    match_length = least("n_words", lit(overlap.words)).alias("needed")
    seed_index = item_seeds.groupBy(
        "seed", col("context").alias("item_context"), match_length
    )
    seed_index = stored(seed_index.agg(sort_array(collect_set("id")).alias("item_ids")))

    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seed_index))
    # Each mask costs a pass over the corpus's words, so use only the masks that this benchmark needs.
    active_masks = _lengths_by_mask(
        overlap,
        (row.needed for row in seed_index.select("needed").distinct().collect()),
    )
    doc_seeds = stored(
        texts.mapInArrow(
            partial(_extract_seeds, overlap=overlap, masks=active_masks, wanted=bloom),
            _SEED_SCHEMA,
        )
    )
    hits = skew_join(doc_seeds, seed_index, "seed", spread_by="id", how="inner")
    matches = (
        _verify_windows(hits, overlap)
        .groupBy(col("id").alias("doc_id"))
        .agg(
            size(_union_arrays("words")).cast("long").alias("n_overlap_words"),
            _union_arrays("item_ids").alias("item_ids"),
        )
    )
    return texts.join(matches, "doc_id", "left").select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("n_overlap_words", lit(0)).alias("n_overlap_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents not flagged by `find_contamination`, keeping all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, overlap)
        .filter("contaminated")
        .select("doc_id")
    )
    return join_decisions(
        deduplicate_by_id(docs), contaminated_ids, "doc_id", "left_anti"
    )


def _lengths_by_mask(
    overlap: OverlapConfig, lengths: Iterable[int]
) -> dict[str, list[int]]:
    """Map each mask required by the given match lengths to the lengths it applies to."""
    mask_to_lengths = {}
    for length in sorted(lengths):
        for mask in overlap.masks_for(length):
            mask_to_lengths.setdefault(mask, []).append(length)
    return mask_to_lengths


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapConfig,
    masks: dict[str, list[int]],
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each seed with its `context`: word hashes of all windows that could contain it, null outside the text."""
    for chunk in chunks(batches):
        words = tokenize_by_script(chunk["text"])
        hashes, offsets = words.hashes(), words.offsets
        for mask, lengths in masks.items():
            seeds = hash_patterns(hashes, _mask_positions(mask))
            positions = (
                np.arange(len(seeds))
                if wanted is None
                else _probe_bloom_filter(seeds, wanted.value)
            )
            row_idx = np.searchsorted(offsets, positions, "right") - 1
            is_valid = positions + len(mask) <= offsets[row_idx + 1]
            if wanted is None:
                is_valid &= np.isin(
                    np.minimum(np.diff(offsets), overlap.words), lengths
                )[row_idx]
            positions = positions[is_valid]
            row_idx = row_idx[is_valid]

            context_offsets = np.arange(len(mask) - overlap.words, overlap.words)
            context_idx = positions[:, None] + context_offsets
            out_of_bounds = (context_idx < offsets[row_idx, None]) | (
                context_idx >= offsets[row_idx + 1, None]
            )
            context = pa.array(
                hashes.view(np.int64).take(context_idx.ravel(), mode="clip"),
                mask=out_of_bounds.ravel(),
            )
            yield pa.record_batch(
                {
                    "id": chunk.column(0).take(row_idx),
                    "n_words": np.diff(offsets)[row_idx].astype(np.int32),
                    "seed": seeds[positions].view(np.int64),
                    "first_word": (
                        positions + context_offsets[0] - offsets[row_idx]
                    ).astype(np.int32),
                    "context": to_list_array(
                        context, np.arange(len(positions) + 1) * len(context_offsets)
                    ),
                }
            )


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    target_address_bits = (_BLOOM_BITS_PER_SEED * seed_index.count()).bit_length()
    address_bits = min(
        max(target_address_bits, _BLOOM_ADDRESS_BITS[0]), _BLOOM_ADDRESS_BITS[-1]
    )
    rotated = (
        shiftleft("seed", shift).bitwiseOR(shiftrightunsigned("seed", -shift % 64))
        for shift in _BLOOM_ROTATIONS
    )
    addresses = seed_index.select(explode(array(*rotated)).alias("rotated")).select(
        shiftrightunsigned("rotated", 64 - address_bits).alias("address")
    )
    set_bits = expr("bit_or(shiftleft(1L, CAST(address % 64 AS INT)))")
    nonzero_words = (
        addresses.groupBy(shiftright("address", 6).alias("word"))
        .agg(set_bits.alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2**address_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may occur in the benchmark."""
    unused_bits = 65 - (8 * len(bloom)).bit_length()
    positions = np.arange(len(seeds))
    for shift in _BLOOM_ROTATIONS:
        addresses = ((seeds << shift | seeds >> (-shift % 64)) >> unused_bits).view(
            np.int64
        )
        present = np.flatnonzero(
            bloom[addresses >> 3] >> (addresses.astype(np.uint8) & 7) & 1
        )
        positions = positions[present]
        seeds = seeds[present]
    return positions


def _verify_windows(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per matching window around a seed hit, with its document word indices in `words`."""
    word_matches = zip_with(
        "context", "item_context", lambda doc_word, item_word: doc_word == item_word
    )
    shifts = sequence(lit(0), size("same") - overlap.words)
    compared = hits.select(
        "id", "item_ids", "needed", "first_word", word_matches.alias("same")
    )
    windows = compared.withColumn("shift", explode(shifts))
    windows = windows.withColumn(
        "window", F.slice("same", col("shift") + 1, overlap.words)
    )

    def to_word_index(is_match: Column, position: Column) -> Column:
        return when(is_match.isNotNull(), col("first_word") + col("shift") + position)

    substitutions = size(F.filter("window", lambda is_match: ~is_match))
    max_substitutions = lit(
        [overlap.allowed(length) for length in range(overlap.words + 1)]
    )[col("needed")]
    aligned = windows.withColumn(
        "words", array_compact(transform("window", to_word_index))
    )
    return aligned.filter(
        (size("words") == col("needed")) & (substitutions <= max_substitutions)
    )


def _union_arrays(column: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(column))))
