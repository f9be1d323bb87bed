"""Line-level deduplication to remove boilerplate shared by many documents.

Only hashes are shuffled. They are range-partitioned with a secondary sort by document and position, so a very
common line spans many tasks. Each task streams through its range, keeps the first document for each hash and
flags the later ones. The result is a small bitmap per document, which is applied to the texts in a separate step.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    create_map,
    dense_rank,
    desc,
    expr,
    floor,
    getbit,
    length,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_element_at,
    xxhash64,
)

from trunkline.llm.arrays import run_start_mask, runs
from trunkline.llm.corpus import select_document_texts, stored

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ("hash_high", "hash_low")
_WORD_BITS = 64


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Determine which lines to keep. Return `doc_id` and `keep_bitmap` for every document.

    A line's deduplication key is the line with surrounding whitespace trimmed and A to Z lowercased. A key of at
    least `min_length` characters that occurs in at least `min_documents` documents is kept only in the one with
    the largest id, which retains all its occurrences. Keys are compared by 128-bit hashes.

    The bitmap maps `n` to a long whose bit `i` is set if line `64 n + i` is kept. It is compressed by omitting
    all-ones words, so an unchanged document has an empty map. A null or empty text counts as one empty line, and
    ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    sorted_hashes = (
        stored(_hash_lines(texts, min_length))
        .repartitionByRange(*_HASH_COLUMNS, desc("doc_id"))
        .sortWithinPartitions(*_HASH_COLUMNS, desc("doc_id"), "line")
    )
    schema = "hash_high long, hash_low long, doc_id long, line int, certain boolean"
    candidates = stored(
        sorted_hashes.mapInArrow(
            partial(_scan_sorted_range, min_documents=min_documents), schema
        )
    )
    dropped = candidates.filter("certain").unionByName(
        _resolve_boundary_lines(candidates.filter("NOT certain"), min_documents)
    )

    bitmap_words = dropped.groupBy(
        "doc_id", expr(f"CAST(line DIV {_WORD_BITS} AS INT)").alias("word")
    ).agg(expr(f"~bit_or(shiftleft(1L, line % {_WORD_BITS}))").alias("bits"))
    entries = bitmap_words.groupBy("doc_id").agg(
        sort_array(collect_list(struct("word", "bits"))).alias("entries")
    )
    bitmap = coalesce(map_from_entries("entries"), create_map().cast("map<int,long>"))
    return (
        texts.select("doc_id")
        .join(entries, "doc_id", "left")
        .select("doc_id", bitmap.alias("keep_bitmap"))
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `doc_id`, filtered `text`, original `n_lines` and `n_dropped`. Documents without a bitmap keep all lines."""

    def should_keep(_: Column, line_index: Column) -> Column:
        bitmap_word = try_element_at(
            "keep_bitmap", floor(line_index / _WORD_BITS).cast("int")
        )
        return getbit(coalesce(bitmap_word, lit(-1)), line_index % _WORD_BITS) == 1

    with_bitmaps = select_document_texts(docs).join(
        bitmaps.select("doc_id", "keep_bitmap"), "doc_id", "left"
    )
    with_lines = with_bitmaps.withColumn("lines", split("text", "\n")).withColumn(
        "kept", F.filter("lines", should_keep)
    )
    return with_lines.select(
        "doc_id",
        array_join("kept", "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "content")
    )
    stripped = btrim("content", lit(_WHITE_SPACE))
    key = translate(
        stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    keyed = lines.filter(length(stripped) >= min_length).select(
        "doc_id", "line", key.alias("key")
    )
    return keyed.select(
        *(xxhash64(lit(half), "key").alias(half) for half in _HASH_COLUMNS),
        "doc_id",
        "line",
    )


def _scan_sorted_range(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's confirmed duplicate lines (`certain`) and the lines that depend on other partitions.

    The first and last hash may continue in an adjacent partition, so their leading documents are left unresolved.
    Those of the last hash are carried over to the next batch, and are the only rows buffered.
    """
    carryover, first_hash = None, None
    num_leading_docs = max(min_documents, 1)
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        high, low, doc_ids = (
            rows[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_hash = first_hash or (high[0], low[0])
        starts, lengths = runs(run_start_mask(high, low))
        running_doc_count = np.cumsum(run_start_mask(high, low, doc_ids))
        doc_rank = running_doc_count - np.repeat(running_doc_count[starts], lengths)
        is_frequent = np.repeat(
            doc_rank[starts + lengths - 1] + 1 >= min_documents, lengths
        )

        is_carryover = (doc_rank < num_leading_docs) & (
            np.arange(len(doc_rank)) >= starts[-1]
        )
        is_boundary = (
            (doc_rank < num_leading_docs)
            & (high == first_hash[0])
            & (low == first_hash[1])
        )
        carryover = rows.filter(is_carryover)
        yield rows.append_column("certain", pa.array(~is_boundary)).filter(
            ~is_carryover & (is_boundary | is_frequent & (doc_rank > 0))
        )
    if carryover is not None:
        yield carryover.append_column("certain", pa.repeat(False, carryover.num_rows))


def _resolve_boundary_lines(boundary_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the boundary lines to drop. Each partition emits only a few documents per hash, so the windows are small."""
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    ranked = boundary_lines.withColumn(
        "place", dense_rank().over(hash_window.orderBy(desc("doc_id")))
    )
    with_doc_counts = ranked.withColumn("documents", F.max("place").over(hash_window))
    return with_doc_counts.filter(
        (col("place") > 1) & (col("documents") >= min_documents)
    ).select(boundary_lines.columns)
