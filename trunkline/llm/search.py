"""Exact top-k search with BM25 scoring.

Spark computes corpus-wide term statistics. Each task then indexes its documents in shards of bounded size
and runs all queries against each shard with block-max WAND. Since every shard scores with the same global
statistics, merging the per-shard top-k results gives the exact global top-k.

A large corpus is searched in two parts. A query's k-th best score in the small first part is a lower bound on its
final scores, so the shards of the second part prune from the start and return only hits that meet that threshold.

The queries are not broadcast and the documents are not shuffled: tasks stream the queries in batches from the
shared checkpoint folder. The cost grows with the number of queries times the number of documents.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from trunkline.llm.arrays import (
    to_list_array,
    chunks,
    flatten_lists,
    search_sorted,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    runs,
)
from trunkline.llm.block_max import BlockMaxIndex
from trunkline.llm.corpus import select_document_texts, stored
from trunkline.llm.words import tokenize_alphanumeric
from trunkline.operators.skew import hint_sort_merge_join
from trunkline.sources.folders import open_folder
from trunkline.storage.scratch import create_scratch_folder

# Per-term scores are scaled by this factor, rounded up to whole numbers and stored as float32.
_SCORE_SCALE = 2**30
_SHARD_FILL_FACTOR = 0.8
_FIRST_PART_SHARE = 1 / 16
_TASKS_PER_MERGE = 1_000
_QUERIES_PER_BLOCK = 1_000
_TERMS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (`k1`) and document length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class _SearchContext:
    """Settings passed to each search task. `queries` and `weights` are the paths of the queries and term weights."""

    queries: str
    weights: str
    mean_length: float
    scoring: Bm25Params
    k: int
    postings_per_shard: int


class _Postings(NamedTuple):
    """A chunk's document ids, lengths and postings. A posting is (`document`, `term` index into `terms`, `frequency`)."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    document: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


def top_k_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    postings_per_shard: int = 6_000_000,
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, 1-based `rank`, `doc_id`, `score`.

    Terms are lowercased words without punctuation, compared by 64-bit hash. Each distinct query term counts once,
    with IDF weight ln(1 + (N - n + 0.5) / (n + 0.5)), where n of the N documents contain it. Texts are never
    truncated. Ties go to the lower id, and the result does not depend on sharding.

    Documents that share no term with a query are omitted, so null or empty queries and documents never match.
    Query and document ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    term_counts = texts.mapInArrow(
        _count_terms, "term long, documents long, occurrences long"
    ).groupBy("term")
    term_counts = stored(
        term_counts.agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
        )
    )
    num_postings, num_words = term_counts.agg(
        F.sum("documents"), F.sum("occurrences")
    ).first()
    num_docs = texts.count()

    folders = create_scratch_folder(spark, "queries"), create_scratch_folder(
        spark, "weights"
    )
    search = _SearchContext(
        *folders,
        num_words / num_docs if num_words else 1.0,
        scoring,
        k,
        postings_per_shard,
    )
    schema = "query_id long, terms array<long>"
    tokenized_queries = select_document_texts(
        queries.select(col("query_id").alias("doc_id"), "text")
    ).mapInArrow(_extract_query_terms, schema)
    tokenized_queries.withColumn("floor", lit(0.0)).write.mode("append").parquet(
        search.queries
    )
    tokenized_queries = spark.read.schema(schema).parquet(search.queries)
    query_terms = tokenized_queries.select(explode("terms").alias("term")).distinct()
    idf = log1p((num_docs - col("documents") + 0.5) / (col("documents") + 0.5))
    weights = term_counts.join(
        hint_sort_merge_join(query_terms), "term", "left_semi"
    ).select("term", idf.alias("weight"))
    weights.write.mode("append").parquet(search.weights)

    num_shards = math.ceil(
        (num_postings or 0) / (_SHARD_FILL_FACTOR * postings_per_shard)
    )
    top_hits = _search_corpus(texts, tokenized_queries, num_shards, search)
    return top_hits.select("query_id", posexplode("hits").alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.doc_id",
        (-col("hit.negated_score") / _SCORE_SCALE).alias("score"),
    )


def _search_corpus(
    texts: DataFrame,
    tokenized_queries: DataFrame,
    num_shards: int,
    search: _SearchContext,
) -> DataFrame:
    """Return the top `hits` per query. The first part's shard count is a multiple of the core count, to avoid idle cores."""
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    first_part_shards = num_cores * max(
        round(_FIRST_PART_SHARE * num_shards / num_cores), 1
    )
    if num_shards < 2 * first_part_shards:
        return _search_part(texts, max(num_shards, num_cores), search)
    in_first_part = pmod(xxhash64("doc_id"), lit(num_shards)) < first_part_shards
    first_hits = _search_part(texts.filter(in_first_part), first_part_shards, search)

    search = replace(
        search, queries=create_scratch_folder(texts.sparkSession, "queries")
    )
    thresholds = first_hits.select(
        "query_id", (-get("hits", search.k - 1)["negated_score"]).alias("floor")
    )
    tokenized_queries.join(thresholds, "query_id", "left").fillna(
        0.0, ["floor"]
    ).write.mode("append").parquet(search.queries)
    second_hits = _search_part(
        texts.filter(~in_first_part),
        num_cores * math.ceil((num_shards - first_part_shards) / num_cores),
        search,
    )
    return stored(
        first_hits.union(second_hits).groupBy("query_id").agg(_top_k_hits(search.k))
    )


def _search_part(texts: DataFrame, num_tasks: int, search: _SearchContext) -> DataFrame:
    # Negate scores so that a single ascending sort ranks the highest first and breaks ties by id.
    schema = "query_id long, hits array<struct<negated_score: double, doc_id: long>>"
    # Each shard adds a fixed overhead per query, so coalesce small input partitions into nearly full shards.
    shard_hits = texts.coalesce(num_tasks).mapInArrow(
        partial(_search_shards, search=search), schema
    )
    shard_hits = shard_hits.withColumn(
        "tasks", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return stored(
        shard_hits.groupBy("query_id", "tasks")
        .agg(_top_k_hits(search.k))
        .groupBy("query_id")
        .agg(_top_k_hits(search.k))
    )


def _top_k_hits(k: int) -> Column:
    return F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[_Postings]:
    """Yield the postings of each chunk, ordered by document."""
    for chunk in chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        encoded = pc.dictionary_encode(pa.array(words.hashes().view(np.int64)))
        doc_term_pairs = np.sort(
            owners(words.offsets) << 32 | encoded.indices.to_numpy()
        )
        starts, frequency = runs(run_start_mask(doc_term_pairs))
        columns = (
            column.astype(np.int32)
            for column in (
                doc_term_pairs[starts] >> 32,
                doc_term_pairs[starts],
                frequency,
            )
        )
        doc_ids = chunk["doc_id"].to_numpy().copy()
        yield _Postings(
            doc_ids, np.diff(words.offsets), encoded.dictionary.to_numpy(), *columns
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _postings(batches):
        occurrences = np.bincount(chunk.term, chunk.frequency).astype(np.int64)
        yield pa.record_batch(
            {
                "term": chunk.terms,
                "documents": np.bincount(chunk.term),
                "occurrences": occurrences,
            }
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _postings(batches):
        offsets = np.searchsorted(chunk.document, np.arange(len(chunk.doc_ids) + 1))
        yield pa.record_batch(
            {
                "query_id": chunk.doc_ids,
                "terms": to_list_array(chunk.terms[chunk.term], offsets),
            }
        )


def _read_blocks(folder: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(folder)
    for file_info in file_system.get_file_info(FileSelector("")):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=file_system) as parquet_file:
                yield from parquet_file.iter_batches(batch_size, use_threads=False)


def _group_into_shards(
    posting_chunks: Iterator[_Postings], target_size: int
) -> Iterator[list[_Postings]]:
    shard, size = [], 0
    for chunk in posting_chunks:
        if len(chunk.term):
            shard.append(chunk)
            size += len(chunk.term) + len(chunk.doc_ids)
        if size >= target_size:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _index(
    posting_chunks: list[_Postings], search: _SearchContext
) -> tuple[np.ndarray, BlockMaxIndex]:
    """Return a shard's sorted terms and its inverted index. Empties `posting_chunks` to free memory."""
    terms = np.sort(np.concatenate([chunk.terms for chunk in posting_chunks]))
    terms = terms[run_start_mask(terms)]
    weights = np.zeros(len(terms))
    for batch in _read_blocks(search.weights, _TERMS_PER_BLOCK):
        indices, in_shard = search_sorted(terms, batch["term"].to_numpy())
        weights[indices[in_shard]] = batch["weight"].to_numpy()[in_shard]

    # Terms that appear in no query get empty posting lists.
    doc_frequencies = np.zeros(len(terms), np.int64)
    for chunk in posting_chunks:
        doc_frequencies[np.searchsorted(terms, chunk.terms)] += np.bincount(chunk.term)
    offsets = lengths_to_offsets(doc_frequencies * (weights > 0))

    # Documents of similar length have similar scores, so numbering them by length keeps the block-max bounds tight.
    length_order = np.argsort(
        np.concatenate([chunk.lengths for chunk in posting_chunks]), kind="stable"
    )
    doc_ids = np.concatenate([chunk.doc_ids for chunk in posting_chunks])[length_order]
    local_ids = np.argsort(length_order).astype(np.min_scalar_type(len(doc_ids)))
    posting_docs = np.empty(offsets[-1], local_ids.dtype)
    scores = np.empty(offsets[-1], np.float32)
    write_offsets = offsets.copy()
    for chunk_local_ids in np.split(
        local_ids,
        lengths_to_offsets([len(chunk.doc_ids) for chunk in posting_chunks])[1:-1],
    ):
        chunk = posting_chunks.pop(0)
        term_ids = np.searchsorted(terms, chunk.terms)
        is_query_term = weights[term_ids] > 0
        counts = np.bincount(chunk.term) * is_query_term
        term_order = np.argsort(chunk.term)
        target_indices = concat_ranges(write_offsets[term_ids], counts)
        source_indices = term_order[is_query_term[chunk.term[term_order]]]
        posting_docs[target_indices] = chunk_local_ids[chunk.document[source_indices]]
        scores[target_indices] = _score_postings(chunk, weights[term_ids], search)[
            source_indices
        ]
        write_offsets[term_ids] += counts
    return terms, BlockMaxIndex(doc_ids, offsets, posting_docs, scores)


def _score_postings(
    postings: _Postings, weights: np.ndarray, search: _SearchContext
) -> np.ndarray:
    k1, b = search.scoring.k1, search.scoring.b
    length_norm = k1 * (1 - b + b * postings.lengths / search.mean_length)
    saturation = (
        postings.frequency
        * (k1 + 1)
        / (postings.frequency + length_norm[postings.document])
    )
    return np.ceil(weights[postings.term] * saturation * _SCORE_SCALE)


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(_postings(batches), search.postings_per_shard):
        yield from _answer_queries(*_index(shard, search), search)


def _answer_queries(
    terms: np.ndarray, index: BlockMaxIndex, search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    for queries in _read_blocks(search.queries, _QUERIES_PER_BLOCK):
        query_terms, offsets = flatten_lists(queries["terms"])
        encoded = pc.dictionary_encode(pa.array(query_terms))
        term_ids, in_shard = (
            array[encoded.indices.to_numpy()]
            for array in search_sorted(terms, encoded.dictionary.to_numpy())
        )
        term_ids_per_query = np.split(
            term_ids[in_shard], lengths_to_offsets(in_shard)[offsets[1:-1]]
        )
        thresholds = queries["floor"].to_pylist()
        doc_ids, scores = zip(
            *(
                index.top(query_term_ids, search.k, threshold)
                for query_term_ids, threshold in zip(term_ids_per_query, thresholds)
            )
        )
        hits = pa.StructArray.from_arrays(
            [-np.concatenate(scores), np.concatenate(doc_ids)],
            ["negated_score", "doc_id"],
        )
        hit_counts = np.array([len(ids) for ids in doc_ids])
        result = pa.record_batch(
            {
                "query_id": queries["query_id"],
                "hits": to_list_array(hits, lengths_to_offsets(hit_counts)),
            }
        )
        yield result.filter(hit_counts > 0)
