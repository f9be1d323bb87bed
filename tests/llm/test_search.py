"""Tests for exact top-k BM25 search."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.corpora import documents, random_text, sample_texts
from tests.support import collect_tuples
from trunkline.llm.arrays import lengths_to_offsets
from trunkline.llm.block_max import BlockMaxIndex
from trunkline.llm.queries import related_documents
from trunkline.llm.search import top_k_search


def brute_force_bm25(texts, queries, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    term_freqs = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    length_norms = {
        doc_id: 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        for doc_id, tf in term_freqs.items()
    }
    for query_id, text in sorted(queries.items()):
        query_terms = count_terms(text).keys()
        scores = {
            doc_id: math.fsum(
                idf[term] * 2.2 * tf[term] / (tf[term] + length_norms[doc_id])
                for term in matched_terms
            )
            for doc_id, tf in term_freqs.items()
            if (matched_terms := query_terms & tf.keys())
        }
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k], 1
        ):
            yield query_id, rank, doc_id, pytest.approx(scores[doc_id])


def make_queries(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "query_id")


def test_pruning_skips_most_documents_and_returns_exact_top_k():
    rng = np.random.default_rng(5)
    density = 0.9 / np.arange(1, 301)[:, None]
    scores = np.ceil(-np.log(density) * rng.integers(5, 9, (300, 4_001))) * (
        rng.random((300, 4_001)) < density
    )
    doc_ids = rng.permutation(4_001)
    term_idx, doc_idx = np.nonzero(scores)
    index = BlockMaxIndex(
        doc_ids,
        lengths_to_offsets(np.bincount(term_idx)),
        doc_idx,
        scores[term_idx, doc_idx],
    )
    num_matches = 0
    for query_size in [*range(1, 40), 300]:
        query_terms = np.unique([*rng.choice(300, query_size), query_size % 5])
        doc_scores = scores[query_terms].sum(axis=0)
        top_k = np.lexsort((doc_ids, -doc_scores))[:10]
        assert [arr.tolist() for arr in index.top(query_terms, 10)] == [
            doc_ids[top_k].tolist(),
            doc_scores[top_k].tolist(),
        ]
        num_matches += np.count_nonzero(doc_scores)
    assert index.pivots_scored < num_matches / 5


def test_score_threshold_prunes_postings_and_keeps_ties():
    rng = np.random.default_rng(6)
    scores = rng.integers(1, 9, (200, 2_000)) * (
        rng.random((200, 2_000)) < np.linspace(0.01, 0.1, 200)[:, None]
    )
    term_idx, doc_idx = np.nonzero(scores)
    index = BlockMaxIndex(
        np.arange(2_000),
        lengths_to_offsets(np.bincount(term_idx)),
        doc_idx,
        scores[term_idx, doc_idx],
    )
    query_terms = np.flatnonzero(scores[:, 7])
    doc_scores = scores[query_terms].sum(axis=0)
    assert [arr.tolist() for arr in index.top(query_terms, 10, doc_scores[7])] == [
        [7],
        [doc_scores[7]],
    ]
    assert index.pivots_scored < 10
    assert index.postings_read < np.count_nonzero(scores[query_terms]) / 5

    top_k = np.argsort(-doc_scores, kind="stable")[:10]
    for threshold in doc_scores[top_k]:
        assert (
            index.top(query_terms, 10, threshold)[0].tolist()
            == top_k[doc_scores[top_k] >= threshold].tolist()
        )


def test_first_pass_thresholds_preserve_ties_and_rare_matches(spark):
    texts = {doc_id: random_text(doc_id, 5 + doc_id % 40, 300) for doc_id in range(400)}
    texts |= dict.fromkeys(range(400, 500), "w1 w2 copy") | {500: "lonely"}
    queries = {1: "copy", 2: "lonely", 3: "unknown", 4: texts[39], 5: texts[200]}
    num_postings = sum(len(set(text.split())) for text in texts.values())
    postings_per_shard = num_postings // (2 * spark.sparkContext.defaultParallelism)
    result_df = top_k_search(
        documents(spark, texts),
        make_queries(spark, queries),
        k=5,
        postings_per_shard=postings_per_shard,
    )
    assert collect_tuples(result_df) == list(brute_force_bm25(texts, queries, 5))


def test_report_has_full_recall_against_brute_force(spark, data_dir):
    texts = sample_texts(data_dir)
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    assert collect_tuples(related_documents(spark, data_dir)) == list(
        brute_force_bm25(texts, queries, 10)
    )


def test_ties_and_edge_cases_across_shards_match_brute_force(spark):
    rng = random.Random(4)
    texts = {
        doc_id: random_text(doc_id, rng.randrange(30), 40) for doc_id in range(10, 300)
    }
    texts |= dict.fromkeys(range(300, 400), "w1 w2 Copy")
    texts |= {
        0: None,
        1: "",
        2: "?!",
        3: f"{random_text(1, 400_000, 40)} ending",
        4: "Ending, ÉCLAIR",
    }
    queries = {
        1: "copy",
        2: "w1 w1 w2",
        3: None,
        4: "",
        5: "unknown",
        6: "éclair ending",
        7: texts[3],
        8: texts[20],
    }
    result_df = top_k_search(
        documents(spark, texts), make_queries(spark, queries), k=7, postings_per_shard=1
    )
    assert collect_tuples(result_df) == list(brute_force_bm25(texts, queries, 7))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            top_k_search(documents(spark, {}), make_queries(spark, {1: "word"}))
        )
        == []
    )
    assert (
        collect_tuples(
            top_k_search(documents(spark, {1: "word"}), make_queries(spark, {}))
        )
        == []
    )
