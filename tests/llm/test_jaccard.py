"""Tests for T-occurrence search and the Jaccard similarity join built on it."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.graphs import reference_components
from tests.llm.corpora import run_reference_query, documents, replace_words, random_text
from tests.support import assert_same_rows, collect_tuples
from trunkline.llm.arrays import lengths_to_offsets
from trunkline.llm.divide_skip import InvertedIndex, merge_skip
from trunkline.llm.jaccard import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from trunkline.llm.queries import near_duplicate_components

SETS = st.sets(st.integers(-8, 8), min_size=1)


def sets_and_links(texts, similarity):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingles = {doc_id: build_shingles(text) for doc_id, text in sorted(texts.items())}
    edges = {}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= similarity.percent * (
            union_size := len(shingles[left]) + len(shingles[right]) - overlap
        ):
            edges[left, right] = overlap / union_size
    return shingles, edges


def brute_force_components(texts, similarity):
    shingles, edges = sets_and_links(texts, similarity)
    components = reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


@given(st.lists(SETS.map(sorted)), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(posting_lists, threshold):
    counts = Counter(entry for postings in posting_lists for entry in postings)
    assert list(merge_skip(posting_lists, threshold)) == sorted(
        pair for pair in counts.items() if pair[1] >= threshold
    )


@settings(deadline=None)
@given(st.lists(st.tuples(SETS, st.booleans()), min_size=1), SETS, st.integers(1, 9))
def test_divide_skip_finds_eligible_sets_meeting_overlap_threshold(
    entries, query, threshold
):
    sets, eligible = zip(*entries)
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets([len(tokens) for tokens in sets]),
    )
    result = index.search(np.array(list(query)), threshold, np.array(eligible))
    overlaps = [
        (set_id, len(tokens & query))
        for set_id, tokens in enumerate(sets)
        if eligible[set_id]
    ]
    assert list(zip(*result)) == [pair for pair in overlaps if pair[1] >= threshold]


def test_report_matches_reference_query(spark, data_dir):
    assert_same_rows(
        near_duplicate_components(spark, data_dir),
        run_reference_query("near_duplicate_components", data_dir),
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(1, 50)],
    ids=["shingles", "words"],
)
def test_large_groups_chains_and_edge_cases_match_brute_force(spark, similarity):
    rng = random.Random(2)
    base_text = random_text(1, 150)
    passage = random_text(2, 60)
    long_text = random_text(3, 30_000)
    chain_words = random_text(4, 700).split()
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randrange(7)), variant)
        for variant in range(200)
    ]
    texts += [
        f"{passage} {random_text(seed, rng.randrange(25))}" for seed in range(10, 110)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)]
    texts += [random_text(seed, rng.randrange(9), 4) for seed in range(150)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One  TWO",
        "one\ntwo",
        "Étage",
        "étage",
        long_text,
        replace_words(long_text, [5, 29_000]),
    ]
    # With four-word shingles, 17/20 is exactly at the 85% threshold and 16/19 is just below it.
    texts += [
        random_text(5, 23),
        random_text(5, 20),
        random_text(6, 22),
        random_text(6, 19),
    ]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, -20))
    assert collect_tuples(
        find_near_duplicate_groups(documents(spark, texts_by_id), similarity)
    ) == brute_force_components(texts_by_id, similarity)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rng = random.Random(3)
    base_text = random_text(1, 200)
    texts = {
        doc_id: replace_words(
            base_text, rng.sample(range(200), 1 + rng.randrange(4)), doc_id
        )
        for doc_id in range(60)
    }
    texts |= {60: None, 61: random_text(2, 30)}
    pairs, members = find_similar_pairs(
        documents(spark, texts | {62: texts[7].upper()})
    )
    assert collect_tuples(pairs) == [
        (*pair, jaccard)
        for pair, jaccard in sets_and_links(texts, SimilarityConfig())[1].items()
    ]
    assert collect_tuples(members) == [*zip(texts, texts), (62, 7)]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, {}))) == []
