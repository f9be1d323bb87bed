"""Tests for detecting benchmark contamination in training documents."""

from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.corpora import (
    documents,
    replace_words,
    random_text,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from trunkline.llm.decontamination import OverlapConfig, find_contamination
from trunkline.llm.queries import benchmark_leaks

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(texts, items):
    """Find contamination by sliding a window over every document-item alignment with matching words."""

    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    item_lengths, postings = {}, defaultdict(list)
    for item_id, text in items.items():
        item_lengths[item_id] = len(tokenize(text))
        for item_pos, word in enumerate(tokenize(text)):
            postings[word].append((item_id, item_pos))
    for doc_id, text in sorted(texts.items()):
        doc_words = tokenize(text)
        matches_by_alignment = defaultdict(set)
        covered_positions = set()
        leaked_ids = set()
        for doc_pos, word in enumerate(doc_words):
            for item_id, item_pos in postings.get(word, ()):
                matches_by_alignment[item_id, doc_pos - item_pos].add(doc_pos)
        for (item_id, offset), matches in matches_by_alignment.items():
            width = min(item_lengths[item_id], 13)
            min_matches = 11 if width == 13 else width - 1 if width >= 7 else width
            if len(matches) >= min_matches:
                for start in range(
                    max(offset, 0),
                    min(offset + item_lengths[item_id], len(doc_words)) - width + 1,
                ):
                    window = range(start, start + width)
                    if len(matches.intersection(window)) >= min_matches:
                        covered_positions.update(window)
                        leaked_ids.add(item_id)
        yield doc_id, bool(leaked_ids), len(covered_positions), sorted(leaked_ids)


def test_report_matches_brute_force(spark, tiny_dir):
    expected = list(
        brute_force_overlaps(
            sample_texts(tiny_dir), sample_texts(tiny_dir, "benchmark", "item_id")
        )
    )
    assert 0 < sum(row[1] for row in expected) < len(expected) / 5
    assert collect_tuples(benchmark_leaks(spark, tiny_dir)) == expected


def test_matching_allows_at_most_two_substitutions_at_any_position(spark, as_if_large):
    item = random_text(1, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = {
        doc_id: f"before {replace_words(item, positions)} after"
        for doc_id, positions in enumerate(edits)
    }
    result = find_contamination(
        documents(spark, texts), create_df(spark, ITEM_SCHEMA, [(7, item)])
    )
    assert collect_tuples(result, "doc_id", "contaminated") == [
        (n, len(positions) < 3) for n, positions in enumerate(edits)
    ]


def test_edge_case_documents_and_items_match_brute_force(spark):
    long = random_text(1, 40)
    short = random_text(2, 9)
    tiny = random_text(3, 4)
    items = {1: long, 2: short, 3: tiny, 4: None, 5: "", 6: long}
    halves = long.split()[:7], long.split()[7:14]
    texts = {
        0: f"{random_text(4, 60_000)} {long.upper().replace(' ', ', ')}",
        1: None,
        2: "",
        3: short,
        4: replace_words(short, [8]),
        5: f"{tiny} {random_text(5, 30)}",
        6: " ".join(halves[0]),
        7: " ".join(halves[1]),
        8: " ".join(long.split()[10:23]),
        9: " ".join(long.split()[10:22]),
    }
    benchmark = with_conflicting_columns(
        create_df(spark, ITEM_SCHEMA, [*items.items(), (1, long), (None, long)])
    )
    result = collect_tuples(
        find_contamination(documents(spark, texts).coalesce(1), benchmark)
    )
    assert result == list(brute_force_overlaps(texts, items))
    assert [row[0] for row in result if row[1]] == [0, 3, 4, 5, 8]


def test_short_items_match_exactly_or_with_one_substitution_if_at_least_seven_words(
    spark,
):
    items = {
        length: " ".join(f"i{length}w{pos}" for pos in range(length))
        for length in range(1, 13)
    }
    cases = [
        (n, positions)
        for n in items
        for count in range(3)
        for positions in combinations(range(n), count)
    ]
    texts = {
        doc_id: f"before {replace_words(items[n], positions)} after"
        for doc_id, (n, positions) in enumerate(cases)
    }
    assert collect_tuples(
        find_contamination(
            documents(spark, texts), create_df(spark, ITEM_SCHEMA, list(items.items()))
        )
    ) == [
        (
            (doc_id, True, n, [n])
            if len(positions) <= (1 if n >= 7 else 0)
            else (doc_id, False, 0, [])
        )
        for doc_id, (n, positions) in enumerate(cases)
    ]


def test_scripts_without_spaces_are_compared_by_character(spark):
    # Synthetic benchmark questions.
    chinese = "一列火车每小时行驶六十公里，三小时能走多远"
    japanese = "りんごが三つあります。二つ食べると残りはいくつですか"
    texts = {
        1: f"请问{chinese}呢",
        2: chinese.replace("六", "八"),
        3: f"では{japanese}と聞いた",
        4: "火车今天晚点三小时",
    }
    result = find_contamination(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, [(1, chinese), (2, japanese)]),
    )
    assert collect_tuples(result, "doc_id", "item_ids") == [
        (1, [1]),
        (2, [1]),
        (3, [2]),
        (4, []),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111",))


def test_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(
                documents(spark, {}),
                create_df(spark, ITEM_SCHEMA, [(1, random_text(1, 20))]),
            )
        )
        == []
    )
    without_items = find_contamination(
        documents(spark, {1: random_text(1, 20)}), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_tuples(without_items) == [(1, False, 0, [])]
