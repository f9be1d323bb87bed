"""Tests for deduplication by id, decision joins and tokenization."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_tuples
from trunkline.llm import corpus
from trunkline.llm.corpus import join_decisions, deduplicate_by_id
from trunkline.llm.words import Words, tokenize_alphanumeric, tokenize_on_whitespace

TEXTS = st.lists(
    st.text("aAbZ9 \t\n\x0b\x00.-éÉ—\xa0字😀", max_size=40), min_size=1, max_size=5
)


def to_word_lists(words: Words) -> list[list[bytes]]:
    all_words = [
        words.data[start : start + length].tobytes()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


def test_deduplicates_rows_by_id(spark):
    rows = [
        (1, "a", "en"),
        (1, "b", "de"),
        (1, "b", "fr"),
        (1, None, "zu"),
        (2, None, None),
        (None, "c", "en"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, lang string", rows)
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "text", "lang") == [
        (1, "b", "fr"),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_decisions_are_broadcast_only_within_threshold(
    spark, as_if_large, monkeypatch, capsys, bound, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_DECISIONS", bound)
    result = join_decisions(spark.range(5), spark.range(3), "id", "left_anti")
    result.explain()
    assert join in capsys.readouterr().out
    assert collect_tuples(result) == [(3,), (4,)]


@given(TEXTS)
def test_whitespace_tokenizer_splits_on_ascii_whitespace_only(texts):
    assert to_word_lists(tokenize_on_whitespace(pa.array(["x", *texts])[1:])) == [
        text.encode().lower().split() for text in texts
    ]


@given(TEXTS)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation(texts):
    expected = [
        [word.encode() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())]
        for text in texts
    ]
    assert to_word_lists(tokenize_alphanumeric(pa.array(texts))) == expected


@given(st.lists(st.text("a\x00", min_size=1, max_size=30), min_size=1))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = (
        tokenize_on_whitespace(pa.array([" ".join(words), *words])).hashes().tolist()
    )
    assert (
        len(set(zip(words * 2, hashes, strict=True)))
        == len(set(hashes))
        == len(set(words))
    )


def test_long_words_are_split_losslessly():
    words = tokenize_on_whitespace(pa.array(["abcdefg hi", "", "jkl"]))
    assert to_word_lists(words.cut(3)) == [[b"abc", b"def", b"g", b"hi"], [], [b"jkl"]]
