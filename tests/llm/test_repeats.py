"""Tests for suffix array construction and exact substring deduplication."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, random_text, sample_texts
from tests.support import collect_tuples
from trunkline.llm.arrays import flatten_bytes
from trunkline.llm.queries import repeated_passages
from trunkline.llm.repeats import remove_duplicate_substrings
from trunkline.llm.suffix_array import build_suffix_arrays


def brute_force_repeats(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), np.uint8)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = 1
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            duplicate_mask == 0
        ].tobytes()


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
@example(
    [
        b"mississippi",
        b"",
        b"\x00" * 9,
        b"abcabcabcabd" * 5,
        bytes(range(255, -1, -1)),
        bytes(range(256)),
    ]
)
def test_suffix_arrays_match_naive_sort(strings):
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for offset, string in zip(offsets, strings)
        for start in sorted(range(len(string)), key=lambda start: string[start:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_report_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            sample_texts(data_dir), 100
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert collect_tuples(repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize(("window", "segments_per_array"), [(30, 3), (8, 32)])
def test_skewed_anchors_and_edge_cases_match_brute_force(
    spark, window, segments_per_array
):
    rng = random.Random(window)
    passage = random_text(1, 12)
    texts = {
        n: f"{random_text(n, 3)}{passage[rng.randrange(9) :]}{random_text(-n, 3)}"
        for n in range(100, 180)
    }
    texts |= {
        doc_id: "".join(rng.choices(["ab", "aab", "é"], k=60))
        for doc_id in range(200, 230)
    }
    texts |= dict.fromkeys(range(300, 340), random_text(2, 20))
    base_text = random_text(3, 20)
    texts |= {
        -1: "a" * 3_000,
        0: None,
        1: "",
        2: base_text,
        3: base_text[: window - 1],
        4: base_text[window - 1 : 2 * window - 1],
        5: base_text[:window] + base_text[-window:],
        6: f"{random_text(4, 40_000, 10**9)} {passage}",
        7: "è" + random_text(5, 9) + "è",
        8: "ᨨ" + random_text(5, 9) + "é",
    }
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, texts), window, segments_per_array
    )
    assert collect_tuples(deduplicated_df) == list(brute_force_repeats(texts, window))


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_duplicate_substrings(documents(spark, {}))) == []
