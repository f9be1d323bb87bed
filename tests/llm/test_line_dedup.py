"""Tests for line-level deduplication across documents."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import run_reference_query, documents
from tests.support import assert_same_rows, by_key, session_settings, collect_tuples
from trunkline.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from trunkline.llm.queries import boilerplate_lines


def brute_force_line_dedup(texts, min_length, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_length and len(ids) >= min_documents
    }
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_report_matches_reference_query(spark, data_dir):
    expected = run_reference_query("boilerplate_lines", data_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(boilerplate_lines(spark, data_dir), expected)


@pytest.mark.parametrize("min_documents", [1, 5])
def test_deduplicates_across_batch_and_range_boundaries(
    spark, as_if_large, min_documents
):
    rng = random.Random(min_documents)
    line_pool = [
        "Common",
        " common\r",
        "\tCOMMON",
        "Éclair",
        "éclair",
        "four",
        "ééééé",
        "",
    ]
    line_pool += [f"line {i}" for i in range(90)]
    weights = [20] * 3 + [3] * 5 + [1] * 90
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, weights, k=rng.randrange(12)))
        for doc_id in range(-5, 120)
    }
    texts |= {200: None, 201: "", -9: "\n".join(["common", "own line"] * 150)}
    docs = documents(spark, texts)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated = collect_tuples(
            apply_keep_bitmaps(docs, build_keep_bitmaps(docs, 5, min_documents))
        )
    assert deduplicated == list(brute_force_line_dedup(texts, 5, min_documents))


def test_keep_bitmap_is_sparse_for_long_text(spark):
    lines = [f"own line {i}" for i in range(20_000)]
    lines[65] = lines[127] = "shared line"
    bitmaps = build_keep_bitmaps(
        documents(spark, {1: "\n".join(lines), 2: "shared line"}), 5, 2
    )
    assert by_key(bitmaps, "doc_id", "keep_bitmap") == {1: [(1, 2**63 - 1 - 2)], 2: []}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, {})
    assert collect_tuples(apply_keep_bitmaps(docs, build_keep_bitmaps(docs))) == []
