"""Tests for raking (iterative proportional fitting) and sampling to target weights."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from tests.support import by_key, create_df, records, collect_tuples
from trunkline.llm import mixing
from trunkline.llm.mixing import (
    mix,
    profile_documents,
    rake,
    sample_mixture,
    compute_tempered_targets,
)
from trunkline.llm.queries import training_mixture


def weighted_shares(df, dimension, weight):
    totals = by_key(
        df.groupBy(dimension).agg(F.sum(weight).alias("total")), dimension, "total"
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_raking_matches_marginals_and_preserves_odds_ratios():
    tokens = np.array([[800.0, 100.0], [300.0, 400.0]])
    fitted = tokens * rake(tokens, [np.array([1.0, 1.0]), np.array([3.0, 1.0])], 200)
    assert fitted.sum(axis=1) == pytest.approx([100, 100])
    assert fitted.sum(axis=0) == pytest.approx([150, 50])
    assert fitted[0, 0] * fitted[1, 1] / (fitted[0, 1] * fitted[1, 0]) == pytest.approx(
        800 * 400 / (100 * 300)
    )


def test_raking_fully_samples_rare_category_and_redistributes_shortfall():
    tokens = np.array([10.0, 500.0, 1000.0, 70.0])
    assert tokens * rake(
        tokens, [np.array([1.0, 1.0, 1.0, 0.0])], 310
    ) == pytest.approx([10, 150, 150, 0])


def test_infeasible_targets_warn_and_return_valid_probabilities(caplog):
    probabilities = rake(
        np.diag([100.0, 100.0]), [np.array([9.0, 1.0]), np.array([1.0, 9.0])], 50
    )
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert "cannot all be met" in caplog.text


def test_sample_matches_target_shares_in_every_dimension(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", "forum", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2),
                rng.choice([None, -4, 50, 100, 300]),
            )
        )
    schema = "doc_id long, source string, lang string, topic int, tokens long"
    profiles = with_conflicting_columns(create_df(spark, schema, rows))
    targets = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": {"en": 1, "de": 1},
        "topic": {"0": 0.3, "1": 0.7},
    }
    mixed = mix(profiles, targets, token_share=0.2)
    assert sorted(mixed.columns) == sorted(profiles.columns)

    sample = mixed.filter("selected AND tokens > 0")
    assert weighted_shares(sample, "lang", "tokens") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=0.02
    )
    assert weighted_shares(sample, "topic", "tokens") == pytest.approx(
        {0: 0.3, 1: 0.7}, abs=0.02
    )
    source_shares = weighted_shares(sample, "source", "tokens")
    assert [source_shares["web"], source_shares["books"]] == pytest.approx(
        [0.4, 0.4], abs=0.02
    )
    repartitioned = mix(profiles.repartition(5), targets, token_share=0.2)
    assert collect_tuples(repartitioned, "doc_id", "selected") == collect_tuples(
        mixed, "doc_id", "selected"
    )


def test_report_is_calibrated_to_tempered_shares(spark, data_dir):
    mixed = training_mixture(spark, data_dir).filter("tokens > 0")
    expected_tokens = col("tokens") * col("probability")
    assert mixed.agg(F.sum(expected_tokens) / F.sum("tokens")).first()[
        0
    ] == pytest.approx(0.5)
    for dimension in ("source", "lang"):
        weights = {
            value: share**0.5
            for value, share in weighted_shares(mixed, dimension, "tokens").items()
        }
        tempered_shares = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert weighted_shares(mixed, dimension, expected_tokens) == pytest.approx(
            tempered_shares, rel=1e-3
        )


def test_profiles_edge_case_texts(spark):
    texts = {
        1: "Gardens, gardens, GARDENS and harbours",
        2: "gardens",
        3: None,
        4: "",
        5: "a b",
        6: random_text(1, 80_000),
    }
    docs = documents(spark, texts).withColumns({"source": lit(None), "lang": lit(None)})
    profiles = {row["doc_id"]: row for row in records(profile_documents(docs))}
    assert {doc_id: row["tokens"] for doc_id, row in profiles.items()} == {
        1: 5,
        2: 1,
        3: 0,
        4: 0,
        5: 2,
        6: 80_000,
    }
    assert profiles[1]["topic"] == profiles[2]["topic"] is not None
    assert [profiles[doc_id]["topic"] for doc_id in (3, 4, 5)] == [None] * 3
    assert sample_mixture(docs, token_share=1).count() == len(texts)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(sample_mixture(create_df(spark, "documents", []))) == []


def test_samples_by_custom_topic_column(spark):
    subjects = ["law"] * 8 + ["poetry", None]
    rows = [
        (doc_id, "three short words", "en", "web", subjects[doc_id % 10])
        for doc_id in range(4_000)
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string, source string, subject string",
        rows,
    )
    targets = {"topic": {"law": 1, "poetry": 1}}
    first, second = (
        sample_mixture(docs, targets, 0.2, seed, topic_column="subject")
        for seed in (0, 1)
    )
    assert dict(first.groupBy("subject").count().collect()) == {
        "law": pytest.approx(400, rel=0.15),
        "poetry": 400,
    }
    assert first.subtract(second).count() > 300


def test_many_equal_sized_sources_get_equal_sampling_probability(spark):
    profiles = spark.range(200).selectExpr(
        "id AS doc_id", "id AS source", "'en' AS lang", "0 AS topic", "9 AS tokens"
    )
    probabilities = [
        row["probability"]
        for row in records(mix(profiles, compute_tempered_targets(profiles)))
    ]
    assert (
        len(probabilities),
        min(probabilities),
        max(probabilities),
    ) == pytest.approx((200, 0.5, 0.5))


def test_supports_high_cardinality_targets(spark):
    profiles = spark.range(300).selectExpr(
        "id AS doc_id", "id AS source", "id AS lang", "id AS topic", "9 AS tokens"
    )
    weights = {str(value): 1 + value % 2 for value in range(300)}
    mixed = mix(profiles, dict.fromkeys(mixing.DIMENSIONS, weights))
    assert by_key(mixed, "doc_id", "probability") == pytest.approx(
        {n: (1 + n % 2) / 3 for n in range(300)}
    )


def test_join_based_raking_matches_in_memory_raking(spark, monkeypatch):
    token_counts = {
        "web": (900, 880),
        "books": (400, 410),
        "rare": (2,),
        "spam": (50, 9),
        "": (90, 90),
        None: (200, 200),
    }
    cells = [
        (source, lang, count)
        for source, counts in token_counts.items()
        for lang, count in zip(("en", None), counts)
    ]
    rows = [(doc_id, *cell) for doc_id, cell in enumerate(cells)]
    profiles = create_df(
        spark, "doc_id long, source string, lang string, tokens long", rows
    )
    targets = {
        "source": {"web": 1, "books": 1, "rare": 1, "spam": 0, None: 1},
        "lang": {"en": 1, None: 1},
    }
    in_memory = by_key(mix(profiles, targets, 0.2), "doc_id", "probability")
    assert [in_memory[doc_id] for doc_id in (4, 5, 6)] == pytest.approx([1, 0, 0])
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    assert by_key(
        mix(profiles, targets, 0.2), "doc_id", "probability"
    ) == pytest.approx(in_memory)
