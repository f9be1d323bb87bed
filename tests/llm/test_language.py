"""Tests for language identification, which marginalizes over all segmentations."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import documents
from tests.support import create_df, records, collect_tuples
from trunkline.llm.arrays import flatten_bytes
from trunkline.llm.language import (
    _compute_expected_counts,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from trunkline.llm.lattice import Lattice, PieceTrie
from trunkline.llm.queries import predicted_languages
from trunkline.sources.exports import read_table

PIECES = [b" a", b"ab", b"aba", b"ba", b"bab", b" abab", b"bbbb", "é".encode()]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def segmentations(word, piece_ids):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in piece_ids:
            yield from (
                [piece_ids[word[:length]], *rest]
                for rest in segmentations(word[length:], piece_ids)
            )


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    path = tmp_path_factory.mktemp("vocabulary") / "ranks"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(piece), rank)
            for rank, piece in enumerate(PIECES)
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [(1, "abab aba ab " * 9, "ab"), (2, "été et té " * 9, "et")]
    rows += [(3, "zz", None), (4, None, "xx"), (None, "", "yy")]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows), vocabulary)


def test_lattice_sums_over_every_segmentation():
    rng, trie = random.Random(3), PieceTrie(PIECES)
    words = [
        "".join(rng.choices("aabbé\x00", k=rng.randrange(1, 9))).encode()
        for _ in range(60)
    ]
    probabilities = np.random.default_rng(1).random((len(trie.pieces), 2))
    data, offsets = flatten_bytes(pa.array(words))
    lattice = Lattice(trie, data, offsets[:-1], np.diff(offsets))

    piece_ids = {piece: piece_id for piece_id, piece in enumerate(trie.pieces)}
    likelihoods, counts = [], np.zeros(len(piece_ids))
    for occurrences, word in enumerate(words):
        paths = list(segmentations(b" " + word, piece_ids))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts,
                path,
                occurrences * math.prod(probabilities[path, 0]) / likelihoods[-1][0],
            )
    assert lattice.likelihoods(probabilities) == pytest.approx(np.array(likelihoods))
    assert lattice.expected_counts(
        probabilities[:, 0], np.arange(len(words))
    ) == pytest.approx(counts)


def test_expected_counts_are_aggregated_across_batches(model):
    def compute_counts(num_batches, occurrences):
        batch = pa.record_batch(
            {
                "language": [0, 1],
                "word": [b"abab", b"ba"],
                "occurrences": [occurrences] * 2,
            }
        )
        return pa.Table.from_batches(
            _compute_expected_counts(iter([batch] * num_batches), model)
        ).to_pydict()

    expected = compute_counts(num_batches=1, occurrences=50)
    assert compute_counts(num_batches=50, occurrences=1) == expected | {
        "uses": pytest.approx(expected["uses"])
    }


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    predictions = predicted_languages(spark, data_dir)
    assert predictions.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = records(predictions.join(read_table(spark, data_dir, "documents"), "doc_id"))
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(is_correct) == pytest.approx(len(rows) / 3, rel=0.2)
    assert sum(is_correct) / len(is_correct) > 0.95
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_classifies_edge_case_texts(spark, model):
    texts = {1: "ABAB!", 2: "Été", 3: None, 4: "", 5: "12 + 3 😀", 6: "ab" * 100_000}
    texts |= {7: "abab " * 999 + "été " * 50_000, 8: "字" * 5_000}
    rows = collect_tuples(identify_languages(documents(spark, texts), model))
    assert [row[1] for row in rows[:7]] == ["ab", "et", "und", "und", "und", "ab", "et"]
    assert all(
        score == 0 if language == "und" else 0.5 <= score <= 1
        for _, language, score in rows[:7]
    )
    assert rows[7][1:] in [(language, 0) for language in model.languages]


def test_filters_out_unknown_languages(spark, data_dir):
    corpus = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    rng = random.Random(5)
    # Synthetic samples: Russian, Chinese, random letters and a base64 blob.
    unknown_texts = [
        "Сегодня утром в нашем городе снова пошёл сильный дождь.",
        "今天早上我们的城市又下起了大雨。",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=600)),
        base64.b64encode(rng.randbytes(600)).decode(),
    ]
    unknown_docs = create_df(
        spark,
        LABELLED_SCHEMA,
        [(-i, text, "en") for i, text in enumerate(unknown_texts, 1)],
    )
    filtered = filter_by_language(
        corpus.union(unknown_docs), fit_language_model(corpus)
    )
    assert collect_tuples(filtered.filter("doc_id < 0")) == []
    assert filtered.count() >= 0.995 * corpus.count()


def test_keeps_only_requested_languages_and_fills_null_labels(spark, model):
    docs = documents(spark, {1: "abab", 2: "été", 3: "42"}).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered = filter_by_language(docs, model, languages=["et"])
    assert filtered.columns == docs.columns
    assert collect_tuples(filtered, "doc_id", "lang", "score") == [(2, "et", "extra")]


def test_ties_resolve_to_first_language(spark, vocabulary):
    docs = create_df(spark, LABELLED_SCHEMA, [(1, "abab", "b"), (2, "abab", "a")])
    model = fit_language_model(docs, vocabulary, iterations=1)
    tied_score = pytest.approx(0.5, abs=1e-8)
    assert collect_tuples(identify_languages(docs, model)) == [
        (1, "a", tied_score),
        (2, "a", tied_score),
    ]


def test_empty_tables(spark, model, vocabulary):
    assert collect_tuples(identify_languages(documents(spark, {}), model)) == []
    empty_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []), vocabulary)
    assert collect_tuples(
        identify_languages(documents(spark, {1: "abab"}), empty_model)
    ) == [(1, "und", 0)]
