"""Language identification with unigram models over the subword pieces of a fixed public vocabulary.

Each language has its own probability for every piece. Instead of choosing one tokenization, the forward
algorithm sums over all segmentations of a text, so each language can favor different ones. The probabilities are
learned by expectation maximisation on the same lattices (Kudo, "Subword Regularization", 2018).

Even gibberish is far more likely in one language than in the others. The languages are therefore also compared
with a uniform background model, and a text that fits the background model better is scored near 0.
"""

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from trunkline.llm.arrays import (
    to_binary_array,
    chunks,
    flatten_bytes,
    iter_groups,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from trunkline.llm.corpus import (
    select_document_texts,
    join_decisions,
    deduplicate_by_id,
    stored,
)
from trunkline.llm.lattice import Lattice, PieceTrie, read_vocabulary
from trunkline.llm.words import tokenize_alphanumeric

UNDETERMINED = "und"
MAX_LANGUAGES = 500
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Weight of the uniform distribution in each piece probability. With 31-byte word parts, this prevents underflow.
_SMOOTHING = 1e-3
_PART_BYTES = 31
# Prior odds that a text is in none of the languages. Kept low so that one unusual word cannot get a text rejected.
_BACKGROUND_ODDS = 1e-6
# Each distinct word is scored once per chunk, so large chunks save work.
_CHUNK_BYTES = 2 * 2**20
_LANGUAGES_PER_PASS = 8
_WORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities with a column per language. Its size depends on the vocabulary, not on the corpus."""

    trie: PieceTrie
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary: str | None = None,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using a hash-based sample of about `documents_per_language` rows per language.

    `vocabulary` is the path of a rank file, by default one in the TOKENIZER_DIR directory. Rows without a
    language label or without any letters are ignored. If no rows remain, the model has no languages.
    """
    trie = PieceTrie(
        read_vocabulary(
            vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
    )
    labelled = docs.select("doc_id", "text", col("lang").cast("string"))
    labelled = labelled.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    probabilities = np.full((len(trie.pieces), len(doc_counts)), 1 / len(trie.pieces))
    if not doc_counts:
        return LanguageModel(trie, [], np.empty(0), probabilities)

    language_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    is_sampled = (
        pmod(
            xxhash64("doc_id", "text"), get(lit(list(doc_counts.values())), language_id)
        )
        < documents_per_language
    )
    partial_counts = (
        labelled.filter(is_sampled)
        .select(language_id.alias("language"), "text")
        .sortWithinPartitions("language")
    )
    partial_counts = partial_counts.mapInArrow(
        _count_words, "language int, word binary, occurrences long"
    )
    words = partial_counts.groupBy("language", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    words = stored(words.sortWithinPartitions("language"))
    # Each task can emit partial sums as large as the model, so scale the task count with words, not input files.
    words = words.coalesce(
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            words.count() // _WORDS_PER_TASK,
        )
    )

    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    for _ in range(iterations):
        model = LanguageModel(trie, list(doc_counts), priors, probabilities)
        expected_counts = words.mapInArrow(
            partial(_compute_expected_counts, model=model),
            "piece int, language int, uses double",
        )
        piece_ids, language_ids, totals = (
            expected_counts.groupBy("piece", "language")
            .agg(F.sum("uses"))
            .toArrow()
            .columns
        )
        counts = np.zeros_like(probabilities)
        counts[piece_ids.to_numpy(), language_ids.to_numpy()] = totals.to_numpy()
        probabilities = (1 - _SMOOTHING) * counts / np.maximum(
            counts.sum(axis=0), 1
        ) + _SMOOTHING / len(counts)
    return LanguageModel(trie, list(doc_counts), priors, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its posterior probability `score` per document, based only on its full text.

    A text in none of the model's languages is assigned the closest one, with a score near 0.

    Case and punctuation are ignored. Pieces never span words, and very long words are split every 31 bytes.
    Ties go to the first language in alphabetical order. A text that is null or has no letters is `und` with
    score 0, as is every text if the model has no languages. Ids are handled as in `deduplicate_by_id`. Other
    columns are ignored, and empty input produces empty output.
    """
    predict = partial(_predict, model=model)
    return select_document_texts(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: all in the model) with a score of at least `min_score`.

    All columns are kept. A null `lang` is filled with the prediction.
    """
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    accepted = (
        identify_languages(docs, model)
        .filter(is_target_language & (col("score") >= min_score))
        .drop("score")
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    rows = join_decisions(rows, accepted, "doc_id", "inner")
    return rows.select(
        col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
    ).select("row.*")


class _DistinctWords:
    """Dictionary-encoded words of a batch of texts, with the `word` index and `text` index of each occurrence."""

    def __init__(self, texts: pa.Array):
        words = tokenize_alphanumeric(texts).cut(_PART_BYTES)
        encoded = pc.dictionary_encode(pa.array(words.hashes()))
        self.word = encoded.indices.to_numpy()
        self.text = owners(words.offsets)
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[self.word] = np.arange(len(self.word))
        self.slices = (
            words.data,
            words.starts[representatives],
            words.lengths[representatives],
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (language_id,), group_batches in iter_groups(batches, "language"):
        for chunk in chunks(group_batches, limit=_CHUNK_BYTES):
            words = _DistinctWords(chunk["text"])
            data, starts, lengths = words.slices
            yield pa.record_batch(
                {
                    "language": np.full(len(starts), language_id),
                    "word": to_binary_array(
                        data[concat_ranges(starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                    "occurrences": np.bincount(words.word),
                }
            )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Yield one expected count per language and used piece, even if a language recurs across the batches."""
    totals = {}
    for (language_id,), group_batches in iter_groups(batches, "language"):
        probabilities = model.probabilities[:, language_id].copy()
        counts = totals.get(language_id, 0)
        for batch in group_batches:
            data, offsets = flatten_bytes(batch["word"])
            lattice = Lattice(model.trie, data, offsets[:-1], np.diff(offsets))
            counts = counts + lattice.expected_counts(
                probabilities, batch["occurrences"].to_numpy()
            )
        totals[language_id] = counts
    for language_id, counts in totals.items():
        piece_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "piece": piece_ids,
                "language": np.full(len(piece_ids), language_id),
                "uses": counts[piece_ids],
            }
        )


def _log_likelihoods(
    texts: pa.Array, trie: PieceTrie, probability_matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the log likelihood of every text under each column of piece probabilities in turn."""
    words = _DistinctWords(texts)
    lattice = Lattice(trie, *words.slices)
    for start in range(0, probability_matrix.shape[1], _LANGUAGES_PER_PASS):
        probabilities = np.ascontiguousarray(
            probability_matrix[:, start : start + _LANGUAGES_PER_PASS]
        )
        for word_log_likelihoods in np.log(lattice.likelihoods(probabilities)).T:
            yield np.bincount(words.text, word_log_likelihoods[words.word], len(texts))


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    languages = model.languages
    labels = pa.array([*languages, UNDETERMINED])
    num_pieces = len(model.trie.pieces)
    with_background = np.column_stack(
        [model.probabilities, np.full(num_pieces, 1 / num_pieces)]
    )
    log_priors = np.log([*model.priors, _BACKGROUND_ODDS])
    for chunk in chunks(batches, limit=_CHUNK_BYTES):
        predicted_ids = np.full(chunk.num_rows, len(languages))
        score = np.zeros(chunk.num_rows)
        if languages:
            has_letters = pc.match_substring_regex(chunk["text"], r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = (
                np.column_stack(
                    [*_log_likelihoods(chunk["text"], model.trie, with_background)]
                )
                + log_priors
            )
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            predicted_ids[has_letters] = log_joint[:, :-1].argmax(axis=1)[has_letters]
            score[has_letters] = (odds[:, :-1].max(axis=1) / odds.sum(axis=1))[
                has_letters
            ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(predicted_ids),
                "score": score,
            }
        )
