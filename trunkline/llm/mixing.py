"""Sample a corpus to target mixture weights using iterative proportional fitting (Deming and Stephan, 1940).

Source, language and topic have separate targets, but every document has all three, so sampling on one dimension
shifts the others. Raking fits one sampling probability per combination (a cell) to satisfy all marginals jointly.
Spark aggregates the corpus into token counts per observed cell, the probabilities are fitted on that table, and
each document is then sampled with the probability of its cell.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trunkline.llm.arrays import chunks, owners
from trunkline.llm.corpus import join_decisions, deduplicate_by_id, stored
from trunkline.llm.words import tokenize_alphanumeric
from trunkline.operators.skew import skew_join
from trunkline.storage.scratch import IterationState

log = logging.getLogger(__name__)

# Relative weights for the values of one dimension: a mapping, or a DataFrame with one `weight` per `value`.
# The value None is the catch-all for nulls and unlisted values.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

DIMENSIONS = ("source", "lang", "topic")
# Raking can take hundreds of iterations of several Spark jobs each, so tables with up to this many cells are
# fitted on the driver instead. The result is the same.
_CELLS_IN_MEMORY = 250_000
_TOLERANCE = 1e-9
_MAX_SWEEPS = 1_000
_MIN_TOPIC_WORD_BYTES = 6
_UNMET_TARGETS_MESSAGE = (
    "The targets cannot all be met: a marginal is off by %.0f of %.0f tokens."
)


def profile_documents(
    docs: DataFrame, topics: int = 8, topic_column: str | None = None
) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `topic` and `tokens` (the word count) for each document.

    Pass `topic_column` to use existing topic labels. Otherwise, longer words are hashed into `topics` buckets and
    a document's topic is its most frequent bucket (the lowest on a tie), or null if it has no such words.
    IDs are handled as in `deduplicate_by_id`, and other columns are ignored.
    """
    normalized_docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        (col(topic_column) if topic_column else lit(None))
        .cast("string")
        .alias("label"),
        coalesce("text", lit("")).alias("text"),
    )
    schema = (
        "doc_id long, source string, lang string, label string, topic int, tokens long"
    )
    profiles = normalized_docs.mapInArrow(
        partial(_profile_batches, topics=topics), schema
    )
    return stored(
        profiles.withColumn("topic", col("label" if topic_column else "topic")).drop(
            "label"
        )
    )


def compute_tempered_targets(
    profiles: DataFrame, dimensions: Sequence[str] = DIMENSIONS, exponent: float = 0.5
) -> Targets:
    """Compute flattened targets by weighting each value, including null, by its token count raised to `exponent`."""
    weight = F.pow(F.sum(_token_count()), exponent).alias("weight")
    return {
        name: stored(
            profiles.groupBy(_dimension_value(name).alias("value")).agg(weight)
        )
        for name in dimensions
    }


def mix(
    profiles: DataFrame, targets: Targets, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add a calibrated sampling `probability` and a `selected` flag to each row.

    The input needs `doc_id`, `tokens` and the dimensions in `targets`. In expectation, the sample contains
    `token_share` of all tokens, distributed according to each dimension's weights. Sampling is without
    replacement: a value with too few tokens is selected in full, and its shortfall is redistributed to the others.
    Conflicting targets produce a best-effort fit and a warning.

    The random draw depends only on `seed` and `doc_id`, so it is consistent across retries and duplicate rows.
    Null or negative token counts are treated as zero. Existing `probability` and `selected` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    cell_key = (
        array(*map(_dimension_value, targets)).cast("array<string>").alias("cell")
    )
    cells = stored(
        profiles.groupBy(cell_key).agg(F.sum(_token_count()).alias("tokens"))
    )
    fit = _rake_in_memory if cells.count() <= _CELLS_IN_MEMORY else _rake_by_joins
    for axis, weights in enumerate(targets.values()):
        cells = _with_axis(
            cells, axis, _build_weight_table(profiles.sparkSession, weights)
        )
    cell_probs = stored(fit(cells, len(targets), token_share))
    joined = skew_join(
        profiles.select(struct("*").alias("row"), cell_key),
        cell_probs,
        "cell",
        "row.doc_id",
        "inner",
    )
    draw = shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "row.doc_id"), 11) / 2**53
    output_row = (
        col("row")
        .withField("probability", col("chance"))
        .withField("selected", draw < col("chance"))
    )
    return joined.select(output_row.alias("row")).select("row.*")


def sample_mixture(
    docs: DataFrame,
    targets: Targets | None = None,
    token_share: float = 0.5,
    seed: int = 0,
    topic_column: str | None = None,
) -> DataFrame:
    """Return the documents selected by `mix`, with all columns. Targets default to `compute_tempered_targets`."""
    profiles = profile_documents(docs, topic_column=topic_column)
    selected = mix(
        profiles, targets or compute_tempered_targets(profiles), token_share, seed
    ).filter("selected")
    return join_decisions(
        deduplicate_by_id(docs), selected.select("doc_id"), "doc_id", "left_semi"
    )


def rake(
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    levels: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of one factor per axis, capped at 1.

    `tokens` is either a dense contingency table or a flat array of cells whose per-axis indices are in `levels`.
    """
    if levels is None:
        levels = np.indices(tokens.shape).reshape(tokens.ndim, -1)
    cell_tokens = tokens.ravel()
    capacities = [
        np.bincount(level, cell_tokens, len(weight))
        for level, weight in zip(levels, weights)
    ]
    budget = min(
        [
            budget,
            *(
                capacity[weight > 0].sum()
                for capacity, weight in zip(capacities, weights)
            ),
        ]
    )
    quotas = [
        _allocate_quotas(capacity, weight, budget)
        for capacity, weight in zip(capacities, weights)
    ]

    factors = np.full(
        len(cell_tokens), budget / cell_tokens.sum() if cell_tokens.any() else 1.0
    )
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for level, quota in zip(levels, quotas):
            marginal = np.bincount(
                level, cell_tokens * np.minimum(factors, 1), len(quota)
            )
            max_error = max(max_error, np.abs(marginal - quota).max(initial=0))
            correction = np.divide(
                quota, marginal, out=np.ones_like(quota), where=marginal > 0
            )
            factors = np.minimum(factors * correction[level], 1 / _TOLERANCE)
        if max_error <= _TOLERANCE * budget:
            break
    else:
        log.warning(_UNMET_TARGETS_MESSAGE, max_error, budget)
    return np.minimum(factors, 1).reshape(tokens.shape)


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        rows = [(value, float(weight)) for value, weight in weights.items()]
        weights = stored(spark.createDataFrame(rows, "value string, weight double"))
    return weights.select(_dimension_value("value"), col("weight").cast("double"))


def _with_axis(cells: DataFrame, axis: int, weights: DataFrame) -> DataFrame:
    """Add each cell's non-null marginal key as `level_<axis>` and its target weight as `weight_<axis>`."""
    default_weight = (
        weights.filter(isnull("value")).agg(F.sum("weight")).first()[0] or 0.0
    )
    weighted_cells = skew_join(
        cells.withColumn("value", col("cell")[axis]), weights, "value", spread_by="cell"
    )
    level = when(isnotnull("weight"), concat(lit("="), "value")).otherwise("unnamed")
    weight = coalesce("weight", lit(default_weight))
    return weighted_cells.select(
        *cells.columns, level.alias(f"level_{axis}"), weight.alias(f"weight_{axis}")
    )


def _rake_in_memory(cells: DataFrame, axes: int, token_share: float) -> DataFrame:
    """Run `rake` on the driver and return the sampling probability (`chance`) of each `cell`."""
    table = cells.toArrow().sort_by(
        [("tokens", "ascending"), *((f"level_{n}", "ascending") for n in range(axes))]
    )
    tokens = table["tokens"].to_numpy().astype(float)
    levels = []
    weights = []
    for axis in range(axes):
        _, first_indices, level = np.unique(
            table[f"level_{axis}"].to_numpy(), return_index=True, return_inverse=True
        )
        levels.append(level)
        weights.append(table[f"weight_{axis}"].to_numpy()[first_indices])
    cell_probs = rake(tokens, weights, token_share * tokens.sum(), levels)
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "chance": cell_probs})
    )


def _rake_by_joins(cells: DataFrame, axes: int, token_share: float) -> DataFrame:
    """Return the sampling probability (`chance`) of each `cell` using a distributed version of `rake`.

    Each iteration updates the factors with one aggregation and one join per axis.
    """
    cells = stored(cells)
    capacity_aggs = (
        F.sum(when(col(f"weight_{axis}") > 0, col("tokens")).otherwise(0))
        for axis in range(axes)
    )
    total, *capacities = cells.agg(F.sum("tokens"), *capacity_aggs).first()
    budget = min([token_share * total, *capacities])
    quotas = {
        f"level_{axis}": _build_quota_table(cells, axis, budget) for axis in range(axes)
    }

    probability = least("factor", lit(1.0))
    correction = (
        when(col("taken") > 0, col("quota") / col("taken"))
        .otherwise(1.0)
        .alias("correction")
    )
    updated_factor = least(col("factor") * col("correction"), lit(1 / _TOLERANCE))
    cells = cells.select(
        "cell", "tokens", *quotas, lit(budget / total if total else 1.0).alias("factor")
    )
    cell_state = IterationState()
    marginal_state = IterationState()
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for level, quota in quotas.items():
            expected_tokens = cells.groupBy(level).agg(
                F.sum(col("tokens") * probability).alias("taken")
            )
            marginals = marginal_state.advance(expected_tokens.join(quota, level))
            max_error = max(
                max_error,
                marginals.agg(F.max(F.abs(col("taken") - col("quota")))).first()[0],
            )
            joined = skew_join(
                cells, marginals.select(level, correction), level, spread_by="cell"
            )
            cells = cell_state.advance(
                joined.withColumn("factor", updated_factor).drop("correction")
            )
        if max_error <= _TOLERANCE * budget:
            break
    else:
        log.warning(_UNMET_TARGETS_MESSAGE, max_error, budget)
    return cells.select("cell", probability.alias("chance"))


def _build_quota_table(cells: DataFrame, axis: int, budget: float) -> DataFrame:
    """Compute `_allocate_quotas` in Spark, raising the tokens per unit weight until no more values hit capacity."""
    aggregations = F.sum("tokens").alias("supply"), F.max(f"weight_{axis}").alias(
        "weight"
    )
    marginals = stored(cells.groupBy(f"level_{axis}").agg(*aggregations))
    capacity = col("supply")
    weight = greatest("weight", lit(0.0))
    rate = 0.0
    while True:
        over_capacity = capacity < rate * weight
        remaining_budget = budget - F.sum(when(over_capacity, capacity).otherwise(0))
        next_rate = marginals.agg(
            try_divide(remaining_budget, F.sum(when(~over_capacity, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return marginals.select(
                f"level_{axis}", least(capacity, rate * weight).alias("quota")
            )
        rate = next_rate


def _allocate_quotas(
    capacity: np.ndarray, weight: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping each quota at its capacity and redistributing the excess."""
    quotas = np.zeros(len(capacity))
    is_active = weight > 0
    while is_active.any():
        remaining_budget = budget - quotas[~is_active].sum()
        quotas[is_active] = (
            remaining_budget * weight[is_active] / weight[is_active].sum()
        )
        over_capacity = quotas > capacity
        if not over_capacity.any():
            break
        quotas[over_capacity], is_active = (
            capacity[over_capacity],
            is_active & ~over_capacity,
        )
    return quotas


def _dimension_value(dimension: str) -> Column:
    return col(dimension).cast("string")


def _token_count() -> Column:
    return greatest(col("tokens").cast("long"), lit(0))


def _profile_batches(
    batches: Iterator[pa.RecordBatch], topics: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize_alphanumeric(chunk["text"])
        bin_indices = owners(words.offsets) * topics + (words.hashes() % topics).view(
            np.int64
        )
        counts = np.bincount(
            bin_indices[words.lengths >= _MIN_TOPIC_WORD_BYTES],
            minlength=chunk.num_rows * topics,
        )
        counts = counts.reshape(chunk.num_rows, topics)
        topic = pa.array(
            counts.argmax(axis=1).astype(np.int32), mask=~counts.any(axis=1)
        )
        labelled = chunk.drop_columns("text").append_column("topic", topic)
        yield labelled.append_column("tokens", pa.array(np.diff(words.offsets)))
