"""Exact percentiles for groups of any size.

Spark's `percentile` buffers all distinct values of a group in one task's memory. This module instead uses a
cumulative count over the sorted values to find the two values that bracket each percentile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from trunkline.operators.ordered import RunningAggregate, running


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the `frequency` of each `value` within each group."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("frequency"))


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *agg_exprs: Column
) -> DataFrame:
    """Compute linearly interpolated percentiles from `value_counts` output, which must have no null values.

    Returns the keys, `value_count`, one double column per entry in `quantiles`, and the aggregates in `agg_exprs`.
    """
    frequency = col("frequency")
    cumulative_count = col("_through")
    ranked = running(
        counts,
        keys,
        ["value"],
        _through=RunningAggregate(F.sum, frequency),
        _onward=RunningAggregate(F.sum, frequency, backward=True),
    ).withColumn("value_count", cumulative_count + col("_onward") - frequency)

    def interpolate_percentile(quantile: float) -> Column:
        position = (col("value_count") - 1) * quantile
        lower = F.min(when(cumulative_count > floor(position), col("value")))
        upper = F.min(when(cumulative_count > ceil(position), col("value")))
        return lower + (upper - lower) * (position - floor(position))

    percentiles = (
        interpolate_percentile(quantile).alias(name)
        for name, quantile in quantiles.items()
    )
    return ranked.groupBy(*keys, "value_count").agg(*percentiles, *agg_exprs)
