"""Hot key detection and salted joins for skewed data.

A core hub can send a third of all alarms, and one wholesale account can hold a third of all services.
Hot keys are detected from a small sample of the key columns. The sample only affects how work is distributed
across tasks; every row is processed, and results are the same regardless of which keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.trunkline.hotKeyRows"
MIN_HOT_KEY_ROWS = 10_000

# Only the most frequent keys are treated as hot. Any key beyond this cap has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 20
_MAX_REPLICATED_ROWS = 10_000_000
SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot key values and their estimated total row count."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    estimated_rows: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a non-null predicate for rows with a hot key. A null key can also be hot."""
        if not self:
            return lit(False)
        columns = ", ".join(f"`{name}`" for name in self.columns)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of `salt` and `repeat`."""
        return [*self.columns, SALT] if self else list(self.columns)

    def salt(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across partitions.

        The salt includes the source partition id, so even duplicate rows can get different salts. It does not
        depend on row order within the partition, so it is deterministic across task retries.
        """
        if not self:
            return facts
        salt_hash = xxhash64(spark_partition_id(), *spread_by)
        return facts.withColumn(SALT, pmod(salt_hash, self._salts(facts)).cast("int"))

    def repeat(self, dimension: DataFrame) -> DataFrame:
        """Replicate the dimension rows of hot keys once per salt value."""
        if not self:
            return dimension
        return dimension.withColumn(
            SALT, explode(sequence(lit(0), self._salts(dimension) - 1))
        )

    def _salts(self, df: DataFrame) -> Column:
        salts_per_key = min(
            4 * get_shuffle_partitions(df.sparkSession),
            _MAX_REPLICATED_ROWS // len(self.hashes),
        )
        return when(self.matches(), salts_per_key).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would overload a task, in one pass over the key columns.

    A key is hot if its estimated row count exceeds both the average per shuffle partition and `MIN_HOT_KEY_ROWS`.
    Setting `spark.trunkline.hotKeyRows` overrides both with a fixed threshold.
    """
    threshold_override = df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
    threshold = int(threshold_override or MIN_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_key_counts = dict(
        df.select(*keys)
        .sample(fraction, seed=0)
        .rollup(xxhash64(*keys))
        .agg((F.count("*") / fraction).alias("key_rows"))
        .filter(col("key_rows") > threshold)
        .orderBy(desc("key_rows"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    total_rows = top_key_counts.pop(None, 0)
    rows_per_partition = (
        0
        if threshold_override
        else total_rows / get_shuffle_partitions(df.sparkSession)
    )
    hot_key_counts = {
        key_hash: count
        for key_hash, count in top_key_counts.items()
        if count > rows_per_partition
    }
    return HotKeys(
        tuple(keys), tuple(hot_key_counts), int(sum(hot_key_counts.values()))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`, so that neither side is broadcast.

    The optimizer's size estimate does not account for `explode`, so it can mistake a huge input for a small one.
    """
    return df.hint("merge")


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension that has few rows per key, distributing hot keys across tasks.

    A dimension that is small enough is left for Spark to broadcast. Otherwise the fact rows of hot keys
    are salted by the hash of `spread_by`, which should vary within a key, and only the dimension rows of
    those keys are replicated for each salt. Join keys must have the same types on both sides. A dimension
    expanded by `explode` must be materialized first, so that its actual size is known.
    """
    keys = _to_column_list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated dimension rows")
    if any(
        facts.schema[key].dataType != dimension.schema[key].dataType for key in keys
    ):
        raise TypeError(f"the types of {keys} differ between the two sides")
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    hot_keys = find_hot_keys(facts, keys)
    return (
        hot_keys.salt(facts, _to_column_list(spread_by))
        .join(hot_keys.repeat(dimension), hot_keys.join_columns, how)
        .drop(SALT)
    )


def with_group_aggregates(
    df: DataFrame, group_col: str, *agg_exprs: Column, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row, as a skew-tolerant alternative to a window aggregate."""
    return skew_join(df, df.groupBy(group_col).agg(*agg_exprs), group_col, spread_by)


def _to_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
