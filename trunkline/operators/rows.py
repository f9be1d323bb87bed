"""Row-level operators: deduplication, top-N, replication, union and upsert."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from trunkline.operators.skew import skew_join, get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies a limit on `row_number` in every map task, so a hot key shuffles only a few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times. Large counts are repartitioned in blocks, so no task writes every copy."""
    block_starts = sequence(lit(0), num_copies - 1, lit(_COPIES_PER_BLOCK))
    blocks = df.filter(num_copies > 0).withColumn("_start", explode(block_starts))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    block_size = least(num_copies - col("_start"), lit(_COPIES_PER_BLOCK)).cast("int")
    return repartitioned.withColumn(
        "_copy", explode(array_repeat(lit(0), block_size))
    ).drop("_start", "_copy")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute structs of global aggregates in one pass and return each as a row. They must share a schema."""
    return df.agg(array(*agg_structs).alias("structs")).select(inline("structs"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, reading it starts no Python workers."""
    records = array(
        *(struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows)
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing all rows with matching keys. Null keys never match."""
    unmatched = skew_join(
        target, updates.select(*keys), keys, spread_by=target.columns, how="left_anti"
    )
    return unmatched.select(target.columns).unionByName(updates)
