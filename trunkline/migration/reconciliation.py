"""Reconcile a target table with its source, from cheap block checksums to cell-level comparison.

The source key must be non-null and unique. Nothing is assumed about the target. Value comparisons are null-safe.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from trunkline.functions.checksums import checksum
from trunkline.functions.numbers import floor_div
from trunkline.functions.text import null_if_empty
from trunkline.operators.rows import aggregate_to_rows
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables

BLOCK_SIZE = 1_000


def compare_blocks(
    source: DataFrame, target: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compare row counts and checksums per block of integer keys, aggregating each side independently."""
    block_id = floor_div(col(key), block_size).alias("block_id")

    def summarize_blocks(df: DataFrame, side: str) -> DataFrame:
        metrics = count("*").alias(f"{side}_rows"), checksum(source.columns).cast(
            "string"
        ).alias(f"{side}_checksum")
        return df.groupBy(block_id).agg(*metrics).alias(side)

    join_condition = col("source.block_id").eqNullSafe(col("target.block_id"))
    return (
        summarize_blocks(source, "source")
        .join(summarize_blocks(target, "target"), join_condition, "full")
        .select(
            coalesce("source.block_id", "target.block_id").alias("block_id"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("source_rows", "target_rows")
            ),
            "source_checksum",
            "target_checksum",
            col("source_checksum").eqNullSafe(col("target_checksum")).alias("is_equal"),
        )
    )


def compare_columns(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return per-column row and null counts for both sides, plus the number of mismatched target rows."""
    source_row = col("original")
    joined = skew_join(
        target,
        source.select(key, struct("*").alias("original")),
        key,
        spread_by=target.columns,
    )

    def build_stats(name: str, side: str, *extra_metrics: Column) -> Column:
        null_count = count_if(isnull(name)).alias(f"{side}_nulls")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias(f"{side}_rows"),
            null_count,
            *extra_metrics,
        )

    def count_diffs(name: str) -> Column:
        return count_if(
            source_row.isNotNull() & ~col(name).eqNullSafe(source_row[name])
        ).alias("differing_rows")

    source_stats = aggregate_to_rows(
        source, [build_stats(name, "source") for name in source.columns]
    )
    target_stats = aggregate_to_rows(
        joined,
        [build_stats(name, "target", count_diffs(name)) for name in source.columns],
    )
    return source_stats.join(target_stats, "column_name").select(
        "column_name",
        "source_rows",
        "target_rows",
        "source_nulls",
        "target_nulls",
        "differing_rows",
    )


def compare_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return one row per key with a discrepancy: MISSING, EXTRA, DOUBLED or CHANGED.

    Target rows are first aggregated by key into each column's min, max and non-null count.
    This is enough to detect a mismatch in any of them, regardless of the number of duplicates.
    """
    value_columns = [name for name in source.columns if name != key]
    column_stats = (
        struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            count(name).alias("filled"),
        ).alias(name)
        for name in value_columns
    )
    target_stats = target.groupBy(key).agg(
        count("*").alias("target_rows"), struct(*column_stats).alias("copied")
    )
    source_row = col("original")
    target_count = col("target_rows")

    def has_mismatch(name: str) -> Column:
        expected = source_row[name]
        stats = col("copied")[name]
        all_equal = (
            (stats["filled"] == target_count)
            & (stats["least"] == expected)
            & (stats["greatest"] == expected)
        )
        return when(expected.isNull(), stats["filled"] > 0).otherwise(~all_equal)

    changed_columns = concat_ws(
        ",",
        *(
            when(source_row.isNotNull() & has_mismatch(name), name)
            for name in value_columns
        ),
    )
    discrepancy_type = (
        when(target_count.isNull(), "MISSING")
        .when(source_row.isNull(), "EXTRA")
        .when(target_count > 1, "DOUBLED")
        .when(changed_columns != "", "CHANGED")
    )
    return (
        source.select(key, struct(*value_columns).alias("original"))
        .join(target_stats, key, "full")
        .select(
            key,
            discrepancy_type.alias("finding"),
            coalesce(target_count, lit(0)).alias("target_rows"),
            null_if_empty(changed_columns).alias("changed_columns"),
        )
        .filter(isnotnull("finding"))
    )


def reconcile_block_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and migrated services by block checksum to identify the ID ranges to recopy."""
    return compare_blocks(
        *read_tables(spark, data_dir, "services", "migrated_services"), "service_id"
    )


def reconcile_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and migrated services column by column."""
    return compare_columns(
        *read_tables(spark, data_dir, "services", "migrated_services"), "service_id"
    )


def reconcile_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List services that are missing, extra, duplicated or changed in the migrated table."""
    return compare_rows(
        *read_tables(spark, data_dir, "services", "migrated_services"), "service_id"
    )
