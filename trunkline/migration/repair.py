"""Repair a target table by recopying only the blocks with mismatched checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from trunkline.functions.numbers import floor_div
from trunkline.migration.reconciliation import BLOCK_SIZE, compare_blocks
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

REPAIRED_SERVICES = Table("silver", "repaired_services")


class RepairError(RuntimeError):
    """Raised when the repaired table still differs from the source, e.g. if the source changed during the repair."""


def recopy_blocks(
    source: DataFrame, target: DataFrame, blocks: DataFrame, key: str, block_size: int
) -> DataFrame:
    """Return the target with `blocks` replaced from the source. Null-key rows have no source row and are dropped."""

    def filter_by_blocks(df: DataFrame, how: str) -> DataFrame:
        with_block_id = df.filter(isnotnull(key)).withColumn(
            "block_id", floor_div(col(key), block_size)
        )
        return skew_join(
            with_block_id,
            blocks.select("block_id"),
            "block_id",
            spread_by=source.columns,
            how=how,
        )

    return (
        filter_by_blocks(target, "left_anti")
        .unionByName(filter_by_blocks(source, "left_semi"))
        .select(source.columns)
    )


def repair_copy(
    source: DataFrame,
    target: DataFrame,
    lake: Lakehouse,
    table: Table,
    key: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Write the repaired target to `table`, verify the stored data, and return the replaced blocks."""

    def find_mismatched_blocks(df: DataFrame) -> DataFrame:
        return compare_blocks(source, df, key, block_size).filter(~col("is_equal"))

    mismatched_blocks = materialize(find_mismatched_blocks(target))
    repaired = lake.overwrite(
        table, recopy_blocks(source, target, mismatched_blocks, key, block_size)
    )
    if mismatch_count := find_mismatched_blocks(repaired).count():
        raise RepairError(
            f"{mismatch_count} blocks of {lake.name(table)} still differ from the source"
        )
    return mismatched_blocks.selectExpr(
        "block_id", "target_rows AS rows_removed", "source_rows AS rows_copied"
    )


def repair_migrated_blocks(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Recopy and list the mismatched blocks of the migrated services. Idempotent: a rerun finds none."""
    lake = lake or Lakehouse.sandbox(spark)
    source, migrated = read_tables(spark, data_dir, "services", "migrated_services")
    target = (
        lake.read(REPAIRED_SERVICES) if lake.exists(REPAIRED_SERVICES) else migrated
    )
    return repair_copy(
        source, target, lake, REPAIRED_SERVICES, "service_id", block_size
    )
