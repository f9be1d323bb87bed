"""Compaction of the small files produced by streaming writes.

Only partitions with more files than their size requires are rewritten, one group at a time. Each group is
committed to a staging table, its partitions are overwritten from staging, and the staged copy is deleted. If an
overwrite is interrupted, the next run retries it from the staged rows before doing anything else. Other
writers must pause while the job runs, but may append between an interruption and the next run.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from trunkline.operators.rows import union_all
from trunkline.storage.control_files import resolve_hadoop_path
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.layout import get_partition_file_stats
from trunkline.storage.scratch import materialize

TARGET_FILE_BYTES = 2**30
# Approximate limit on the data duplicated in staging at any time.
BYTES_PER_GROUP = 2**40
_FILE_NO_COLUMN = "target_file_no"


def compact_table(
    lake: Lakehouse,
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    group_bytes: int = BYTES_PER_GROUP,
) -> DataFrame:
    """Compact a table with one partition column. Returns `files_before` and `files_after` per partition."""
    (partition_col,) = table.partition_by
    resume_compaction(lake, table)
    layout_before = materialize(_get_file_layout(lake, table))
    for group in _group_fragmented_partitions(
        layout_before, partition_col, target_bytes, group_bytes
    ):
        _compact_group(lake, table, group)
    file_counts = [
        layout_before.selectExpr(partition_col, "files AS files_before"),
        _get_file_layout(lake, table).selectExpr(partition_col, "files AS files_after"),
    ]
    count_aggs = (F.max(name).alias(name) for name in ("files_before", "files_after"))
    return union_all(file_counts).groupBy(partition_col).agg(*count_aggs)


def _group_fragmented_partitions(
    layout: DataFrame, partition_col: str, target_bytes: int, group_bytes: int
) -> Iterator[list[Row]]:
    """Yield groups of partitions that have too many files, as (partition value, target file count) rows."""
    target_layout = layout.withColumn(
        "wanted", ceil(col("stored_bytes") / target_bytes)
    )
    group, current_bytes = [], 0
    # Collects one small row per partition, comparable to the file listing Spark already holds to plan the scan.
    for row in target_layout.filter(col("files") > col("wanted")).collect():
        if group and current_bytes + row.stored_bytes > group_bytes:
            yield group
            group, current_bytes = [], 0
        group.append(Row(row[partition_col], row.wanted))
        current_bytes += row.stored_bytes
    if group:
        yield group


def _compact_group(lake: Lakehouse, table: Table, partitions: Sequence[Row]) -> None:
    """Assign a target file number to each row in the given partitions, then overwrite those partitions."""
    (partition_col,) = table.partition_by
    file_offsets = [0, *accumulate(num_files for _, num_files in partitions)]
    # Wrap partition values in arrays to make the comparison null-safe.
    index = array_position(
        lit([[value] for value, _ in partitions]), array(partition_col)
    ).cast("int")
    start = get(lit(file_offsets), index - 1)
    end = get(lit(file_offsets), index)
    # Hash each row's physical location so that even duplicate rows are distributed evenly across files.
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    assigned = (
        lake.read(table)
        .filter(index > 0)
        .withColumn(_FILE_NO_COLUMN, (start + pmod(row_hash, end - start)).cast("int"))
    )
    _overwrite_via_staging(lake, table, assigned, file_offsets[-1])


def _overwrite_via_staging(
    lake: Lakehouse, table: Table, df: DataFrame, num_files: int
) -> None:
    """Stage the rows, overwrite their partitions using one task per file, and delete the staged copy."""
    staging = _staging_table(table)
    staged = lake.overwrite(staging, df, pending_files=num_files)
    file_system, staged_path = resolve_hadoop_path(lake.spark, lake.location(staging))
    lake.replace_partitions(
        table, staged.repartitionById(num_files, _FILE_NO_COLUMN).drop(_FILE_NO_COLUMN)
    )
    lake.overwrite(staging, staged.limit(0))
    file_system.delete(staged_path, True)


def resume_compaction(lake: Lakehouse, table: Table) -> None:
    """Finish an interrupted compaction, if any. Rows appended to its partitions since then are also staged."""
    staging = _staging_table(table)
    if not (num_files := lake.properties(staging).get("pending_files")):
        return
    staged = lake.read(staging)
    partition_col = col(table.partition_by[0])
    file_offsets = materialize(
        staged.groupBy(partition_col.alias("_staged")).agg(
            F.min(_FILE_NO_COLUMN).alias(_FILE_NO_COLUMN)
        )
    )
    is_staged = partition_col.eqNullSafe(col("_staged"))
    appended = (
        lake.read(table)
        .join(file_offsets, is_staged, "left_semi")
        .exceptAll(staged.drop(_FILE_NO_COLUMN))
    )
    assigned = appended.join(file_offsets, is_staged).drop("_staged")
    _overwrite_via_staging(lake, table, staged.unionByName(assigned), num_files)


def _staging_table(table: Table) -> Table:
    return Table(table.layer, f"{table.name}_compaction")


def _get_file_layout(lake: Lakehouse, table: Table) -> DataFrame:
    return get_partition_file_stats(
        lake.spark, lake.location(table), lake.schema(table)[table.partition_by[0]]
    )
