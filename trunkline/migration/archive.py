"""Offline transfer of alarm history in compressed daily chunks, verified against the source.

The archive is a plain folder, so it can be shipped and read without this library: `chunks` contains one
zstd-compressed Parquet partition per ingestion date, and `manifest` contains their counts and checksums as JSON.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
    timestamp_micros,
)

from trunkline.functions.checksums import checksum
from trunkline.functions.time import DAY, EXACT_TIME_OPTIONS, midnight_micros, utc_day
from trunkline.sources.exports import read_table
from trunkline.storage import control_files
from trunkline.storage.lakehouse import Lakehouse
from trunkline.storage.layout import get_partition_file_stats
from trunkline.storage.scratch import materialize

CHUNK_COLUMN = "chunk_date"
# Chunks are committed in groups of about this many rows, which limits the work lost if the job is interrupted.
ROWS_PER_COMMIT = 5_000_000_000


class ArchiveError(RuntimeError):
    """Raised when chunks still differ from the source after being recopied."""


def transfer_to_archive(
    alarms: DataFrame, folder: str, rows_per_commit: int = ROWS_PER_COMMIT
) -> DataFrame:
    """Copy missing or corrupt chunks, verify all chunks, and return the manifest.

    Completed chunks are identified by reading the archive back, never from a previous manifest.
    """
    source = alarms.withColumn(CHUNK_COLUMN, utc_day("ingestion_time"))
    source_aggs = count("*").alias("source_rows"), checksum(alarms.columns).alias(
        "source_checksum"
    )
    expected = materialize(source.groupBy(CHUNK_COLUMN).agg(*source_aggs))

    pending = expected
    if control_files.exists(alarms.sparkSession, f"{folder}/chunks"):
        pending = expected.join(
            _verify_chunks(source, folder, expected).filter("verified"),
            CHUNK_COLUMN,
            "left_anti",
        )
    for days in _plan_commit_groups(pending, rows_per_commit):
        copy_chunks(source, days, folder)

    manifest = materialize(_verify_chunks(source, folder, expected))
    manifest.coalesce(1).write.mode("overwrite").options(**EXACT_TIME_OPTIONS).json(
        f"{folder}/manifest"
    )
    if failed_count := expected.join(
        manifest.filter("verified"), CHUNK_COLUMN, "left_anti"
    ).count():
        raise ArchiveError(f"{failed_count} chunks in {folder} do not match the source")
    return manifest


def _plan_commit_groups(pending: DataFrame, rows_per_commit: int) -> list[list[date]]:
    """Group consecutive days up to the row limit. Always returns at least one group, so a write creates the folder."""
    groups, group_rows = [[]], 0
    for day, day_rows in sorted(pending.select(CHUNK_COLUMN, "source_rows").collect()):
        if groups[-1] and group_rows + day_rows > rows_per_commit:
            groups.append([])
            group_rows = 0
        groups[-1].append(day)
        group_rows += day_rows
    return groups


def copy_chunks(source: DataFrame, days: list[date], folder: str) -> None:
    """Overwrite the archive partitions for `days` in one commit. `days` must be in ascending order."""
    chunks = source.filter(col(CHUNK_COLUMN).isin(days))
    if days:
        # A range filter on the stored column enables row group skipping; a filter on the derived date does not.
        start = midnight_micros(days[0])
        end = midnight_micros(days[-1]) + DAY
        chunks = chunks.filter(
            col("ingestion_time").between(
                timestamp_micros(start), timestamp_micros(end)
            )
        )
    writer = chunks.hint("rebalance", CHUNK_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        f"{folder}/chunks",
        mode="overwrite",
        partitionBy=CHUNK_COLUMN,
        compression="zstd",
    )


def _verify_chunks(source: DataFrame, folder: str, expected: DataFrame) -> DataFrame:
    """Compute each chunk's statistics from its files and verify them. Any unreadable file fails the whole chunk."""
    spark = source.sparkSession
    columns = source.drop(CHUNK_COLUMN).columns
    archived = (
        spark.read.schema(source.schema)
        .option("ignoreCorruptFiles", "true")
        .parquet(f"{folder}/chunks")
    )
    chunk_stats = archived.groupBy(CHUNK_COLUMN).agg(
        count("*").alias("row_count"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
        sum(count_if(isnull(name)) for name in columns).alias("null_cells"),
        coalesce(F.sum(octet_length("details")), lit(0)).alias("details_bytes"),
        checksum(columns).alias("checksum"),
        count_distinct("_metadata.file_name").alias("readable_files"),
    )
    is_verified = (
        col("row_count").eqNullSafe(col("source_rows"))
        & col("checksum").eqNullSafe(col("source_checksum"))
        & (col("readable_files") == col("files"))
    )
    return (
        chunk_stats.join(
            get_partition_file_stats(
                spark, f"{folder}/chunks", source.schema[CHUNK_COLUMN]
            ),
            CHUNK_COLUMN,
        )
        .join(expected, CHUNK_COLUMN, "left")
        .select(
            *chunk_stats.drop("readable_files").columns,
            "stored_bytes",
            is_verified.alias("verified"),
        )
        .withColumn("checksum", col("checksum").cast("string"))
    )


def compressed_archive_transfer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the alarm history to `folder` (a new one by default) and return statistics for the verified chunks."""
    folder = folder or f"{Lakehouse.sandbox(spark).root}/archive"
    return transfer_to_archive(
        read_table(spark, data_dir, "network_events"), folder
    ).drop("checksum")
