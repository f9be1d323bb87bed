"""Readers for Parquet table exports, stored as one `<table>.parquet` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trunkline.session import run_concurrently

# Micro-batch size limit when processing a backlog, which bounds the data reprocessed after a restart.
BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Exports:
    """A directory of table exports, usable as a table source in place of the source database."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def stream(self, table: str) -> DataFrame:
        """Read the table's files as a stream, including files added later."""
        reader = self.spark.readStream.schema(self.read(table).schema).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # File stream sources require a directory or a glob. Using a glob also supports single-file exports.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a single exported table."""
    return Exports(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple exported tables, listing their files concurrently, and return them in the given order."""
    return run_concurrently(spark, Exports(spark, folder).read, tables)
