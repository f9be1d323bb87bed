"""Full snapshots of the five operational tables."""

from dataclasses import dataclass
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
)

from trunkline.defaults import RUN_TIME
from trunkline.operators.rows import union_all
from trunkline.session import run_concurrently
from trunkline.sources.database import SOURCE_TABLES, ModuloPartitioning, TableSource
from trunkline.sources.exports import Exports, read_table
from trunkline.storage.lakehouse import Lakehouse, Table

SNAPSHOTS = {
    name: Table("bronze", f"oss_{name}", ("ingestion_date",)) for name in SOURCE_TABLES
}


@dataclass(frozen=True)
class StoredSnapshots:
    """A table source backed by the latest bronze snapshots."""

    lake: Lakehouse

    def read(self, table: str) -> DataFrame:
        """Read a table's snapshot with its original source columns."""
        return self.lake.read(SNAPSHOTS[table]).drop("ingestion_date")


def load_snapshots(source: TableSource, lake: Lakehouse, run_date: date) -> None:
    """Overwrite each snapshot with a full copy of its source table, adding `run_date` as `ingestion_date`."""

    def load_table(name: str) -> None:
        lake.overwrite(
            SNAPSHOTS[name],
            source.read(name).withColumn("ingestion_date", lit(run_date)),
        )

    run_concurrently(lake.spark, load_table, SNAPSHOTS)


def profile_snapshots(lake: Lakehouse, run_date: date) -> DataFrame:
    """Return size and key quality metrics per snapshot. Empty snapshots use `run_date` as their ingestion date."""

    def profile_table(name: str) -> DataFrame:
        snapshot = lake.read(SNAPSHOTS[name])
        key = snapshot.columns[0]
        return snapshot.agg(
            lit(name).alias("table_name"),
            coalesce(F.max("ingestion_date"), lit(run_date)).alias("ingestion_date"),
            count("*").alias("row_count"),
            lit(len(snapshot.columns)).alias("column_count"),
            count_distinct(key).alias("distinct_keys"),
            count_if(isnull(key)).alias("null_keys"),
        )

    return union_all(map(profile_table, SNAPSHOTS))


def count_slices(df: DataFrame, partitioning: ModuloPartitioning) -> DataFrame:
    """Return the row count and the first column's min and max per read partition, including empty partitions."""
    key = col(df.columns[0]).cast("long").alias("key")
    assigned_rows = df.select(
        partitioning.slice_number().alias("slice_no"), key, lit(1).alias("present")
    )
    partition_ids = df.sparkSession.range(partitioning.slices, numPartitions=1)
    return (
        union_all(
            [
                assigned_rows,
                partition_ids.select(col("id").cast("int").alias("slice_no")),
            ]
        )
        .groupBy("slice_no")
        .agg(
            count("present").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )


def ingest_structured_tables(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Snapshot the five operational tables into bronze and profile the result."""
    lake = lake or Lakehouse.sandbox(spark)
    load_snapshots(Exports(spark, data_dir), lake, run_date)
    return profile_snapshots(lake, run_date)


def source_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition sizes to check for skew in a parallel read of each source table."""
    return union_all(
        count_slices(read_table(spark, data_dir, name), partitioning).select(
            lit(name).alias("table_name"), "*"
        )
        for name, partitioning in SOURCE_TABLES.items()
    )
