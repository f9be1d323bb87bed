"""Pre-migration data profiling: column statistics, referential integrity, duplicate files and documents."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from trunkline.bronze.device_files import add_file_metadata
from trunkline.operators.rows import create_literal_df, union_all
from trunkline.sources.database import SOURCE_TABLES
from trunkline.sources.exports import read_table

_DIGEST_CHARACTERS = 64


class ForeignKey(NamedTuple):
    """A child table column that references the parent table's first column."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("circuits", "source_element_id", "network_elements"),
    ForeignKey("circuits", "target_element_id", "network_elements"),
    ForeignKey("network_events", "equipment_id", "network_elements"),
    ForeignKey("services", "customer_id", "customers"),
    ForeignKey("services", "circuit_id", "circuits"),
    ForeignKey("trouble_tickets", "customer_id", "customers"),
    ForeignKey("trouble_tickets", "service_id", "services"),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty count, padded count and max length for strings.

    Each table is read once and unpivoted to one narrow row per cell. Using multiple distinct counts in one
    aggregation would instead shuffle a copy of the whole row for each count.
    """
    value, row_count = col("value"), col("count")
    text = when(col("is_text"), value)
    group_cols = ("table_name", "column_name", "is_text")
    value_counts = (
        union_all(_unpivot_columns(name, table) for name, table in tables.items())
        .groupBy(
            *group_cols,
            _hash_long_text(value).alias("value"),
            length(text).alias("length"),
            (text.startswith(" ") | text.endswith(" ")).alias("padded"),
        )
        .count()
    )
    # Add a zero-count row per column so that the columns of empty tables are still reported.
    zero_rows = [
        (name, field, dtype == "string", 0)
        for name, table in tables.items()
        for field, dtype in table.dtypes
    ]
    zero_counts = create_literal_df(
        value_counts.sparkSession,
        zero_rows,
        value_counts.select(*group_cols, row_count).schema.toDDL(),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    by_column = union_all([value_counts, zero_counts]).groupBy(*group_cols)
    return by_column.agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        when(col("is_text"), count_rows_where(col("length") == 0)).alias("empty_count"),
        when(col("is_text"), count_rows_where(col("padded"))).alias("padded_count"),
        F.max("length").alias("max_length"),
    ).drop("is_text")


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    def build_cell(name: str, data_type: str) -> Column:
        # Use epoch microseconds: with daylight saving time, distinct timestamps can format to the same string.
        value = unix_micros(name) if data_type == "timestamp" else col(name)
        is_text = lit(data_type == "string")
        return struct(
            lit(name).alias("column_name"),
            is_text.alias("is_text"),
            value.cast("string").alias("value"),
        )

    cells = array(*(build_cell(name, data_type) for name, data_type in df.dtypes))
    return df.select(lit(table_name).alias("table_name"), inline(cells))


def _hash_long_text(text: Column) -> Column:
    """Hash long strings with SHA-256 to reduce shuffle size. Unhashed strings are too short to equal a digest."""
    return when(octet_length(text) < _DIGEST_CHARACTERS, text).otherwise(
        sha2(text, 256)
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Return one row of null and orphan counts for a foreign key. Both sides are aggregated before the join."""
    child = tables[foreign_key.child_table]
    parent = tables[foreign_key.parent_table]
    key, row_count = col("key"), col("count")
    # Cast the parent key so that padded or prefixed child IDs stay unmatched instead of causing cast errors.
    parent_key = col(parent.columns[0]).cast(
        child.schema[foreign_key.child_column].dataType
    )
    parent_keys = parent.select(
        parent_key.alias("key"), lit(True).alias("found")
    ).distinct()
    is_orphan = key.isNotNull() & isnull("found")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    child_key_counts = child.groupBy(col(foreign_key.child_column).alias("key")).count()
    return child_key_counts.join(parent_keys, "key", "left").agg(
        lit(foreign_key.child_table).alias("child_table"),
        lit(foreign_key.child_column).alias("child_column"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(key.isNull()).alias("null_count"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Group files with identical content, reporting the oldest of each group and the bytes saved by deduplicating."""
    return (
        add_file_metadata(files)
        .groupBy("sha256", "size_bytes")
        .agg(
            count("*").alias("file_count"),
            F.min(struct("modified_at", "file_path"))["file_path"].alias("kept_path"),
        )
        .filter(col("file_count") > 1)
        .withColumn("redundant_bytes", col("size_bytes") * (col("file_count") - 1))
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Count documents, duplicates and characters per source and language. Text is hashed before the shuffle."""
    hashed = documents.select(
        "source",
        "lang",
        unhex(sha2("text", 256)).alias("digest"),
        length("text").alias("characters"),
    )
    return hashed.groupBy("source", "lang").agg(
        count("*").alias("document_count"),
        (count("*") - count("characters")).alias("missing_texts"),
        count_distinct("digest").alias("distinct_texts"),
        (count("characters") - count_distinct("digest")).alias("duplicate_documents"),
        coalesce(F.sum("characters"), lit(0)).alias("total_characters"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five source tables."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}
    )


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for every foreign key in the operational tables."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*SOURCE_TABLES, "network_events")
    }
    return union_all(count_orphans(tables, foreign_key) for foreign_key in FOREIGN_KEYS)


def duplicate_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device files with identical content."""
    return find_duplicate_files(read_table(spark, data_dir, "device_files"))


def document_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a store of unstructured documents by source and language."""
    return summarize_documents(read_table(spark, data_dir, "documents"))
