"""Flat Parquet and CSV extracts of the gold tables, for BI tools."""

import uuid
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit

from trunkline.defaults import RUN_TIME
from trunkline.functions.time import EXACT_TIME_OPTIONS
from trunkline.gold.customers import (
    CUSTOMER_INSIGHTS,
    INSIGHT_COLUMNS,
    customer_insights,
)
from trunkline.gold.network import NETWORK_METRICS, network_performance_metrics
from trunkline.gold.operations import (
    REGION_DAY,
    TICKET_DAY,
    operational_region_day,
    operational_ticket_day,
)
from trunkline.operators.rows import union_all
from trunkline.session import run_concurrently
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import cached


class Extract(NamedTuple):
    """A gold table to export, its sort key, and the column summed as its control total."""

    table: Table
    key: tuple[str, ...]
    control_column: str
    columns: tuple[str, ...] = ("*",)


EXTRACTS = (
    Extract(NETWORK_METRICS, ("element_id",), "alarm_count"),
    Extract(CUSTOMER_INSIGHTS, ("customer_id",), "total_services", INSIGHT_COLUMNS),
    Extract(REGION_DAY, ("region_id", "event_date"), "alarm_rows"),
    Extract(TICKET_DAY, ("ticket_date", "severity"), "ticket_count"),
)

# Quotes are doubled as in RFC 4180. A null is an empty field and the empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **EXACT_TIME_OPTIONS,
}


def write_extract(df: DataFrame, sort_key: tuple[str, ...], folder: str) -> None:
    """Overwrite `folder/parquet` and `folder/csv`. Rows are sorted by `sort_key` across files in filename order."""
    with cached(df.orderBy(*sort_key)) as sorted_df:
        sorted_df.write.mode("overwrite").parquet(
            f"{folder}/parquet", compression="zstd"
        )
        sorted_df.write.mode("overwrite").options(**CSV_DIALECT).csv(f"{folder}/csv")


def read_extract(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read an extract and return one DataFrame per file format."""
    parquet_df = spark.read.parquet(f"{folder}/parquet")
    # Spark reads "" as null by default, so set `nullValue` to a sentinel that does not occur in the data.
    csv_reader = spark.read.schema(parquet_df.schema).options(
        **CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return {
        "parquet": parquet_df,
        "csv": csv_reader.csv(f"{folder}/csv", mode="FAILFAST"),
    }


def export_gold_tables(lake: Lakehouse, folder: str) -> DataFrame:
    """Write all extracts under `folder`, and return control totals computed from the written files."""

    def export_table(extract: Extract) -> DataFrame:
        output_path = f"{folder}/{extract.table.name}"
        write_extract(
            lake.read(extract.table).select(*extract.columns), extract.key, output_path
        )
        dfs_by_format = read_extract(lake.spark, output_path)
        return union_all(
            _compute_control_totals(extract, file_format, df)
            for file_format, df in dfs_by_format.items()
        )

    return union_all(run_concurrently(lake.spark, export_table, EXTRACTS))


def _compute_control_totals(
    extract: Extract, file_format: str, df: DataFrame
) -> DataFrame:
    return df.agg(
        lit(extract.table.name).alias("extract_name"),
        lit(file_format).alias("file_format"),
        count("*").alias("row_count"),
        sum(count_if(isnull(name)) for name in df.columns).alias("null_cells"),
        coalesce(F.sum(extract.control_column), lit(0)).alias("control_total"),
    )


def bi_extracts(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Build the four gold tables, export them to the lakehouse's `extracts` folder and return their control totals."""
    lake = lake or Lakehouse.sandbox(spark)
    builders = (
        network_performance_metrics,
        partial(customer_insights, run_date=run_date),
        operational_region_day,
        operational_ticket_day,
    )
    run_concurrently(spark, lambda build: build(spark, data_dir, lake), builders)
    return export_gold_tables(lake, f"{lake.root}/extracts")
