"""Migration planning: table transfer time estimates and customer cutover waves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    when,
)

from trunkline.functions.numbers import money_sum
from trunkline.functions.services import is_active
from trunkline.operators.ordered import RunningAggregate, running
from trunkline.operators.rows import union_all
from trunkline.silver.customers import CUSTOMER_TABLES
from trunkline.sources.database import SOURCE_TABLES
from trunkline.sources.exports import read_tables
from trunkline.storage.scratch import materialize

MIGRATED_TABLES = (
    *SOURCE_TABLES,
    "network_events",
    "alarm_messages",
    "provisioning_files",
    "device_files",
)
# Common link speeds in gigabits per second.
LINK_SPEEDS = (1, 10, 100)
_BYTES_PER_GIGABIT = 10**9 // 8
# String and binary values are sized by their length; other types not listed here default to eight bytes.
_NARROW_TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}


def raw_bytes(df: DataFrame) -> Column:
    """Return an expression for the uncompressed row size in bytes. Assumes a flat schema; nulls count as zero."""

    def column_bytes(name: str, data_type: str) -> Column:
        size = (
            octet_length(name)
            if data_type in ("string", "binary")
            else _NARROW_TYPE_BYTES.get(data_type, 8)
        )
        return when(isnull(name), 0).otherwise(size).cast("long")

    return sum(column_bytes(name, data_type) for name, data_type in df.dtypes).alias(
        "raw_bytes"
    )


def estimate_transfer(
    tables: Mapping[str, DataFrame], link_speeds: Sequence[int] = LINK_SPEEDS
) -> DataFrame:
    """Return each table's uncompressed and on-disk sizes, with their transfer times in seconds per link speed.

    Rows with a null `table_name` are the totals. Times assume the full line rate, so they are lower bounds.
    """
    file_stats = (
        union_all(
            df.select(
                lit(name).alias("table_name"),
                "_metadata.file_path",
                "_metadata.file_size",
                raw_bytes(df),
            )
            for name, df in tables.items()
        )
        .groupBy("table_name", "file_path", col("file_size").alias("stored_bytes"))
        .agg(count("*").alias("row_count"), F.sum("raw_bytes").alias("raw_bytes"))
    )
    bytes_per_second = col("link_gbps").cast("long") * _BYTES_PER_GIGABIT
    return (
        file_stats.rollup("table_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "raw_bytes", "stored_bytes")
            )
        )
        .withColumn("link_gbps", explode(lit(list(link_speeds))))
        .withColumns(
            {
                f"{prefix}_seconds": col(f"{prefix}_bytes") / bytes_per_second
                for prefix in ("raw", "stored")
            }
        )
    )


def plan_waves(
    customers: DataFrame, services: DataFrame, tickets: DataFrame, waves: int
) -> DataFrame:
    """Assign each customer a 1-based `wave_no` so that all waves transfer about the same number of bytes.

    Customers migrate together with all their services and tickets. Those with the lowest `monthly_price` go first
    to minimize the cost of early mistakes. A customer larger than one wave can leave the following waves empty.
    """
    if waves < 1:
        raise ValueError("a migration needs at least one wave")
    records = union_all(
        [
            customers.select(
                "customer_id", raw_bytes(customers), lit(True).alias("known")
            ),
            services.select(
                "customer_id",
                raw_bytes(services),
                is_active().alias("active"),
                "service_price",
            ),
            tickets.select("customer_id", raw_bytes(tickets)),
        ]
    )
    volumes = materialize(
        records.groupBy("customer_id")
        .agg(
            bool_or("known").alias("known"),
            money_sum(when(col("active"), col("service_price"))).alias("monthly_price"),
            count("*").alias("row_count"),
            F.sum("raw_bytes").alias("raw_bytes"),
        )
        .filter("known")
    )
    customer_bytes = col("raw_bytes")
    total_bytes = volumes.agg(F.sum("raw_bytes")).scalar()
    cumulative = running(
        volumes,
        ["known"],
        ["monthly_price", "customer_id"],
        through=RunningAggregate(F.sum, customer_bytes),
    )
    wave_no = (
        call_function(
            "div", (col("through") - customer_bytes) * waves, total_bytes
        ).cast("int")
        + 1
    )
    return cumulative.select(
        "customer_id",
        wave_no.alias("wave_no"),
        "monthly_price",
        "row_count",
        "raw_bytes",
    )


def migration_transfer_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the source tables and estimate their transfer times over 1, 10 and 100 Gbit/s links."""
    return estimate_transfer(
        dict(
            zip(
                MIGRATED_TABLES,
                read_tables(spark, data_dir, *MIGRATED_TABLES),
                strict=True,
            )
        )
    )


def migration_wave_plan(
    spark: SparkSession, data_dir: str, waves: int = 10
) -> DataFrame:
    """Divide the customers into cutover waves of roughly equal data volume, lowest revenue first."""
    return plan_waves(*read_tables(spark, data_dir, *CUSTOMER_TABLES), waves)
