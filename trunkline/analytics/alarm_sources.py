"""Approximate distinct counts of alarming devices, and the top devices by alarm count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trunkline.functions.alarms import event_category
from trunkline.functions.time import utc_day
from trunkline.sources.exports import read_table

# 2**14 registers give a standard error below 1%. The remaining hash bits yield ranks up to 48.
_REGISTER_BITS, _MAX_RANK = 14, 48
_NUM_REGISTERS = 2**_REGISTER_BITS
# HyperLogLog's bias correction, and the load factor below which linear counting is more accurate.
_ALPHA = 0.7213 / (1 + 1.079 / _NUM_REGISTERS)
_SPARSE_LOAD = 2.5
TRAILING_DAYS = 7


def daily_sketches(alarms: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of equipment IDs per ingestion date and category, one row per non-empty `register`.

    Only the maximum `rank` of each register is kept. Unlike with Spark's built-in sketches, estimates are
    therefore unaffected by row order, merge order and duplicate rows.
    """
    id_hash = when(isnotnull("equipment_id"), xxhash64("equipment_id"))
    rank_bits = shiftrightunsigned(id_hash, _REGISTER_BITS).bitwiseOR(
        2 ** (_MAX_RANK - 1)
    )
    return alarms.groupBy(
        utc_day("ingestion_time").alias("ingestion_date"),
        event_category().alias("event_category"),
        id_hash.bitwiseAND(_NUM_REGISTERS - 1).alias("register"),
    ).agg(
        F.count("*").alias("alarm_rows"),
        F.max(bit_count(rank_bits.bitwiseXOR(rank_bits - 1))).alias("rank"),
    )


def estimate_distinct_equipment(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day and trailing week, merging daily sketches instead of rescanning alarms."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(TRAILING_DAYS)))))
        .groupBy(
            date_add("ingestion_date", "age").alias("ingestion_date"),
            "event_category",
            "register",
        )
        .agg(
            F.max(when(is_same_day, col("alarm_rows"))).alias("alarm_rows"),
            F.max(when(is_same_day, col("rank"))).alias("day_rank"),
            F.max("rank").alias("week_rank"),
        )
        .groupBy("ingestion_date", "event_category")
        .agg(
            F.sum("alarm_rows").alias("alarm_rows"),
            _estimate_cardinality("day_rank").alias("equipment_day"),
            _estimate_cardinality("week_rank").alias("equipment_week"),
        )
        .filter(isnotnull("alarm_rows"))
    )


def _estimate_cardinality(rank_column: str) -> Column:
    """Aggregate registers into a HyperLogLog cardinality estimate (Flajolet et al., 2007), summing as integers."""
    num_empty = _NUM_REGISTERS - F.count(rank_column)
    inverse_sum = (
        coalesce(F.sum(expr(f"shiftleft(1L, {_MAX_RANK} - {rank_column})")), lit(0))
        / 2**_MAX_RANK
    )
    raw_estimate = _ALPHA * _NUM_REGISTERS**2 / (num_empty + inverse_sum)
    is_sparse = (raw_estimate <= _SPARSE_LOAD * _NUM_REGISTERS) & (num_empty > 0)
    return F.round(
        when(is_sparse, -_NUM_REGISTERS * log(num_empty / _NUM_REGISTERS)).otherwise(
            raw_estimate
        )
    ).cast("long")


def noisiest_equipment(alarms: DataFrame, count: int) -> DataFrame:
    """Return the top `count` devices by alarm count, with their rank in `place`.

    The counts are exact. Partial aggregation already shuffles no more than a frequency sketch of useful
    accuracy would, and unlike sketches the partial counts are not merged in a single task.
    """
    top_devices = (
        alarms.filter(isnotnull("equipment_id"))
        .groupBy("equipment_id")
        .agg(F.count("*").alias("estimated_rows"))
        .orderBy(desc("estimated_rows"), "equipment_id")
        .limit(count)
    )
    sorted_devices = sort_array(
        collect_list(struct(-col("estimated_rows"), *top_devices.columns))
    )
    ranked = top_devices.agg(sorted_devices.alias("leaders")).select(
        posexplode("leaders").alias("index", "leader")
    )
    return ranked.select(
        "leader.equipment_id",
        "leader.estimated_rows",
        (col("index") + 1).alias("place"),
    )


def approx_alarming_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct alarming devices per category, for each day and its trailing week."""
    return estimate_distinct_equipment(
        daily_sketches(read_table(spark, data_dir, "network_events"))
    )


def approx_noisy_equipment(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List the noisiest devices in the whole alarm history."""
    return noisiest_equipment(read_table(spark, data_dir, "network_events"), count)
