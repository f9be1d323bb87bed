"""CPU and memory utilization analytics: regional quantiles and per-device outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from trunkline.functions.alarms import alarm_value, in_category
from trunkline.functions.evaluation import pushdown_barrier
from trunkline.operators.percentiles import exact_percentiles, value_counts
from trunkline.operators.skew import skew_join
from trunkline.silver.alarms import attach_elements
from trunkline.sources.exports import read_table, read_tables
from trunkline.storage.scratch import materialize

MIN_READINGS = 10
OUTLIER_DEVIATIONS = 5
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def utilization_readings(alarms: DataFrame) -> DataFrame:
    """Return performance alarms with a parseable `alarm_value`."""
    performance = alarms.filter(in_category("PERFORMANCE"))
    return performance.withColumn(
        "alarm_value", pushdown_barrier(alarm_value())
    ).filter(isnotnull("alarm_value"))


def find_outliers(alarms: DataFrame) -> DataFrame:
    """Return readings more than five median absolute deviations (MAD) from their equipment's median.

    Equipment with fewer than `MIN_READINGS` readings or a MAD of zero is skipped. Values are scaled to integer
    hundredths, so medians and deviations are multiples of 0.25 and exactly representable as doubles.
    """
    readings = materialize(
        utilization_readings(alarms.filter(isnotnull("equipment_id"))).select(
            "alarm_id", "equipment_id", "event_time", "alarm_value"
        )
    )
    scaled_value = (col("alarm_value") * 100).cast("long")
    median = col("median")
    deviation = col("deviation")
    baselines = _compute_median_and_mad(
        materialize(value_counts(readings, ["equipment_id"], scaled_value))
    )
    return (
        skew_join(
            readings,
            baselines.filter(deviation > 0),
            "equipment_id",
            spread_by=readings.columns,
            how="inner",
        )
        .filter(F.abs(scaled_value - median) > OUTLIER_DEVIATIONS * deviation)
        .select(
            *readings.columns,
            (median / 100).alias("median_value"),
            (deviation / 100).alias("median_deviation"),
        )
    )


def _compute_median_and_mad(counts: DataFrame) -> DataFrame:
    medians = exact_percentiles(counts, ["equipment_id"], {"median": 0.5})
    eligible_medians = medians.filter(col("value_count") >= MIN_READINGS)
    deviation_counts = (
        skew_join(
            counts, eligible_medians, "equipment_id", spread_by="value", how="inner"
        )
        .groupBy(
            "equipment_id", "median", F.abs(col("value") - col("median")).alias("value")
        )
        .agg(F.sum("frequency").alias("frequency"))
    )
    return exact_percentiles(
        materialize(deviation_counts),
        ["equipment_id"],
        {"deviation": 0.5},
        F.max("median").alias("median"),
    )


def regional_quantiles(alarms: DataFrame, elements: DataFrame) -> DataFrame:
    """Estimate utilization quantiles per region and alarm type using bounded-size, mergeable sketches."""
    estimates = percentile_approx(
        col("alarm_value").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        attach_elements(utilization_readings(alarms), elements)
        .groupBy("region_id", "alarm_type")
        .agg(
            count("*").alias("reading_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def performance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization readings that are outliers relative to their equipment's baseline."""
    return find_outliers(read_table(spark, data_dir, "network_events"))


def approx_performance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 CPU and memory utilization per region for capacity planning."""
    return regional_quantiles(
        *read_tables(spark, data_dir, "network_events", "network_elements")
    )
