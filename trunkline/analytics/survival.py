"""Survival analysis of service lifetimes, treating services that are still running as right-censored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    product,
    sequence,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.numbers import floor_div
from trunkline.sources.exports import read_table

PERIOD_DAYS = 30


def survival_curves(services: DataFrame, run_date: date) -> DataFrame:
    """Compute each product's Kaplan-Meier curve by tenure period, with the expected lifetime in periods.

    Services are pre-aggregated by product and last period, so the windows process one row per period, not per service.
    """
    start = col("start_date")
    end = col("end_date")
    has_ended = (end < run_date).eqNullSafe(True)
    last_period = floor_div(
        datediff(least(end, lit(run_date)), start), PERIOD_DAYS
    ).cast("int")
    exit_counts = (
        services.filter((start < run_date) & (end.isNull() | (end >= start)))
        .groupBy("product_code", last_period.alias("last_period"))
        .agg(
            count_if(has_ended).alias("ended"),
            count_if(~has_ended).alias("still_running"),
        )
    )

    product_window = Window.partitionBy("product_code")
    gap_start = (
        lag("last_period", default=-1).over(product_window.orderBy("last_period")) + 1
    )
    at_risk = F.sum(col("ended") + col("still_running")).over(
        product_window.orderBy(desc("last_period"))
    )
    periods = exit_counts.withColumns({"quiet_from": gap_start, "at_risk": at_risk})
    periods = periods.withColumn(
        "period_no", explode(sequence("quiet_from", "last_period"))
    ).select(
        "product_code",
        "period_no",
        "at_risk",
        *(
            expr(f"if(period_no = last_period, {name}, 0)").alias(name)
            for name in ("ended", "still_running")
        ),
    )
    cumulative_window = product_window.orderBy("period_no")
    curves = periods.withColumn(
        "survival", product(1 - col("ended") / col("at_risk")).over(cumulative_window)
    )
    return curves.withColumn(
        "expected_periods", F.sum("survival").over(cumulative_window)
    )


def service_survival_curves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_TIME.date()
) -> DataFrame:
    """Report survival curves per product, so lifetime value estimates can be based on observed lifetimes."""
    return survival_curves(read_table(spark, data_dir, "services"), run_date)
