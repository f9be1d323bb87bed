"""Service revenue analytics: per-customer ranking, monthly recurring revenue and revenue at risk."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from trunkline.defaults import REVENUE_MONTHS, RUN_TIME, Period
from trunkline.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from trunkline.functions.services import is_active
from trunkline.gold.customers import label_customers
from trunkline.gold.network import read_metrics
from trunkline.operators.ordered import SkewAwareWindow, RunningAggregate
from trunkline.operators.periods import period_totals
from trunkline.operators.rows import union_all
from trunkline.operators.skew import skew_join
from trunkline.silver.customers import CUSTOMER_TABLES, build_customer_360
from trunkline.sources.exports import read_table, read_tables
from trunkline.storage.scratch import materialize

UNHEALTHY_SCORE = 25


def rank_services(services: DataFrame, customers: DataFrame) -> DataFrame:
    """Dense-rank each known customer's services by revenue, descending with nulls last.

    Non-skewed customers use a window function. For hot keys, the distinct revenues are ranked and joined back.
    """
    customer_ids = customers.select("customer_id")
    sort_key = struct(
        isnull("revenue").alias("unknown"), (-col("revenue")).alias("negated")
    )
    with_sort_key = services.select(
        "service_id", "customer_id", "revenue", sort_key.alias("level")
    )
    window = SkewAwareWindow(with_sort_key, ["customer_id"], ["level"])

    rank = dense_rank().over(Window.partitionBy("customer_id").orderBy("level"))
    non_skewed = with_sort_key.filter(~window.hot.matches()).join(
        customer_ids, "customer_id", "left_semi"
    )
    ranked = [non_skewed.withColumn("service_rank", rank)]
    if window.hot:
        skewed = skew_join(
            with_sort_key.filter(window.hot.matches()),
            customer_ids,
            "customer_id",
            spread_by="service_id",
            how="left_semi",
        )
        skewed = materialize(skewed)
        revenue_ranks = window.running(
            skewed.select("customer_id", "level").distinct(),
            service_rank=RunningAggregate(F.sum, lit(1)),
        )
        ranked.append(
            skew_join(
                skewed, revenue_ranks, ["customer_id", "level"], spread_by="service_id"
            )
        )
    return union_all(ranked).select(
        "service_id", "customer_id", "revenue", col("service_rank").cast("int")
    )


def recurring_revenue(services: DataFrame, months: Period) -> DataFrame:
    """Compute running service counts, recurring revenue, and revenue won and lost per product and month.

    Service status is ignored. Services with a null start date or an end date before the start date are excluded.
    """
    start = col("start_date")
    end = col("end_date")
    valid_services = services.filter(
        start.isNotNull() & (end.isNull() | (end >= start))
    )

    def build_change(event_date: Column, sign: int) -> Column:
        won, lost = (
            when(lit(condition), col("service_price"))
            for condition in (sign > 0, sign < 0)
        )
        month = trunc(event_date, "month").alias("month_start")
        return struct(
            month, lit(sign).alias("services"), won.alias("won"), lost.alias("lost")
        )

    changes = valid_services.select(
        "product_code", inline(array(build_change(start, 1), build_change(end, -1)))
    )
    calendar = lit(months.month_starts())
    totals = period_totals(
        changes, "product_code", "month_start", calendar, ["services", "won", "lost"]
    )
    return totals.select(
        "product_code",
        "month_start",
        col("services_to_date").alias("services_running"),
        (col("won_to_date") - col("lost_to_date"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("recurring_revenue"),
        col("won").cast(MONEY_TOTAL_TYPE).alias("revenue_won"),
        col("lost").cast(MONEY_TOTAL_TYPE).alias("revenue_lost"),
    )


def services_at_risk(
    services: DataFrame, circuits: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Aggregate each customer's active services whose circuit has an unhealthy element at either endpoint."""
    unhealthy = metrics.filter(col("network_health_score") <= UNHEALTHY_SCORE)
    endpoint_ids = array("source_element_id", "target_element_id")
    endpoints = circuits.select("circuit_id", explode(endpoint_ids).alias("element_id"))
    at_risk_circuits = (
        skew_join(
            endpoints, unhealthy, "element_id", spread_by="circuit_id", how="inner"
        )
        .groupBy("circuit_id")
        .agg(F.min("network_health_score").alias("health_score"))
    )
    return (
        skew_join(
            services.filter(is_active()),
            at_risk_circuits,
            "circuit_id",
            spread_by="service_id",
            how="inner",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("services_at_risk"),
            money_sum("service_price").alias("price_at_risk"),
            F.min("health_score").alias("worst_health_score"),
        )
    )


def service_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's services by revenue."""
    return rank_services(*read_tables(spark, data_dir, "services", "customers"))


def monthly_recurring_revenue(
    spark: SparkSession, data_dir: str, months: Period = REVENUE_MONTHS
) -> DataFrame:
    """Report monthly recurring revenue (MRR) per product."""
    return recurring_revenue(read_table(spark, data_dir, "services"), months)


def revenue_at_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_TIME.date()
) -> DataFrame:
    """Report customers with active services on unhealthy elements, along with their churn risk scores."""
    customers, services, tickets, circuits = read_tables(
        spark, data_dir, *CUSTOMER_TABLES, "circuits"
    )
    labels = label_customers(build_customer_360(customers, services, tickets), run_date)
    at_risk_totals = services_at_risk(services, circuits, read_metrics(spark, data_dir))
    return labels.select("customer_id", "churn_risk_score").join(
        at_risk_totals, "customer_id"
    )
