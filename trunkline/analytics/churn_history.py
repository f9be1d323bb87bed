"""Point-in-time churn risk labels as of past month starts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from trunkline.defaults import CHURN_MONTHS, Period
from trunkline.functions.alarms import is_critical
from trunkline.functions.scores import churn_risk
from trunkline.functions.time import utc_day
from trunkline.silver.customers import CUSTOMER_TABLES
from trunkline.sources.exports import read_tables


def backfill_churn_risk(
    customers: DataFrame, services: DataFrame, tickets: DataFrame, months: Period
) -> DataFrame:
    """Compute each customer's point-in-time risk label at each month start, along with the previous month's label.

    Metrics for all months are aggregated in one pass, as arrays with one entry per month, so neither
    tickets nor services are replicated for each date.
    """
    as_of_dates = months.month_starts()
    ticket_day = utc_day("created_date")

    def is_running_on(day: date) -> Column:
        return (col("start_date") <= day) & (
            isnull("end_date") | (col("end_date") > day)
        )

    ticket_metrics = tickets.groupBy("customer_id").agg(
        array(
            *(count_if(is_critical() & (ticket_day < day)) for day in as_of_dates)
        ).alias("critical"),
        array(
            *(F.max(when(ticket_day < day, ticket_day)) for day in as_of_dates)
        ).alias("last_ticket"),
    )
    service_metrics = services.groupBy("customer_id").agg(
        array(*(count_if(is_running_on(day)) for day in as_of_dates)).alias("running")
    )

    def get_count(metric: str, month_index: Column) -> Column:
        return coalesce(get(metric, month_index), lit(0))

    def compute_risk_label(month_index: Column) -> Column:
        days_since_ticket = datediff(
            get(lit(as_of_dates), month_index), get("last_ticket", month_index)
        )
        return churn_risk(
            get_count("critical", month_index),
            days_since_ticket,
            get_count("running", month_index),
        )

    month_index = col("month")
    return (
        customers.select("customer_id")
        .join(ticket_metrics, "customer_id", "left")
        .join(service_metrics, "customer_id", "left")
        .select("*", posexplode(lit(as_of_dates)).alias("month", "as_of_date"))
        .select(
            "customer_id",
            "as_of_date",
            get_count("critical", month_index).alias("critical_tickets"),
            get_count("running", month_index).alias("services_running"),
            compute_risk_label(month_index).alias("churn_risk_score"),
            when(month_index > 0, compute_risk_label(month_index - 1)).alias(
                "previous_risk_score"
            ),
        )
    )


def churn_risk_history(
    spark: SparkSession, data_dir: str, months: Period = CHURN_MONTHS
) -> DataFrame:
    """Backfill the churn risk label for past month starts, to show how each customer's risk changed."""
    return backfill_churn_risk(*read_tables(spark, data_dir, *CUSTOMER_TABLES), months)
