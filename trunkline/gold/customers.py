"""Revenue, lifetime value, churn risk and upsell potential per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnull,
    lit,
    try_divide,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.numbers import MONEY_TOTAL_TYPE
from trunkline.functions.scores import churn_risk, upsell_opportunity
from trunkline.functions.time import utc_day
from trunkline.silver.customers import (
    CUSTOMER_TABLES,
    build_customer_360,
    to_legacy_counts,
)
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

CUSTOMER_INSIGHTS = Table("gold", "customer_insights")
LEGACY_CUSTOMER_INSIGHTS = CUSTOMER_INSIGHTS.sibling("joined")
LIFETIME_MONTHS = 12

INSIGHT_COLUMNS = (
    "customer_id",
    "customer_name",
    "account_type",
    "customer_health",
    "churn_risk_score",
    "upsell_opportunity",
    "total_monthly_revenue",
    "total_services",
    "total_active_services",
    "avg_monthly_revenue",
    "top_service_rank",
    "customer_lifetime_value",
)
_EXACT_COUNT_TYPE = "decimal(38,0)"


def label_customers(customer_360: DataFrame, run_date: date) -> DataFrame:
    """Add `churn_risk_score` and `upsell_opportunity` to the customer 360 view."""
    active_services = col("active_services")
    days_since_ticket = datediff(lit(run_date), utc_day("last_ticket_date"))
    return customer_360.withColumns(
        {
            "churn_risk_score": churn_risk(
                col("critical_tickets"), days_since_ticket, active_services
            ),
            "upsell_opportunity": upsell_opportunity(
                col("customer_health"), active_services
            ),
        }
    )


def build_insights(
    customer_360: DataFrame, services: DataFrame, run_date: date
) -> DataFrame:
    """Build one row of insights for each row of the customer 360 view.

    Monthly revenue follows the business's reporting definition: the sum of all service prices, regardless of
    status, multiplied by the customer's active service count. `top_service_rank` is the maximum dense rank of
    the customer's services by revenue.
    """
    return _compute_insights(
        customer_360, services, run_date, count_repeats=lit(1), price_repeats=lit(1)
    )


def build_legacy_insights(
    customer_360: DataFrame, services: DataFrame, run_date: date
) -> DataFrame:
    """Reproduce the legacy insights, which sum inflated counts over a fan-out join of services and tickets.

    Each sum is a known multiple of the true value, so the join is not needed. Totals can exceed 64 bits.
    """
    with_row_counts = customer_360.withColumns(
        {
            "service_rows": greatest("service_count", lit(1)).cast(_EXACT_COUNT_TYPE),
            "ticket_rows": greatest("ticket_count", lit(1)).cast(_EXACT_COUNT_TYPE),
        }
    )
    ticket_rows = col("ticket_rows")
    fanout = col("service_rows") * ticket_rows
    return _compute_insights(
        to_legacy_counts(with_row_counts),
        services,
        run_date,
        count_repeats=fanout,
        price_repeats=ticket_rows,
    )


def _compute_insights(
    customer_360: DataFrame,
    services: DataFrame,
    run_date: date,
    count_repeats: Column,
    price_repeats: Column,
) -> DataFrame:
    # The maximum dense rank equals the number of distinct revenue values (including null), so no sort is needed.
    distinct_revenue_count = count_distinct("revenue") + F.max(
        isnull("revenue").cast("int")
    )
    service_stats = services.groupBy("customer_id").agg(
        F.sum("service_price").alias("price_sum"),
        count("service_price").alias("price_count"),
        distinct_revenue_count.cast("int").alias("top_service_rank"),
    )
    revenue = col("price_sum") * col("active_services")
    total_revenue = (revenue * price_repeats).cast(MONEY_TOTAL_TYPE)
    return (
        label_customers(customer_360, run_date)
        .join(service_stats, "customer_id", "left")
        .fillna({"top_service_rank": 1})
        .withColumns(
            {
                "total_monthly_revenue": total_revenue,
                "total_services": col("service_count") * count_repeats,
                "total_active_services": col("active_services") * count_repeats,
                "avg_monthly_revenue": try_divide(
                    revenue.cast("double"), "price_count"
                ),
                "customer_lifetime_value": (total_revenue * LIFETIME_MONTHS).cast(
                    MONEY_TOTAL_TYPE
                ),
            }
        )
        .select(*INSIGHT_COLUMNS)
    )


def read_insights(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Compute customer insights directly from the exported tables."""
    customers, services, tickets = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return build_insights(
        build_customer_360(customers, services, tickets), services, run_date
    )


def customer_insights(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Build and write the gold customer insights table."""
    lake = lake or Lakehouse.sandbox(spark)
    return lake.overwrite(CUSTOMER_INSIGHTS, read_insights(spark, data_dir, run_date))


def customer_insights_joined(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    run_date: date = RUN_TIME.date(),
) -> DataFrame:
    """Write customer insights using the legacy report logic, for parity checks."""
    customers, services, tickets = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    insights = build_legacy_insights(
        build_customer_360(customers, services, tickets), services, run_date
    )
    return (lake or Lakehouse.sandbox(spark)).overwrite(
        LEGACY_CUSTOMER_INSIGHTS, insights
    )
