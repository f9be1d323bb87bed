"""Customer 360 view: service counts, ticket counts and health per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from trunkline.functions.alarms import is_critical
from trunkline.functions.scores import customer_health
from trunkline.functions.services import is_active
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table

CUSTOMER_360 = Table("silver", "customer_360")
LEGACY_CUSTOMER_360 = CUSTOMER_360.sibling("joined")
CUSTOMER_TABLES = ("customers", "services", "trouble_tickets")

_SERVICE_COUNTS = ("service_count", "active_services")
_TICKET_COUNTS = ("ticket_count", "critical_tickets")


def build_customer_360(
    customers: DataFrame, services: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build one row per customer, pre-aggregating services and tickets to avoid join fan-out."""
    service_counts = services.groupBy("customer_id").agg(
        count("*").alias("service_count"),
        count_if(is_active()).alias("active_services"),
    )
    ticket_counts = tickets.groupBy("customer_id").agg(
        count("*").alias("ticket_count"),
        count_if(is_critical()).alias("critical_tickets"),
        F.max("created_date").alias("last_ticket_date"),
    )
    return _with_customer_health(
        customers.select("customer_id", "customer_name", "account_type")
        .join(service_counts, "customer_id", "left")
        .join(ticket_counts, "customer_id", "left")
        .fillna(0, [*_SERVICE_COUNTS, *_TICKET_COUNTS])
    )


def to_legacy_counts(customer_summary: DataFrame) -> DataFrame:
    """Reproduce the join fan-out of legacy reports, which count each service once per ticket and vice versa.

    The counts are multiplied directly to avoid materializing the service-ticket pairs.
    """
    service_factor, ticket_factor = (
        greatest(name, lit(1)) for name in ("service_count", "ticket_count")
    )
    return _with_customer_health(
        customer_summary.withColumns(
            {
                **{name: col(name) * ticket_factor for name in _SERVICE_COUNTS},
                **{name: col(name) * service_factor for name in _TICKET_COUNTS},
            }
        )
    )


def _with_customer_health(counts: DataFrame) -> DataFrame:
    health = customer_health(col("ticket_count"), col("critical_tickets"))
    return counts.withColumn("customer_health", health)


def customer_360(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build and write the silver customer table, with accurate service and ticket counts."""
    customer_summary = build_customer_360(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES)
    )
    return (lake or Lakehouse.sandbox(spark)).overwrite(CUSTOMER_360, customer_summary)


def customer_360_joined(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the customer table with the inflated counts of legacy reports, for parity checks."""
    customer_summary = build_customer_360(
        *read_tables(spark, data_dir, *CUSTOMER_TABLES)
    )
    return (lake or Lakehouse.sandbox(spark)).overwrite(
        LEGACY_CUSTOMER_360, to_legacy_counts(customer_summary)
    )
