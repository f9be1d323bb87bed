"""Constants and predicates for service records."""

from pyspark.sql import Column
from pyspark.sql.functions import col

SERVICE_STATUSES = ("ACTIVE", "PENDING", "SUSPENDED", "TERMINATED")

# Columns that a service change record can update, in schema order.
SERVICE_VALUE_COLUMNS = (
    "customer_id",
    "circuit_id",
    "product_code",
    "service_status",
    "service_price",
    "revenue",
    "start_date",
    "end_date",
)


def is_active() -> Column:
    """Check whether `service_status` is ACTIVE. Never returns null."""
    return col("service_status").eqNullSafe("ACTIVE")


def is_deletion() -> Column:
    """Check whether a change log record is a DELETE. Never returns null."""
    return col("change_type").eqNullSafe("DELETE")
