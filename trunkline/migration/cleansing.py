"""Customer record normalization, and quarantine of services that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    lower,
    size,
    upper,
    when,
)

from trunkline.functions.services import SERVICE_STATUSES
from trunkline.functions.text import digits_only, normalize_whitespace
from trunkline.operators.skew import skew_join
from trunkline.sources.exports import read_table, read_tables
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import cached

CLEAN_SERVICES = Table("silver", "services_clean")
QUARANTINED_SERVICES = Table("silver", "services_quarantine")
_UPPER_CASE_FIELDS = ("customer_name", "account_type", "postal_code")
NORMALIZED_FIELDS = (*_UPPER_CASE_FIELDS, "contact_email", "contact_phone")


def normalize_customer_fields(customers: DataFrame) -> DataFrame:
    """Normalize whitespace, case and phone formats, converting empty values to null. This is idempotent."""
    return customers.withColumns(
        {
            **{
                name: upper(normalize_whitespace(col(name)))
                for name in _UPPER_CASE_FIELDS
            },
            "contact_email": lower(normalize_whitespace(col("contact_email"))),
            "contact_phone": digits_only(col("contact_phone")),
        }
    )


def validate_services(services: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a `broken_rules` array of the validation rules each service fails. It is empty for valid services."""
    start = col("start_date")
    end = col("end_date")
    # Pass condition for each rule. A null result counts as a failure.
    rules = {
        "NO_CUSTOMER": col("customer_known"),
        "BAD_STATUS": col("service_status").isin(*SERVICE_STATUSES),
        "BAD_PRICE": col("service_price") >= 0,
        "BAD_DATES": start <= coalesce(end, start),
    }
    violations = array(
        *(when(~condition.eqNullSafe(True), rule) for rule, condition in rules.items())
    )
    customer_keys = customers.select("customer_id", lit(True).alias("customer_known"))
    joined = skew_join(services, customer_keys, "customer_id", spread_by="service_id")
    return joined.select(
        *services.columns, array_compact(violations).alias("broken_rules")
    )


def split_services(lake: Lakehouse, services: DataFrame, customers: DataFrame) -> None:
    """Write valid services to the clean table and all others to the quarantine table."""
    with cached(validate_services(services, customers)) as validated:
        is_valid = size("broken_rules") == 0
        lake.overwrite(CLEAN_SERVICES, validated.filter(is_valid).drop("broken_rules"))
        lake.overwrite(QUARANTINED_SERVICES, validated.filter(~is_valid))


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the names and contact details of customer records from the legacy systems."""
    return normalize_customer_fields(read_table(spark, data_dir, "customers")).select(
        "customer_id", *NORMALIZED_FIELDS
    )


def service_rule_validation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Split services into clean and quarantine tables, and return one row per rule violation."""
    lake = lake or Lakehouse.sandbox(spark)
    split_services(lake, *read_tables(spark, data_dir, "services", "customers"))
    return lake.read(QUARANTINED_SERVICES).select(
        "service_id",
        explode("broken_rules").alias("rule_name"),
        size("broken_rules").alias("rules_broken"),
    )
