"""Master (golden) records for customers that have multiple IDs in the legacy systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct, when

from trunkline.functions.services import is_active
from trunkline.migration.cleansing import NORMALIZED_FIELDS, normalize_customer_fields
from trunkline.migration.identities import (
    CONTACT_DETAILS,
    PLACEHOLDER_LIMIT,
    cluster_identities,
)
from trunkline.operators.skew import with_group_aggregates
from trunkline.sources.exports import read_tables
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import materialize

MASTER_CUSTOMERS = Table("silver", "master_customers")
# Maps each legacy ID to its master ID, for re-keying services and tickets.
CUSTOMER_CROSSWALK = Table("silver", "customer_crosswalk")


def nullify_placeholders(customers: DataFrame) -> DataFrame:
    """Set normalized contact details to null when more than `PLACEHOLDER_LIMIT` customers share them."""
    for contact_col in CONTACT_DETAILS:
        customer_count = count("*").alias("holders")
        counted = with_group_aggregates(
            materialize(customers), contact_col, customer_count, spread_by="customer_id"
        )
        valid_contact = when(col("holders") <= PLACEHOLDER_LIMIT, col(contact_col))
        customers = counted.withColumn(contact_col, valid_contact).drop("holders")
    return customers


def merge_records(
    customers: DataFrame, services: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Merge records into one row per `master_customer_id`, taking each field's highest-priority non-null value.

    Survivorship favors records with more active services, since they are used for billing. Ties go to the lowest ID.
    """
    active_counts = (
        services.filter(is_active())
        .groupBy("customer_id")
        .agg(count("*").alias("active_services"))
    )
    records = (
        nullify_placeholders(
            normalize_customer_fields(customers).select(
                "customer_id", *NORMALIZED_FIELDS
            )
        )
        .join(crosswalk, "customer_id")
        .join(active_counts, "customer_id", "left")
        .fillna(0, ["active_services"])
    )
    priority_key = struct(-col("active_services"), "customer_id")
    return records.groupBy("master_customer_id").agg(
        *(
            min_by(name, when(isnotnull(name), priority_key)).alias(name)
            for name in NORMALIZED_FIELDS
        ),
        count("*").alias("record_count"),
        F.sum("active_services").alias("active_services"),
    )


def master_customer_records(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Build and store one master record per customer, along with the crosswalk from legacy IDs to master IDs."""
    lake = lake or Lakehouse.sandbox(spark)
    customers, services = read_tables(spark, data_dir, "customers", "services")
    master_ids = cluster_identities(customers).select(
        "customer_id", "master_customer_id"
    )
    crosswalk = lake.overwrite(CUSTOMER_CROSSWALK, master_ids)
    return lake.overwrite(
        MASTER_CUSTOMERS, merge_records(customers, services, crosswalk)
    )
