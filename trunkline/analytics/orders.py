"""Provisioning order outcomes from the JSON and XML feeds, reconciled against billing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from trunkline.bronze.provisioning_json import decode_lines, explode_json_lines
from trunkline.bronze.provisioning_xml import decode_documents
from trunkline.functions.services import is_active
from trunkline.functions.time import SECOND, micros_between
from trunkline.operators.rows import first_per_key, union_all
from trunkline.sources.exports import read_table, read_tables

# Service status after a completed order, by order type. Other order types leave the status unchanged.
STATUS_AFTER_ORDER = {
    "ACTIVATE": "ACTIVE",
    "SUSPEND": "SUSPENDED",
    "DISCONNECT": "TERMINATED",
}


def order_events(files: DataFrame) -> DataFrame:
    """Union the events from the JSON and XML feeds, excluding quarantined records."""
    events = union_all(
        [decode_lines(explode_json_lines(files)), decode_documents(files)]
    )
    return events.filter(~col("quarantined"))


def order_outcomes(events: DataFrame) -> DataFrame:
    """Return each order's received time, finish time and outcome. FAILED takes precedence over COMPLETED on a tie.

    Only earliest timestamps and distinct IDs are used, so duplicate events do not affect the result.
    """

    def min_event_time(*stages: str) -> Column:
        return F.min(when(col("stage").isin(*stages), col("event_time")))

    received_at = min_event_time("RECEIVED")
    finished_at = min_event_time("COMPLETED", "FAILED")
    outcome = when(finished_at.isNull(), "OPEN").when(
        min_event_time("FAILED") == finished_at, "FAILED"
    )
    return (
        events.filter(isnotnull("order_id") & isnotnull("event_time"))
        .groupBy("order_id")
        .agg(
            received_at.alias("received_at"),
            finished_at.alias("finished_at"),
            outcome.otherwise("COMPLETED").alias("outcome"),
            (micros_between(received_at, finished_at) / SECOND).alias("lead_seconds"),
            count_distinct("event_id").alias("event_count"),
        )
    )


def provisioned_statuses(events: DataFrame) -> DataFrame:
    """Return each service's `provisioned_status` from the latest completed order that sets a status."""
    status = coalesce(
        *(
            when(col("order_type") == key, value)
            for key, value in STATUS_AFTER_ORDER.items()
        )
    )
    completions = events.filter(col("stage") == "COMPLETED").select(
        "service_id",
        status.alias("provisioned_status"),
        "order_id",
        col("event_time").alias("completed_at"),
    )
    latest_first = [desc("completed_at"), desc("order_id"), asc("provisioned_status")]
    return first_per_key(completions.dropna(), ["service_id"], latest_first)


def billing_mismatches(provisioned: DataFrame, services: DataFrame) -> DataFrame:
    """Find provisioned services that are missing from billing or differ in status, and classify each mismatch."""
    billed = services.select(
        "service_id",
        "customer_id",
        "service_status",
        "service_price",
        lit(True).alias("known"),
    )
    mismatch_type = (
        when(isnull("known"), "UNKNOWN_SERVICE")
        .when(col("provisioned_status") == "ACTIVE", "NOT_BILLED")
        .when(is_active(), "BILLED_WHILE_OFF")
        .otherwise("WRONG_STATUS")
    )
    return (
        provisioned.join(billed, "service_id", "left")
        .filter(~col("service_status").eqNullSafe(col("provisioned_status")))
        .select(
            "service_id",
            "customer_id",
            mismatch_type.alias("finding"),
            "service_status",
            "provisioned_status",
            "order_id",
            "completed_at",
            "service_price",
        )
    )


def provisioning_order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provisioning order's outcome and lead time from the combined JSON and XML feeds."""
    return order_outcomes(
        order_events(read_table(spark, data_dir, "provisioning_files"))
    )


def provisioning_billing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that are active but not billed, or deactivated but still billed."""
    files, services = read_tables(spark, data_dir, "provisioning_files", "services")
    return billing_mismatches(provisioned_statuses(order_events(files)), services)
