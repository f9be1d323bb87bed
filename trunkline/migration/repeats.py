"""Detect duplicate tickets and conflicting element records in source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from trunkline.functions.time import HOUR, SECOND, micros_between
from trunkline.operators.ordered import previous, running
from trunkline.silver.inventory import RECORD_COLUMNS
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

DUPLICATE_TICKET_WINDOW = HOUR


def find_duplicate_tickets(
    tickets: DataFrame, window: int = DUPLICATE_TICKET_WINDOW
) -> DataFrame:
    """Return tickets with the same customer, service and full text as one created at most `window` earlier.

    Tickets with no customer, date or text are ignored. Only text hashes are shuffled.
    """
    eligible_tickets = tickets.dropna(subset=["customer_id", "created_date"]).filter(
        col("ticket_text") != ""
    )
    digest = unhex(sha2("ticket_text", 256)).alias("digest")
    order_by = ["created_date", "ticket_id"]
    hashed = materialize(
        eligible_tickets.select("customer_id", "service_id", digest, *order_by)
    )
    gap_micros = micros_between("before.created_date", "created_date")
    return (
        running(
            hashed,
            ["customer_id", "service_id", "digest"],
            order_by,
            before=previous(*order_by),
        )
        .filter(gap_micros <= window)
        .select(
            "ticket_id",
            col("before.ticket_id").alias("repeated_ticket_id"),
            "customer_id",
            "service_id",
            (gap_micros / SECOND).alias("gap_seconds"),
        )
    )


def find_register_conflicts(register: DataFrame) -> DataFrame:
    """Return elements with conflicting records and their `conflicting_columns`. Null counts as a distinct value.

    `is_undecided` is true if the records tied for the latest update also conflict, which requires manual review.
    """

    def has_conflict(name: str) -> Column:
        return F.min(struct(name)) != F.max(struct(name))

    record = struct(*RECORD_COLUMNS).alias("record")
    min_latest_record = F.min(
        struct(isnull("updated_at"), -unix_micros("updated_at"), record)
    )["record"]
    max_latest_record = F.max(struct("updated_at", record))["record"]
    return (
        register.filter(isnotnull("element_id"))
        .groupBy("element_id")
        .agg(
            count("*").alias("record_count"),
            concat_ws(
                ",", *(when(has_conflict(name), name) for name in RECORD_COLUMNS)
            ).alias("conflicting_columns"),
            F.max("updated_at").alias("last_edited"),
            (min_latest_record != max_latest_record).alias("is_undecided"),
        )
        .filter(col("conflicting_columns") != "")
    )


def duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickets resubmitted under a new ID, which inflate customer health and churn metrics."""
    return find_duplicate_tickets(read_table(spark, data_dir, "trouble_tickets"))


def element_register_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List elements with source record conflicts that the inventory resolves silently."""
    return find_register_conflicts(read_table(spark, data_dir, "network_elements"))
