"""Streaming readers for message brokers and directories, returning raw messages or parsed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull

from trunkline.functions.evaluation import pushdown_barrier

MESSAGE_SCHEMA = (
    "partition_id int, sequence_number long, enqueued_time timestamp, body binary"
)
# The fields that streaming jobs read from new tickets and from service change data capture (CDC) records.
TICKET_SCHEMA = "ticket_id long, service_id long, created_date timestamp"
CHANGE_SCHEMA = (
    "change_id long, service_id long, change_type string, changed_at timestamp, customer_id long, circuit_id long,"
    " product_code string, service_status string, service_price decimal(12,2), revenue decimal(12,2),"
    " start_date date, end_date date"
)

# The offset, enqueue timestamp and payload column names used by each broker's Spark connector.
BROKER_COLUMNS = {
    "kafka": ("offset", "timestamp", "value"),
    "eventhubs": ("sequenceNumber", "enqueuedTime", "body"),
}


def open_feed(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream raw messages from a broker (its connector must be installed) or from capture files in any format."""
    reader = spark.readStream.format(source_format).options(**options)
    if source_format in BROKER_COLUMNS:
        return normalize_broker_columns(reader.load(), source_format)
    return reader.schema(MESSAGE_SCHEMA).load()


def open_row_feed(
    spark: SparkSession, source_format: str, options: Mapping[str, str], schema: str
) -> DataFrame:
    """Stream rows with the given schema from JSON broker messages or from files in any format."""
    if source_format in BROKER_COLUMNS:
        return parse_json_messages(open_feed(spark, source_format, options), schema)
    return (
        spark.readStream.format(source_format).options(**options).schema(schema).load()
    )


def parse_json_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Parse non-null message bodies as JSON. A malformed message fails the stream to prevent silent data loss."""
    parsed_body = from_json(
        col("body").cast("string"), schema, {"mode": "FAILFAST", "timeZone": "UTC"}
    )
    return (
        messages.filter(isnotnull("body"))
        .select(pushdown_barrier(parsed_body).alias("row"))
        .select("row.*")
    )


def normalize_broker_columns(records: DataFrame, broker: str) -> DataFrame:
    """Map a connector's columns to `MESSAGE_SCHEMA`. Offsets are unique only within a broker partition."""
    offset_col, timestamp_col, payload_col = BROKER_COLUMNS[broker]
    return records.select(
        col("partition").cast("int").alias("partition_id"),
        col(offset_col).cast("long").alias("sequence_number"),
        col(timestamp_col).alias("enqueued_time"),
        col(payload_col).alias("body"),
    )
