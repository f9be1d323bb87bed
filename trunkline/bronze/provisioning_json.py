"""Ingestion of the provisioning system's JSON Lines feed, with one order event per line.

Fields common to all feed versions are columns in the events table. Any number of additional fields are stored
in a single map column. Their types are inferred once and saved to a schema table used by `typed_events`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    map_filter,
    nullif,
    posexplode,
    size,
    transform_values,
    when,
)

from trunkline.bronze.file_drop import load_new_files
from trunkline.functions.evaluation import pushdown_barrier
from trunkline.functions.json import (
    json_integer,
    json_length,
    json_string,
    json_text,
    json_type,
    object_members,
)
from trunkline.functions.text import decode_utf8, split_lines
from trunkline.functions.time import parse_iso_time
from trunkline.operators.rows import union_all
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import cached

EVENTS = Table("bronze", "provisioning_events")
QUARANTINE = Table("bronze", "provisioning_quarantine")
SCHEMA = Table("bronze", "provisioning_schema")

# Parser for each declared field. A null result for a non-null input indicates a parse failure.
DECLARED_FIELDS = {
    "event_id": json_text,
    "order_id": json_integer,
    "service_id": json_integer,
    "order_type": json_text,
    "stage": json_text,
    "event_time": lambda value: parse_iso_time(json_string(value)),
    "resources": json_length,
}
EVENT_COLUMNS = (
    "event_id",
    "order_id",
    "service_id",
    "order_type",
    "stage",
    "event_time",
    "resource_count",
)
LINE_KEY = ("file_path", "line_no")


def explode_json_lines(files: DataFrame) -> DataFrame:
    """Explode the `file_text` of `.json` files into one row per non-blank `line`, with a 1-based `line_no`."""
    lines = posexplode(split_lines(col("file_text"))).alias("line_no", "line")
    return (
        files.filter(col("file_path").endswith(".json"))
        .select(*(name for name in files.columns if name != "file_text"), lines)
        .filter(col("line").rlike(r"\S"))
        .withColumn("line_no", col("line_no") + 1)
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each line into an event, storing undeclared fields as strings in the `other_members` map.

    A line is marked `quarantined` if it is not a complete JSON object or a declared field fails to parse.
    """
    fields = col("members")
    parse_failures = (
        fields[name].isNotNull() & isnull(name) for name in DECLARED_FIELDS
    )
    undeclared = map_filter(fields, lambda name, _: ~name.isin(*DECLARED_FIELDS))
    return (
        lines.withColumn("members", pushdown_barrier(object_members(col("line"))))
        .withColumns(
            {name: parse(fields[name]) for name, parse in DECLARED_FIELDS.items()}
        )
        .withColumn("resource_count", coalesce("resources", lit(0)))
        .select(
            *LINE_KEY,
            *EVENT_COLUMNS,
            transform_values(undeclared, lambda _, value: json_text(value)).alias(
                "other_members"
            ),
            "line",
            greatest(fields.isNull(), *parse_failures).alias("quarantined"),
        )
    )


def extract_field_types(lines: DataFrame) -> DataFrame:
    """Return one row per line and top-level `member_name` with its `json_type`. Duplicate keys use the last value."""
    fields = lines.select(
        "*", explode(object_members(col("line"))).alias("member_name", "json_type")
    )
    return fields.withColumn("json_type", json_type(col("json_type")))


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the `column_type` of each undeclared `member_name`. Mixed and nested types fall back to string."""
    json_types = collect_set(nullif("json_type", lit("null")))
    column_type = when(json_types == lit(["number"]), "double").when(
        json_types == lit(["boolean"]), "boolean"
    )
    undeclared = extract_field_types(lines).filter(
        ~col("member_name").isin(*DECLARED_FIELDS)
    )
    return undeclared.groupBy("member_name").agg(
        column_type.otherwise("string").alias("column_type")
    )


def load_provisioning_json(folder: str, lake: Lakehouse) -> DataFrame:
    """Load new `.json` files under `folder` and return the outcome of every line loaded so far.

    The schema is inferred on the first run that ingests events, using all of that run's micro-batches.
    """
    load_new_files(
        lake, "provisioning_json", folder, partial(_write_batch, lake), suffix=".json"
    )
    events = lake.read(EVENTS)
    if not lake.exists(SCHEMA) and not events.isEmpty():
        lake.overwrite(
            SCHEMA,
            infer_schema(events.filter(size("other_members") > 0).select("line")),
        )
    valid_events = events.select(
        "file_path", *EVENT_COLUMNS, lit(False).alias("quarantined")
    )
    return union_all(
        [
            valid_events,
            lake.read(QUARANTINE).select("file_path", lit(True).alias("quarantined")),
        ]
    )


def typed_events(lake: Lakehouse, fields: Sequence[str]) -> DataFrame:
    """Read events with an additional column for each of `fields`, cast according to the stored schema.

    Values that fail the cast become null. Fields first seen after schema inference default to string.
    """
    types = (
        dict(lake.read(SCHEMA).filter(col("member_name").isin(*fields)).collect())
        if lake.exists(SCHEMA)
        else {}
    )
    columns = (
        col("other_members")[name].try_cast(types.get(name, "string")).alias(name)
        for name in fields
    )
    return lake.read(EVENTS).select(*LINE_KEY, *EVENT_COLUMNS, *columns)


def _write_batch(lake: Lakehouse, files: DataFrame, batch_id: int) -> None:
    text_files = files.select(
        "file_path", decode_utf8(col("file_bytes")).alias("file_text")
    )
    with cached(decode_lines(explode_json_lines(text_files))) as events:
        is_quarantined = col("quarantined")
        lake.append_batch(
            EVENTS,
            events.filter(~is_quarantined).drop(is_quarantined),
            batch_id,
            LINE_KEY,
        )
        lake.append_batch(
            QUARANTINE,
            events.filter(is_quarantined).select(*LINE_KEY, "line"),
            batch_id,
            LINE_KEY,
        )


def schema_drift(files: DataFrame) -> DataFrame:
    """Compute record and file counts and first and last seen times per field and JSON type, flagging conflicts."""
    field_stats = (
        extract_field_types(explode_json_lines(files))
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("member_name")
    )
    return field_stats.withColumn("type_conflict", non_null_type_count > 1)


def provisioning_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the provisioning JSON feed, flagging fields with conflicting types."""
    return schema_drift(read_table(spark, data_dir, "provisioning_files"))
