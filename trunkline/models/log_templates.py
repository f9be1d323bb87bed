"""Mine message templates from device logs without predefined formats.

Tokens containing digits are first masked with wildcards, reducing billions of lines to a few patterns (shapes).
A token is then treated as a parameter if many shapes differ only at its position, as with user or host names.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    split_part,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from trunkline.defaults import RUN_TIME
from trunkline.functions.checksums import row_fingerprint
from trunkline.operators.skew import skew_join
from trunkline.silver.syslog import extract_entries
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

WILDCARD = "<*>"
# Tokens with fewer distinct values, such as "up" and "down", produce separate templates.
MIN_PARAMETER_VALUES = 5
RARE_SHARE = 0.005
NEW_TEMPLATE_WINDOW = timedelta(days=7)

_WORD_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"
_SOURCE_COLUMNS = ("program", "log_level")
_SHAPE_COLUMNS = (*_SOURCE_COLUMNS, "shape")


def mine_templates(entries: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per template with its frequency, first and last occurrence, an example, and rare/new flags.

    Continuation lines get separate templates with null program and level, since the same stack frame
    can follow any message. `device_count` is approximate.
    """
    shapes = materialize(_count_shapes(entries))
    parameter_positions = coalesce("parameters", array())

    def mask_parameter(token: Column, position: Column) -> Column:
        return when(array_contains(parameter_positions, position), WILDCARD).otherwise(
            token
        )

    templates = (
        shapes.join(_find_parameter_positions(shapes), "shape_id", "left")
        .groupBy(
            *_SOURCE_COLUMNS,
            array_join(transform(split("shape", " "), mask_parameter), " ").alias(
                "template"
            )
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("device_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
    line_share = col("line_count") / shapes.agg(F.sum("line_count")).scalar()
    return templates.select(
        lower(F.hex(row_fingerprint([*_SOURCE_COLUMNS, "template"]))).alias(
            "template_id"
        ),
        "*",
        line_share.alias("line_share"),
        (line_share < RARE_SHARE).alias("is_rare"),
        (col("first_seen") >= lit(run_time - NEW_TEMPLATE_WINDOW)).alias("is_new"),
    )


def _count_shapes(entries: DataFrame) -> DataFrame:
    line = col("line")
    is_first_line = col("index") == 0
    shape = regexp_replace(
        trim(regexp_replace(line, r"\s+", " ")), _WORD_WITH_DIGIT, WILDCARD
    )
    return (
        entries.select("*", posexplode(split("message", "\n")).alias("index", "line"))
        .groupBy(
            *(when(is_first_line, col(name)).alias(name) for name in _SOURCE_COLUMNS),
            shape.alias("shape")
        )
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(split_part("file_path", lit("/"), lit(2))).alias("devices"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min(line).alias("example"),
        )
        .withColumn("shape_id", unhex(md5(to_json(struct(*_SHAPE_COLUMNS)))))
    )


def _find_parameter_positions(shapes: DataFrame) -> DataFrame:
    """Return, per `shape_id`, the positions where at least `MIN_PARAMETER_VALUES` otherwise identical shapes differ.

    A token's context is the XOR of all other token hashes. Grouping by context avoids pairwise comparison.
    """
    token_hashes = transform(
        split("shape", " "), lambda token, position: xxhash64(position, token)
    )
    shape_hash = aggregate(
        "hashes", row_fingerprint(_SOURCE_COLUMNS), lambda acc, x: acc.bitwiseXOR(x)
    )
    token_contexts = (
        shapes.withColumn("hashes", token_hashes)
        .filter(size("hashes") > 1)
        .withColumn("whole", shape_hash)
        .select("shape_id", "whole", posexplode("hashes").alias("position", "hash"))
        .select(
            "shape_id",
            "position",
            col("whole").bitwiseXOR(col("hash")).alias("context"),
        )
    )
    frequent_contexts = (
        token_contexts.groupBy("context")
        .count()
        .filter(col("count") >= MIN_PARAMETER_VALUES)
    )
    parameters = skew_join(
        token_contexts,
        materialize(frequent_contexts),
        "context",
        spread_by="shape_id",
        how="left_semi",
    )
    return parameters.groupBy("shape_id").agg(
        collect_list("position").alias("parameters")
    )


def syslog_template_mining(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Mine message templates from raw device logs and flag those that are rare or new."""
    return mine_templates(
        extract_entries(read_table(spark, data_dir, "device_files")), run_time
    )
