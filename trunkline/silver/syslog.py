"""Parsing of device syslog files into structured log entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)

from trunkline.functions.text import decode_utf8, split_lines
from trunkline.sources.exports import read_table

# Matches the header that starts a log entry: "TIME LEVEL PROGRAM: ".
_HEADER_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) [A-Z]+ [a-z]+: "


def extract_entries(files: DataFrame) -> DataFrame:
    """Parse the files under `syslog/` into one row per log entry.

    Lines without a header are appended to the previous message. Empty lines and lines before the first header
    are dropped. Each file is parsed within a single row, which avoids a shuffle.
    """
    lines = col("lines")
    header_line_nos = col("heads")

    def get_header_line_no(line: Column, index: Column) -> Column:
        return when(
            regexp_extract(line, _HEADER_PATTERN, 1).try_cast("timestamp").isNotNull(),
            index + 1,
        )

    def parse_entry(line_no: Column, index: Column) -> Column:
        next_line_no = coalesce(get(header_line_nos, index + 1), size(lines) + 1)
        entry_lines = array_remove(F.slice(lines, line_no, next_line_no - line_no), "")
        return struct(
            line_no.alias("line_no"),
            split(array_join(entry_lines, "\n"), " ", 4).alias("fields"),
        )

    timestamp, level, program, message = (col("fields")[index] for index in range(4))
    return (
        files.filter(col("file_path").startswith("syslog/"))
        .select("file_path", split_lines(decode_utf8(col("file_bytes"))).alias("lines"))
        .withColumn("heads", array_compact(transform(lines, get_header_line_no)))
        .select("file_path", inline(transform(header_line_nos, parse_entry)))
        .select(
            "file_path",
            "line_no",
            timestamp.cast("timestamp").alias("logged_at"),
            level.alias("log_level"),
            rtrim(program, lit(":")).alias("program"),
            message.alias("message"),
        )
    )


def syslog_event_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw device logs into entries with a timestamp, log level, program and multi-line message."""
    return extract_entries(read_table(spark, data_dir, "device_files"))
