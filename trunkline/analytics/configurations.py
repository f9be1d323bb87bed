"""Device configuration drift between consecutive backups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    isnotnull,
    lit,
    size,
    split,
    split_part,
    transform,
    trim,
)

from trunkline.functions.text import decode_utf8
from trunkline.operators.ordered import previous, running
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import materialize

_BACKUP_PATH = r"^config/[^/]+/[^/]+\z"
_COMMENT_MARK = "!"


def parse_config_lines(content: Column) -> Column:
    """Return the distinct, trimmed lines of a backup, excluding blank lines and comments."""
    lines = transform(
        split(decode_utf8(content), "\n"), lambda line: trim(line, lit(" \t\r"))
    )
    return array_distinct(
        F.filter(lines, lambda line: (line != "") & ~line.startswith(_COMMENT_MARK))
    )


def diff_backups(files: DataFrame) -> DataFrame:
    """Count lines added and removed between consecutive backups under `config/EQUIPMENT/`. The first yields no row."""
    backups = files.filter(
        col("file_path").startswith("config/") & col("file_path").rlike(_BACKUP_PATH)
    ).select(
        "file_path",
        split_part("file_path", lit("/"), lit(2)).alias("equipment_id"),
        "modified_at",
        parse_config_lines(col("file_bytes")).alias("settings"),
    )
    order_by = ["modified_at", "file_path"]
    with_previous = running(
        materialize(backups),
        ["equipment_id"],
        order_by,
        before=previous(*order_by, "settings"),
    )
    return with_previous.filter(isnotnull("before")).select(
        "file_path",
        "equipment_id",
        "modified_at",
        col("before.file_path").alias("previous_path"),
        size(array_except("settings", "before.settings")).alias("lines_added"),
        size(array_except("before.settings", "settings")).alias("lines_removed"),
    )


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each device's configuration changed from one backup to the next."""
    return diff_backups(read_table(spark, data_dir, "device_files"))
