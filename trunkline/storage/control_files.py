"""Helpers for small control files on any Hadoop-compatible file system."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, as required by executors and the catalog."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON object at `path`, or return None if the file is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON object to `path`, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def write_progress(
    spark: SparkSession, folder: str, batch_id: int, value: Any = None
) -> None:
    """Record a completed micro-batch, alternating between two files so a crash cannot corrupt the previous record."""
    write_json(
        spark, f"{folder}/{batch_id % 2}", {"batch_id": batch_id, "value": value}
    )


def read_progress(spark: SparkSession, folder: str) -> dict[int, Any]:
    """Return the values recorded for the last two micro-batches, keyed by batch ID."""
    records = (read_json(spark, f"{folder}/{slot}") for slot in range(2))
    return {record["batch_id"]: record["value"] for record in records if record}
