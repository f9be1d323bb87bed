"""Intermediate results stored in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trunkline.storage.control_files import qualify_path, resolve_hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trunkline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared root. It is deleted when the application exits."""
    folder = qualify_path(
        spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    Uses Parquet rather than `checkpoint()`, so downstream steps get column and partition pruning
    and the optimizer sees the actual size when choosing a join strategy.
    """
    return _materialize(
        rows, create_scratch_folder(rows.sparkSession, "step"), *partition_by
    )


class IterationState:
    """The materialized state of an iterative job. Only the latest iteration is retained, to limit disk usage."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous iteration's folder."""
        folder = create_scratch_folder(rows.sparkSession, "iteration")
        materialized_df = _materialize(rows, folder)
        if self._folder:
            file_system, previous_path = resolve_hadoop_path(
                rows.sparkSession, self._folder
            )
            file_system.delete(previous_path, True)
        self._folder = folder
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize(rows: DataFrame, empty_folder: str, *partition_by: str) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
