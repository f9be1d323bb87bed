"""Replay historical data through a streaming job to backfill its tables or test a change before deployment."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from trunkline.operators.rows import union_all
from trunkline.storage.control_files import resolve_hadoop_path
from trunkline.storage.scratch import create_scratch_folder

DEFAULT_BATCHES = 3
_CHUNK_COLUMN = "instalment"


class ReplaySource(NamedTuple):
    """Historical rows and the numeric or timestamp column that defines their arrival order."""

    rows: DataFrame
    arrival: str

    def position(self) -> Column:
        """Return the arrival column cast to double."""
        return col(self.arrival).cast("double")


class Replay:
    """Streams historical sources in consecutive chunks, splitting all sources at the same arrival positions.

    Each value in `cuts` is a chunk's inclusive upper bound. By default there are `batches` chunks of similar size.
    """

    def __init__(
        self,
        sources: Sequence[ReplaySource],
        batches: int = DEFAULT_BATCHES,
        cuts: Sequence[float] = (),
    ):
        self.spark = sources[0].rows.sparkSession
        positions = union_all(
            source.rows.select(source.position().alias("at")) for source in sources
        )
        cuts = cuts or positions.approxQuantile(
            "at", [i / batches for i in range(1, batches)], 0.01
        )
        self.instalments = range(len(cuts) + 1)
        self._folders = [self._stage(source, cuts) for source in sources]
        self.streams = [
            self.spark.readStream.schema(source.rows.schema)
            .option("recursiveFileLookup", "true")
            .parquet(f"{folder}/released")
            for source, folder in zip(sources, self._folders, strict=True)
        ]

    def release(self, chunk_id: int) -> None:
        """Move a staged chunk into each stream's input folder, making all of its files visible at once."""
        for folder in self._folders:
            file_system, staged_path = resolve_hadoop_path(
                self.spark, f"{folder}/waiting/{_CHUNK_COLUMN}={chunk_id}"
            )
            _, released_path = resolve_hadoop_path(
                self.spark, f"{folder}/released/{chunk_id}"
            )
            if file_system.exists(staged_path) and not file_system.rename(
                staged_path, released_path
            ):
                raise OSError(f"could not release {staged_path}")

    def _stage(self, source: ReplaySource, cuts: Sequence[float]) -> str:
        folder = create_scratch_folder(self.spark, "replay")
        chunk_id = sum(
            (when(source.position() > boundary, 1).otherwise(0) for boundary in cuts),
            lit(0),
        )
        source.rows.withColumn(_CHUNK_COLUMN, chunk_id).write.parquet(
            f"{folder}/waiting", partitionBy=_CHUNK_COLUMN
        )
        # Write an empty file so that even an empty source triggers one batch, in which the job creates its tables.
        source.rows.limit(0).write.parquet(f"{folder}/released/start")
        return folder


def replay(
    start_query: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Start a streaming query, feed it the sources in arrival order, then stop it.

    `start_query` takes one stream per source and an `interval` keyword argument.
    """
    replayer = Replay(sources, batches)
    first_chunk, *remaining_chunks = replayer.instalments
    replayer.release(first_chunk)
    query = start_query(*replayer.streams, interval="0 seconds")
    try:
        query.processAllAvailable()
        for chunk_id in remaining_chunks:
            replayer.release(chunk_id)
            query.processAllAvailable()
    finally:
        query.stop()
