"""Late data handling for streams that depend on arrival order."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from trunkline.operators.rows import union_all
from trunkline.storage.control_files import read_progress, write_progress
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import cached
from trunkline.streaming.runner import start_stream
from trunkline.streaming.state import get_allowed_lateness_micros


class MicroBatch(NamedTuple):
    """A micro-batch's input alarms, its updated aggregate rows, and the latest arrival time so far in microseconds."""

    number: int
    alarms: DataFrame
    updates: DataFrame
    newest_arrival: int | None


def get_late_rows_table(stream_name: str) -> Table:
    """Return the table for a stream's late rows. It is not created until the first late row arrives."""
    return Table("silver", f"{stream_name}_late_rows")


def store_late_rows(
    lake: Lakehouse, stream_name: str, df: DataFrame, arrival: Column, batch_id: int
) -> int | None:
    """Store rows that lag earlier batches by more than the allowed lateness, and return the latest arrival time.

    The state for a late row may already have expired, so the stream's results may not reflect it.
    """
    progress_path = f"{lake.checkpoint_folder(stream_name)}_arrivals"
    previous_max_arrival = lit(
        read_progress(lake.spark, progress_path).get(batch_id - 1)
    ).cast("long")
    is_late = arrival < previous_max_arrival - get_allowed_lateness_micros(lake.spark)
    late_count, max_arrival = df.agg(
        count_if(is_late), greatest(F.max(arrival), previous_max_arrival)
    ).first()
    if late_count:
        lake.append_batch(
            get_late_rows_table(stream_name), df.filter(is_late), batch_id
        )
    write_progress(lake.spark, progress_path, batch_id, max_arrival)
    return max_arrival


def start_aggregation(
    alarms: DataFrame,
    aggregated_df: DataFrame,
    lake: Lakehouse,
    stream_name: str,
    write_batch: Callable[[Lakehouse, MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a watermarked aggregation, unioned with its input `alarms` so that none are silently dropped."""
    streams = {"alarm": alarms, "update": aggregated_df}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            input_df, updates_df = (
                batch_df.filter(isnotnull(tag)).select(f"{tag}.*") for tag in streams
            )
            max_arrival = store_late_rows(
                lake, stream_name, input_df, unix_micros("ingestion_time"), batch_id
            )
            write_batch(lake, MicroBatch(batch_id, input_df, updates_df, max_arrival))

    combined_df = union_all(
        df.select(struct("*").alias(tag)) for tag, df in streams.items()
    )
    return start_stream(
        combined_df, lake, stream_name, process_batch, interval, "update"
    )
