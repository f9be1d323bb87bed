"""Match streaming tickets to critical alarms raised around the same time on their service's network element.

A stream-stream join would emit every ticket-alarm pair, and a failing hub produces large volumes of both.
Instead, both are appended to a state table that is pruned periodically. Alarm counts per ticket are then
recomputed from running sums, for the elements and time ranges that each micro-batch affects.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trunkline.functions.alarms import (
    CLOCK_TOLERANCE,
    is_critical,
    is_within_clock_tolerance,
    named_element,
)
from trunkline.functions.time import MINUTE
from trunkline.operators.intervals import count_events_in_intervals
from trunkline.operators.rows import union_all
from trunkline.operators.skew import skew_join
from trunkline.silver.services import with_ticket_element
from trunkline.sources.database import TableSource
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import BATCH_ID, Lakehouse, Table
from trunkline.storage.scratch import cached
from trunkline.streaming.lateness import store_late_rows
from trunkline.streaming.live_table import LiveTable
from trunkline.streaming.replay import ReplaySource, replay
from trunkline.streaming.runner import start_stream
from trunkline.streaming.state import get_allowed_lateness_micros

MATCHES = LiveTable(Table("gold", "ticket_alarm_matches"), key=("ticket_id",))
MATCH_STATE = Table("silver", "ticket_match_state")
BEFORE_TICKET = 60 * MINUTE
AFTER_TICKET = 15 * MINUTE
BATCHES_PER_PRUNING = 50


def start_ticket_matching(
    tickets: DataFrame,
    alarms: DataFrame,
    tables: TableSource,
    lake: Lakehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that updates the matches. Each input is in its own arrival order, and either may lag."""
    ticket_events = tickets.filter(isnotnull("created_date")).select(
        "ticket_id",
        "service_id",
        *(unix_micros("created_date").alias(name) for name in ("time", "arrival"))
    )
    critical_alarms = alarms.filter(is_critical() & is_within_clock_tolerance()).select(
        named_element().alias("element_id"),
        unix_micros("event_time").alias("time"),
        unix_micros("ingestion_time").alias("arrival"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Prune before appending and skip it on retry: the cutoff must only use arrivals that are already matched.
        if (
            batch_id > 0
            and batch_id % BATCHES_PER_PRUNING == 0
            and not lake.has_batch(MATCH_STATE, batch_id)
        ):
            lake.overwrite(
                MATCH_STATE,
                _evict_expired_state(lake.read(MATCH_STATE)),
                last_batch=batch_id,
            )
        with cached(batch_df):
            for name, condition in {
                "matched_tickets": _is_ticket(),
                "matched_alarms": ~_is_ticket(),
            }.items():
                store_late_rows(
                    lake, name, batch_df.filter(condition), col("arrival"), batch_id
                )
            lake.append_batch(
                MATCH_STATE, _resolve_element_ids(batch_df, tables), batch_id
            )
        with cached(
            _get_affected_rows(lake.read(MATCH_STATE), batch_id)
        ) as affected_rows:
            MATCHES.apply(lake, _match_tickets_to_alarms(affected_rows), batch_id)

    return start_stream(
        union_all([ticket_events, critical_alarms]),
        lake,
        "ticket_matches",
        write_batch,
        interval,
    )


def _is_ticket() -> Column:
    return isnotnull("ticket_id")


def _resolve_element_ids(batch_df: DataFrame, tables: TableSource) -> DataFrame:
    tickets = batch_df.filter(_is_ticket()).drop("element_id")
    resolved_tickets = with_ticket_element(
        tickets, tables.read("services"), tables.read("circuits")
    ).drop("service_id")
    alarm_counts = (
        batch_df.filter(~_is_ticket())
        .groupBy("element_id", "time")
        .agg(count("*").alias("weight"), F.max("arrival").alias("arrival"))
    )
    return union_all([resolved_tickets, alarm_counts]).filter(isnotnull("element_id"))


def _evict_expired_state(state_df: DataFrame) -> DataFrame:
    """Drop tickets that no future alarm can match, and alarms that no remaining or future ticket can match."""
    max_ticket_arrival, max_alarm_arrival = state_df.agg(
        F.max(when(_is_ticket(), col("arrival"))),
        F.max(when(~_is_ticket(), col("arrival"))),
    ).first()
    if max_ticket_arrival is None or max_alarm_arrival is None:
        return state_df
    ticket_cutoff = min(
        max_ticket_arrival, max_alarm_arrival - CLOCK_TOLERANCE - AFTER_TICKET
    )
    ticket_cutoff -= get_allowed_lateness_micros(state_df.sparkSession)
    cutoff = when(_is_ticket(), ticket_cutoff).otherwise(ticket_cutoff - BEFORE_TICKET)
    return state_df.filter(col("time") >= cutoff)


def _get_affected_rows(state_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the tickets whose alarm count the batch may change, and all alarms in their match windows."""
    time_ranges = (
        state_df.filter(col(BATCH_ID) == batch_id)
        .groupBy("element_id")
        .agg(
            (F.min("time") - AFTER_TICKET).alias("first_ticket"),
            (F.max("time") + BEFORE_TICKET).alias("last_ticket"),
        )
    )
    time = col("time")
    start = col("first_ticket")
    end = col("last_ticket")
    is_alarm_in_window = ~_is_ticket() & time.between(
        start - BEFORE_TICKET, end + AFTER_TICKET
    )
    candidate_rows = skew_join(
        state_df,
        time_ranges,
        "element_id",
        spread_by=["time", "ticket_id"],
        how="inner",
    )
    return candidate_rows.filter(time.between(start, end) | is_alarm_in_window).select(
        "ticket_id", "element_id", "time", "weight"
    )


def _match_tickets_to_alarms(df: DataFrame) -> DataFrame:
    ticket_windows = df.filter(_is_ticket()).withColumns(
        {"start": col("time") - BEFORE_TICKET, "end": col("time") + AFTER_TICKET}
    )
    return count_events_in_intervals(
        ticket_windows, df.filter(~_is_ticket()), "element_id", "ticket_id"
    ).select(
        "ticket_id",
        "element_id",
        col("events").alias("alarm_rows"),
        timestamp_micros("first_time").alias("first_alarm_time"),
        timestamp_micros("last_time").alias("last_alarm_time"),
    )


def stream_ticket_alarm_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ticket and alarm streams together, and return the tickets with matching critical alarms."""
    lake = Lakehouse.sandbox(spark)
    tables = Exports(spark, data_dir)
    replay(
        partial(start_ticket_matching, tables=tables, lake=lake),
        ReplaySource(
            tables.read("trouble_tickets").drop("ticket_text"), "created_date"
        ),
        ReplaySource(
            tables.read("network_events").drop("details", "alarm_id"), "ingestion_time"
        ),
    )
    return MATCHES.read(lake)
