"""Long-running streaming jobs that consume a deployment's feeds."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trunkline.bronze.alarms import ALARM_COLUMNS, decode_messages, feed_lease
from trunkline.bronze.snapshots import StoredSnapshots
from trunkline.gold.incremental import start_metric_updates
from trunkline.plans.deployment import Deployment
from trunkline.sources.database import TableSource
from trunkline.streaming.bursts import start_burst_detection
from trunkline.streaming.deduplication import start_deduplication
from trunkline.streaming.enrichment import start_enrichment
from trunkline.streaming.health_alerts import start_health_alerts
from trunkline.streaming.hourly_counts import start_hourly_counts
from trunkline.streaming.open_alarms import start_open_alarms
from trunkline.streaming.replica import start_replication
from trunkline.streaming.ticket_matches import start_ticket_matching


class LiveJob(NamedTuple):
    """A job's start function, plus factories for the arguments it takes before the lakehouse and trigger interval."""

    start: Callable[..., StreamingQuery]
    inputs: Sequence[Callable[[Deployment, SparkSession], DataFrame | TableSource]]


def _read_alarm_stream(deployment: Deployment, spark: SparkSession) -> DataFrame:
    return decode_messages(deployment.alarm_feed(spark)).select(*ALARM_COLUMNS)


def _get_snapshot_source(deployment: Deployment, spark: SparkSession) -> TableSource:
    """Return the bronze snapshots as a table source, to avoid querying the source database on every micro-batch."""
    return StoredSnapshots(deployment.lakehouse(spark))


LIVE_JOBS = {
    "ingestion": LiveJob(start_metric_updates, [Deployment.alarm_feed]),
    "enrichment": LiveJob(
        start_enrichment, [Deployment.alarm_feed, _get_snapshot_source]
    ),
    "health-alerts": LiveJob(
        start_health_alerts, [Deployment.alarm_feed, _get_snapshot_source]
    ),
    "deduplication": LiveJob(start_deduplication, [_read_alarm_stream]),
    "hourly-counts": LiveJob(start_hourly_counts, [_read_alarm_stream]),
    "open-alarms": LiveJob(start_open_alarms, [_read_alarm_stream]),
    "bursts": LiveJob(start_burst_detection, [_read_alarm_stream]),
    "ticket-matches": LiveJob(
        start_ticket_matching,
        [Deployment.ticket_feed, _read_alarm_stream, _get_snapshot_source],
    ),
    "service-replica": LiveJob(
        start_replication, [Deployment.change_feed, _get_snapshot_source]
    ),
}


def serve(
    spark: SparkSession,
    deployment: Deployment,
    job_names: Iterable[str],
    interval: str | None,
) -> None:
    """Run the named jobs until all terminate. If one fails, stop the others and propagate its exception."""
    lake, queries = deployment.lakehouse(spark), []
    with ExitStack() as stack:
        for job_name in job_names:
            if job_name == "ingestion":
                stack.enter_context(feed_lease(lake))
            start, input_factories = LIVE_JOBS[job_name]
            queries.append(
                start(
                    *(factory(deployment, spark) for factory in input_factories),
                    lake,
                    interval
                )
            )
            stack.callback(queries[-1].stop)
        _await_all(queries)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]
