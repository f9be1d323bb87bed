"""Tests that streaming jobs produce the same final rows regardless of batch boundaries and restarts."""

import random
from functools import partial

import pytest

from tests.support import (
    CrashingLakehouse,
    assert_same_rows,
    at,
    create_df,
    session_settings,
    run_duckdb_query,
    collect_tuples,
    write_exports,
)
from trunkline.bronze.alarms import ALARMS, decode_messages, start_alarm_ingestion
from trunkline.definitions import load_definition
from trunkline.functions.alarms import is_within_clock_tolerance
from trunkline.gold.incremental import seed_metrics, start_metric_updates
from trunkline.gold.network import NETWORK_METRICS
from trunkline.silver.alarms import enrich_alarms
from trunkline.silver.inventory import get_inventory_elements
from trunkline.sources.exports import Exports
from trunkline.storage.lakehouse import Table
from trunkline.streaming import ticket_matches
from trunkline.streaming.bursts import BURSTS, start_burst_detection
from trunkline.streaming.deduplication import (
    read_deduplicated_alarms,
    start_deduplication,
)
from trunkline.streaming.enrichment import LIVE_ALARMS, start_enrichment
from trunkline.streaming.health_alerts import HEALTH_ALERTS, start_health_alerts
from trunkline.streaming.hourly_counts import (
    HOURLY_COUNTS,
    UNTIMELY_ALARMS,
    start_hourly_counts,
)
from trunkline.streaming.lateness import get_late_rows_table
from trunkline.streaming.live_table import LiveTable
from trunkline.streaming.open_alarms import OPEN_ALARMS, start_open_alarms
from trunkline.streaming.partitioned_feed import (
    ENRICHED_BROKER_ALARMS,
    find_gaps,
    land_deliveries,
    start_partitioned_ingestion,
)
from trunkline.streaming.replay import ReplaySource, Replay
from trunkline.streaming.replica import REPLICA, start_replication
from trunkline.streaming.runner import STREAM_DEFAULTS
from trunkline.streaming.state import ALLOWED_LATENESS_SETTING


@pytest.fixture(scope="module")
def borderline(spark, tmp_path_factory):
    """Generate 12 days of alarms and tickets at coarse time intervals so that many fall exactly on a boundary."""
    rng = random.Random(11)
    clock_skews_minutes = [0, 0, 0, 15, -60, 24 * 60, -24 * 60, 10**6, -(10**7)]

    def make_alarm():
        hours = 12 * rng.randrange(24)
        jitter_us = rng.choice([0, 0, 0, 1, -1])
        return (
            rng.choice([None, "flood", *(f"a{rng.randrange(90)}" for _ in range(4))]),
            rng.choice(["CRITICAL", "CRITICAL", "MINOR", "CLEARED", None]),
            rng.choice(
                ["LINK_DOWN", "AUTH_FAILURE", f"TYPE_{rng.randrange(30)}", None]
            ),
            rng.choice(["1", "1", "1", "1", "2", "01", None]),
            (
                at(
                    hours=hours,
                    minutes=rng.choice(clock_skews_minutes),
                    microseconds=jitter_us,
                )
                if rng.random() < 0.95
                else None
            ),
            None,
            at(hours=hours, microseconds=rng.choice([0, 0, 0, 1])),
        )

    exports_dir = write_exports(
        tmp_path_factory.mktemp("borderline"),
        network_events=[make_alarm() for _ in range(1200)],
        circuits=[(1, 1), (2, 2)],
        services=[(1, None, 1), (2, None, 2), (3, None, None)],
        trouble_tickets=[
            (i, None, rng.randrange(4), None, at(hours=6 * (i // 3)))
            for i in range(144)
        ],
    )
    return Exports(spark, exports_dir)


@pytest.fixture
def sample(spark, tiny_dir):
    return Exports(spark, tiny_dir)


def run_with_crashes(start_query, lake, *sources, batches=2):
    """Run the query once per batch, injecting a crash and restarting after each write."""
    replay = Replay(sources, batches)
    crashing_lake = CrashingLakehouse(lake)
    for batch in replay.instalments:
        replay.release(batch)
        crashing_lake.until_done(
            lambda: start_query(*replay.streams, lake=crashing_lake).awaitTermination()
        )
    assert len(crashing_lake.crashes) >= batches


def assert_matches_reference(actual_df, definition_name, tables):
    expected = run_duckdb_query(load_definition(definition_name), tables.folder)
    assert expected.num_rows > 0
    assert_same_rows(actual_df.select(expected.column_names), expected)


def alarm_history(tables):
    return ReplaySource(tables.read("network_events"), "ingestion_time")


def message_history(tables):
    return ReplaySource(tables.read("alarm_messages"), "sequence_number")


def test_ingestion(spark, lake, sample):
    run_with_crashes(start_alarm_ingestion, lake, message_history(sample))
    assert_matches_reference(
        spark.table(lake.name(ALARMS)), "ingest_alarm_stream", sample
    )
    assert all(spark.conf.get(name, None) is None for name in STREAM_DEFAULTS)


def test_partial_batch_retry_preserves_equal_offsets_across_partitions(
    spark, lake, sample
):
    schema = (
        "partition_id int, sequence_number long, enqueued_time timestamp, body binary"
    )
    messages_df = create_df(spark, schema, [(0, 5, at(), b"{}"), (1, 5, at(), b"{}")])
    partial_batch_df = enrich_alarms(
        decode_messages(messages_df.filter("partition_id = 0")),
        sample.read("network_elements"),
    )
    lake.append_batch(LIVE_ALARMS, partial_batch_df, 0)
    replay = Replay([ReplaySource(messages_df, "sequence_number")], cuts=[5])
    replay.release(0)
    start_enrichment(*replay.streams, sample, lake).awaitTermination()
    assert collect_tuples(
        lake.read(LIVE_ALARMS), "partition_id", "sequence_number"
    ) == [(0, 5), (1, 5)]


def test_partitioned_feed(lake, sample):
    delivery_source = ReplaySource(sample.read("broker_deliveries"), "delivery_id")
    run_with_crashes(
        partial(start_partitioned_ingestion, tables=sample), lake, delivery_source
    )
    assert_matches_reference(
        lake.read(ENRICHED_BROKER_ALARMS), "ingest_partitioned_feed", sample
    )


def test_keeps_first_delivery_and_reports_only_missing_offsets_as_gaps(
    spark, lake, sample
):
    partition_offsets = [
        (0, 5),
        (1, 5),
        (0, 5),
        (0, 2**40),
        (0, 1),
        (1, 5),
        (1, 6),
        (0, 3),
    ]
    deliveries_df = create_df(
        spark,
        "broker_deliveries",
        [
            (i, *position, at(days=i), None)
            for i, position in enumerate(partition_offsets)
        ],
    )
    for batch_id, predicate in (
        (0, "delivery_id = 0"),
        (0, "delivery_id < 4"),
        (1, "delivery_id >= 4"),
    ):
        land_deliveries(lake, sample, deliveries_df.filter(predicate), batch_id)
    assert collect_tuples(lake.read(ENRICHED_BROKER_ALARMS), "delivery_id") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert collect_tuples(find_gaps(deliveries_df)) == [
        (0, 2, 2, 1, at(days=4), at(days=7)),
        (0, 4, 4, 1, at(days=7), at()),
        (0, 6, 2**40 - 1, 2**40 - 6, at(), at(days=3)),
    ]


def test_health_alerts(lake, sample):
    run_with_crashes(
        partial(start_health_alerts, tables=sample), lake, message_history(sample)
    )
    assert_matches_reference(lake.read(HEALTH_ALERTS), "stream_health_alerts", sample)


def test_metric_updates(lake, sample):
    seed_metrics(
        lake,
        get_inventory_elements(sample.read("network_elements")),
        sample.read("network_events"),
    )
    start_metric_updates(sample.stream("alarm_messages"), lake).awaitTermination()
    expected = run_duckdb_query(
        load_definition("incremental_network_metrics"), sample.folder
    )
    assert_same_rows(
        lake.read(NETWORK_METRICS), expected.drop_columns("previous_health_score")
    )


def test_deduplication(lake, borderline):
    run_with_crashes(start_deduplication, lake, alarm_history(borderline), batches=3)
    assert_matches_reference(
        read_deduplicated_alarms(lake), "stream_alarm_dedup", borderline
    )


def drain_batches(spark, lake, start_query, *batches):
    """Run the query to completion on each batch of (alarm ID, severity, arrival hour) tuples, in order."""
    schema = "alarm_id string, severity string, event_time timestamp, ingestion_time timestamp, batch int"
    rows = [
        (*alarm, at(hours=hour), at(hours=hour), i)
        for i, batch in enumerate(batches)
        for *alarm, hour in batch
    ]
    alarms_df = create_df(spark, schema, rows).selectExpr(
        "*", "'LINK_DOWN' AS alarm_type", "'1' AS equipment_id"
    )
    replay = Replay([ReplaySource(alarms_df, "batch")], cuts=range(len(batches) - 1))
    for batch_index in replay.instalments:
        replay.release(batch_index)
        start_query(*replay.streams, lake).awaitTermination()


def test_deduplication_breaks_ties_across_batches_by_column_values(spark, lake):
    batches = [("a", "MINOR", 0), ("b", "MAJOR", 0)], [
        ("a", "CRITICAL", 0),
        ("b", None, 0),
        ("c", "MINOR", 1),
    ]
    drain_batches(spark, lake, start_deduplication, *batches)
    assert collect_tuples(read_deduplicated_alarms(lake), "alarm_id", "severity") == [
        ("a", "CRITICAL"),
        ("b", "MAJOR"),
        ("c", "MINOR"),
    ]


def test_rows_exceeding_allowed_lateness_are_written_to_late_rows_table(spark, lake):
    batches = [("newest", "MINOR", 500)], [
        ("in time", "MINOR", 490),
        ("late", "MINOR", 489),
        ("lost", "MINOR", 0),
    ]
    with session_settings(spark, {ALLOWED_LATENESS_SETTING: "10"}):
        drain_batches(spark, lake, start_burst_detection, *batches)
    assert collect_tuples(
        lake.read(get_late_rows_table("alarm_bursts")), "alarm_id"
    ) == [("late",), ("lost",)]


def test_hourly_counts(lake, borderline):
    run_with_crashes(start_hourly_counts, lake, alarm_history(borderline))
    assert_matches_reference(
        lake.read(HOURLY_COUNTS), "stream_hourly_category_counts", borderline
    )
    alarms_df = borderline.read("network_events")
    assert_same_rows(
        lake.read(UNTIMELY_ALARMS).select(alarms_df.columns),
        alarms_df.filter(~is_within_clock_tolerance()),
    )


def test_bursts(lake, borderline):
    run_with_crashes(start_burst_detection, lake, alarm_history(borderline), batches=3)
    assert_matches_reference(BURSTS.read(lake), "stream_alarm_bursts", borderline)


def test_open_alarms_with_reversed_arrival_order(spark, lake, borderline):
    reversed_df = borderline.read("network_events").selectExpr(
        "*", "-unix_seconds(ingestion_time) AS arrival"
    )
    run_with_crashes(start_open_alarms, lake, ReplaySource(reversed_df, "arrival"))
    assert_matches_reference(
        spark.table(lake.name(OPEN_ALARMS.view)), "stream_open_alarms", borderline
    )


def test_replica_with_reversed_arrival_order(lake, sample):
    reversed_df = sample.read("service_changes").selectExpr(
        "*", "-change_id AS arrival"
    )
    run_with_crashes(
        partial(start_replication, tables=sample),
        lake,
        ReplaySource(reversed_df, "arrival"),
    )
    assert_matches_reference(REPLICA.read(lake), "stream_service_replica", sample)


@pytest.mark.parametrize("days_behind", [-3, 3])
def test_ticket_matches_with_either_stream_lagging(
    lake, borderline, monkeypatch, days_behind
):
    monkeypatch.setattr(ticket_matches, "BATCHES_PER_PRUNING", 1)
    arrival_expr = f"unix_seconds(created_date) + {days_behind * 86400} AS arrival"
    ticket_source = ReplaySource(
        borderline.read("trouble_tickets").selectExpr("*", arrival_expr), "arrival"
    )
    start_query = partial(ticket_matches.start_ticket_matching, tables=borderline)
    run_with_crashes(start_query, lake, ticket_source, alarm_history(borderline))
    assert_matches_reference(
        ticket_matches.MATCHES.read(lake), "stream_ticket_alarm_matches", borderline
    )
    assert (
        lake.read(ticket_matches.MATCH_STATE)
        .filter(f"time < {at(hours=12).timestamp()} * 1e6")
        .isEmpty()
    )


def test_cleanup_drops_old_versions_but_retains_tombstones(spark, lake):
    table = LiveTable(
        Table("gold", "things"), key=("id",), version="version", batches_per_cleanup=1
    )
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 3, True), (2, 2, False)],
        [(1, 2, False)],
    ]
    for batch_id in (0, 1, 1, 2):
        table.apply(
            lake,
            create_df(
                spark, "id long, version long, deleted boolean", batches[batch_id]
            ),
            batch_id,
        )
    assert collect_tuples(table.read(lake)) == [(2, 2)]
    assert lake.read(table.versions).count() == 2
