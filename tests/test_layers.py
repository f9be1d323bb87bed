"""Tests for the silver and gold tables using hand-written input rows."""

import itertools
import re
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    CrashingLakehouse,
    assert_same_rows,
    at,
    by_key,
    create_df,
    records,
    run_duckdb_query,
    collect_tuples,
)
from trunkline.bronze.alarms import decode_messages
from trunkline.definitions import load_definition
from trunkline.gold.customers import build_insights, build_legacy_insights
from trunkline.gold.incremental import fold_alarms, seed_metrics
from trunkline.gold.network import (
    DASHBOARD,
    NETWORK_METRICS,
    network_performance_dashboard,
)
from trunkline.gold.operations import (
    PUBLISHED_DAYS,
    count_late_alarms,
    aggregate_region_days,
    publish_days,
    restate_days,
)
from trunkline.silver.alarms import enrich_alarms
from trunkline.silver.customers import build_customer_360, to_legacy_counts
from trunkline.silver.inventory import build_inventory, get_inventory_elements
from trunkline.silver.syslog import extract_entries
from trunkline.sources.exports import read_table, read_tables

COUNT_COLUMNS = ("service_count", "active_services", "ticket_count", "critical_tickets")


@pytest.fixture
def household(spark):
    """Customer 1 has three services (two active) and two tickets (one critical); customer 2 has neither."""
    services = [("ACTIVE", 10, 5), ("ACTIVE", 20, 5), ("active", None, None)]
    return (
        create_df(spark, "customers", [(1,), (2,)]),
        create_df(
            spark,
            "services",
            [
                (service_id, 1, None, None, *service)
                for service_id, service in enumerate(services)
            ]
            + [(8, None), (9, 99)],
        ),
        create_df(
            spark,
            "trouble_tickets",
            [(1, 1, None, "CRITICAL", at()), (2, 1, None, "critical", None)],
        ),
    )


def test_inventory_does_not_depend_on_row_order(spark):
    versions = [
        (1, None, "newest but without region", None, "ACTIVE", None, at(days=9)),
        (1, 2, None, None, "ACTIVE", None, at(days=1)),
        (1, 2, "chosen", None, "MAINTENANCE", None, at(days=1)),
        (1, 1, "undated", None, "ACTIVE", None, None),
    ]
    circuits = create_df(
        spark, "circuits", [(30, 1), (10, 1, None, "RETIRED"), (5, None, 1)]
    )
    for permutation in itertools.islice(itertools.permutations(versions), 0, None, 7):
        elements = create_df(
            spark, "network_elements", [*permutation, (None, 1), (3, None)]
        )
        inventory = build_inventory(elements, circuits, at())
        columns = (
            "element_id",
            "hostname",
            "circuit_id",
            "network_status",
            "data_quality_score",
        )
        assert collect_tuples(inventory, *columns) == [(1, "chosen", 10, "LIMITED", 80)]


def test_alarms_join_elements_on_exact_id_without_duplicates(spark):
    elements = create_df(
        spark,
        "network_elements",
        [(7, 1, "a"), (7, 1, "a"), (8, None, "no region"), (None, 1)],
    )
    equipment_ids = ["7", "8", "07", " 7", "eq-7", "", None]
    alarms = create_df(
        spark,
        "network_events",
        [
            {"equipment_id": equipment_id, "ingestion_time": at()}
            for equipment_id in equipment_ids
        ],
    )
    expected = dict.fromkeys(equipment_ids) | {"7": "a", "8": "no region"}
    assert (
        by_key(enrich_alarms(alarms, elements), "equipment_id", "hostname") == expected
    )


def test_true_and_legacy_counts(household):
    customer_360 = build_customer_360(*household)
    assert collect_tuples(customer_360, "customer_id", *COUNT_COLUMNS) == [
        (1, 3, 2, 2, 1),
        (2, 0, 0, 0, 0),
    ]
    assert collect_tuples(
        to_legacy_counts(customer_360), "customer_id", *COUNT_COLUMNS
    ) == [(1, 6, 4, 6, 3), (2, 0, 0, 0, 0)]


def test_insights(household):
    insights = build_insights(
        build_customer_360(*household), household[1], date(2024, 2, 15)
    )
    metric_columns = (
        "total_monthly_revenue",
        "avg_monthly_revenue",
        "customer_lifetime_value",
        "top_service_rank",
    )
    assert collect_tuples(insights, "customer_id", *metric_columns) == [
        (1, 60, 30.0, 720, 2),
        (2, None, None, None, 1),
    ]


def test_legacy_totals_are_exact_beyond_64_bits(household):
    counts = {
        "service_count": 3_000_001,
        "active_services": 2_000_003,
        "ticket_count": 5_000_011,
    }
    customer_360 = build_customer_360(*household).filter("customer_id = 1")
    large_customer = customer_360.withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )
    (row,) = records(
        build_legacy_insights(large_customer, household[1], date(2024, 2, 15))
    )
    service_count, active_count, ticket_count = counts.values()
    assert row["total_services"] == (service_count * ticket_count) ** 2 > 2**64
    assert row["total_monthly_revenue"] == Decimal(
        30 * active_count * ticket_count * ticket_count
    )


def test_dashboard_view_reflects_overwritten_metrics(spark, lake, tiny_dir):
    network_performance_dashboard(spark, tiny_dir, lake)
    lake.overwrite(
        NETWORK_METRICS,
        lake.read(NETWORK_METRICS).withColumn("network_health_score", lit(25)),
    )
    assert collect_tuples(
        spark.table(lake.name(DASHBOARD)).select("avg_health_score").distinct()
    ) == [(25.0,)]


def test_incremental_metrics_are_idempotent_across_crashes_and_replays(
    spark, lake, tiny_dir
):
    elements, history, messages = read_tables(
        spark, tiny_dir, "network_elements", "network_events", "alarm_messages"
    )
    seed_metrics(lake, get_inventory_elements(elements), history)
    crashing_lake = CrashingLakehouse(lake)
    for batch_id in (0, 1, 1, 0):
        batch = decode_messages(messages).filter(col("sequence_number") % 2 == batch_id)
        crashing_lake.until_done(partial(fold_alarms, crashing_lake, batch, batch_id))
    expected = run_duckdb_query(
        load_definition("incremental_network_metrics"), tiny_dir
    )
    assert_same_rows(
        lake.read(NETWORK_METRICS), expected.drop_columns("previous_health_score")
    )


def test_incremental_update_requires_seeded_metrics(spark, lake):
    with pytest.raises(RuntimeError, match="seed_metrics"):
        fold_alarms(lake, create_df(spark, "network_events", []), 0)


def test_restatement_rewrites_only_days_with_late_alarms(spark, lake):
    alarms = create_df(
        spark,
        "region_id int, severity string, event_time timestamp, ingestion_time timestamp",
        [
            (1, "MINOR", at(), at(hours=23)),
            (2, "MINOR", at(), at()),
            (None, "CRITICAL", at(hours=23), at(days=1)),
            (1, "CRITICAL", at(days=1), at()),
        ],
    )
    daily_counts = count_late_alarms(alarms)
    publish_days(lake, daily_counts)
    assert lake.read(PUBLISHED_DAYS).agg(F.sum("alarm_rows")).first()[0] == 3
    unaffected_files = {
        path for path in lake.read(PUBLISHED_DAYS).inputFiles() if "2024-01-11" in path
    }
    for _ in range(2):
        corrections = restate_days(lake, daily_counts)
    assert collect_tuples(corrections) == [
        (None, date(2024, 1, 10), 0, 1, 1, 1, at(days=1))
    ]
    assert_same_rows(lake.read(PUBLISHED_DAYS), aggregate_region_days(alarms))
    assert unaffected_files and unaffected_files < set(
        lake.read(PUBLISHED_DAYS).inputFiles()
    )


def parse_log(path, content):
    """Parse a log file line by line, as a reference implementation."""
    entries = []
    for line_no, line in enumerate(
        re.split(r"\r?\n", content.decode(errors="replace")), start=1
    ):
        header_match = re.fullmatch(
            r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ) ([A-Z]+) ([a-z]+): (.*)",
            line,
            re.DOTALL,
        )
        try:
            logged_at = header_match and datetime.fromisoformat(header_match[1])
        except ValueError:
            logged_at = None
        if logged_at:
            fields = dict(
                zip(
                    ("log_level", "program", "message"),
                    header_match.groups()[1:],
                    strict=True,
                )
            )
            entries.append(
                {
                    "file_path": path,
                    "line_no": line_no,
                    "logged_at": logged_at,
                    **fields,
                }
            )
        elif line and entries:
            entries[-1]["message"] += "\n" + line
    return entries


def test_log_entries_match_reference_parser(spark, data_dir):
    # Synthetic malformed log file.
    malformed_log = (
        b"orphan\n2024-01-10T00:00:00Z INFO a: \r\n\n  more: x\n2024-02-30T00:00:00Z INFO a: no such day\n"
        b"2024-01-10T24:00:00Z INFO a: no such hour\n2024-01-10T00:00:00Z  INFO a: two spaces\n"
        b"2024-01-10T00:00:01Z WARN b:  lone\rreturn \xe2\x82 \xff\n2024-01-10T00:00:01Z info b: x\r"
    )
    edge_cases = [
        ("syslog/1/odd.log", at(), malformed_log),
        ("syslog/1/empty.log", at(), b""),
        ("note/1/x", at(), malformed_log),
    ]
    files = read_table(spark, data_dir, "device_files").union(
        create_df(spark, "device_files", edge_cases)
    )
    expected = [
        entry
        for path, content in collect_tuples(files, "file_path", "file_bytes")
        if path.startswith("syslog/")
        for entry in parse_log(path, content)
    ]
    assert_same_rows(extract_entries(files), expected)
