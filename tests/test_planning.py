"""Tests for migration planning, source deduplication and repair of corrupted target tables."""

from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    by_key,
    create_df,
    records,
    run_duckdb_query,
    collect_tuples,
    write_exports,
)
from trunkline.migration import repair
from trunkline.migration.master_records import (
    CUSTOMER_CROSSWALK,
    master_customer_records,
)
from trunkline.migration.planning import (
    MIGRATED_TABLES,
    migration_transfer_estimate,
    migration_wave_plan,
)
from trunkline.migration.repair import (
    REPAIRED_SERVICES,
    RepairError,
    repair_migrated_blocks,
)
from trunkline.migration.repeats import find_duplicate_tickets, find_register_conflicts
from trunkline.sources.exports import read_table


def test_transfer_estimate_counts_bytes_not_characters(spark, tmp_path):
    export_dir = write_exports(
        tmp_path,
        circuits=[(1, 2, None, "\u00e9", 5), (2, None, None, "", None)],
        device_files=[("a/b", at(), b"\xff" * 1000)],
    )
    estimate = migration_transfer_estimate(spark, export_dir).filter("link_gbps = 10")
    assert collect_tuples(estimate, "table_name", "row_count", "raw_bytes") == [
        ("circuits", 2, 22 + 8),
        ("device_files", 1, 3 + 8 + 1000),
        (None, 3, 1041),
    ]
    assert by_key(estimate, "table_name", "raw_seconds")[None] == pytest.approx(
        1041 * 8 / 10e9
    )


def test_transfer_estimate_covers_every_row_and_file(spark, tiny_dir):
    estimate = migration_transfer_estimate(spark, tiny_dir).filter(
        "link_gbps = 1 AND table_name IS NOT NULL"
    )
    expected = [
        (
            name,
            run_duckdb_query(f"FROM {name}", tiny_dir).num_rows,
            Path(tiny_dir, f"{name}.parquet").stat().st_size,
        )
        for name in sorted(MIGRATED_TABLES)
    ]
    assert (
        collect_tuples(estimate, "table_name", "row_count", "stored_bytes") == expected
    )


def test_waves_are_balanced_by_size_and_ordered_by_revenue(spark, data_dir):
    plan = collect_tuples(
        migration_wave_plan(spark, data_dir, waves=4),
        "monthly_price",
        "customer_id",
        "wave_no",
        "raw_bytes",
    )
    bytes_by_wave = Counter()
    for *_, wave_no, size in plan:
        bytes_by_wave[wave_no] += size
    assert [wave_no for *_, wave_no, _ in plan] == sorted(
        wave_no for *_, wave_no, _ in plan
    )
    max_customer_bytes = max(size for *_, size in plan)
    assert bytes_by_wave == pytest.approx(
        dict.fromkeys([1, 2, 3, 4], bytes_by_wave.total() / 4), abs=max_customer_bytes
    )


@pytest.fixture
def faulty_copy(spark, tmp_path):
    """Write exports where block 0 matches and blocks -1, 1, 2 and 3 have a changed, duplicate, missing and extra row."""
    return write_exports(
        tmp_path / "exports",
        services=[(-1, 7), (0, 7), (999, None), (1000, 7), (1001, 7), (2000, 7)],
        migrated_services=[
            (-1, None),
            (0, 7),
            (999, None),
            (1000, 7),
            (1000, 7),
            (1001, 7),
            (3000, 7),
            (None, 7),
        ],
    )


def test_repair_replaces_only_mismatched_blocks_and_is_idempotent(
    spark, lake, at_any_size, faulty_copy
):
    replaced = collect_tuples(repair_migrated_blocks(spark, faulty_copy, lake))
    assert replaced == [(-1, 1, 1), (1, 3, 2), (2, 0, 1), (3, 1, 0), (None, 1, 0)]
    assert_same_rows(
        lake.read(REPAIRED_SERVICES), read_table(spark, faulty_copy, "services")
    )
    assert repair_migrated_blocks(spark, faulty_copy, lake).isEmpty()


def test_repair_raises_when_mismatches_remain(spark, lake, faulty_copy, monkeypatch):
    monkeypatch.setattr(
        repair, "recopy_blocks", lambda source, *_: source.filter("service_id >= 0")
    )
    with pytest.raises(RepairError, match="1 blocks"):
        repair_migrated_blocks(spark, faulty_copy, lake)


def test_master_record_uses_highest_priority_non_null_value_per_field(
    spark, lake, at_any_size, tmp_path
):
    # Synthetic names and contact details. Customers 1, 2 and 3 are the same entity; "000" is a placeholder.
    export_dir = write_exports(
        tmp_path / "exports",
        customers=[
            (1, "Old Name", "consumer", "a@mail.example", None, " "),
            (2, None, "enterprise", " A@mail.example", "+999 1", "z2"),
            (3, "new  name", None, "a@mail.example", "000", None),
            *(
                (customer_id, None, None, None, "0-0-0")
                for customer_id in range(10, 30)
            ),
        ],
        services=[
            (1, 3, None, None, "ACTIVE"),
            (2, 2, None, None, "active"),
            (3, None, None, None, "ACTIVE"),
        ],
    )
    merged, *others = collect_tuples(master_customer_records(spark, export_dir, lake))
    assert merged == (1, "NEW NAME", "CONSUMER", "Z2", "a@mail.example", "9991", 3, 1)
    assert others == [
        (customer_id, None, None, None, None, None, 1, 0)
        for customer_id in range(10, 30)
    ]
    crosswalk = by_key(
        lake.read(CUSTOMER_CROSSWALK), "customer_id", "master_customer_id"
    )
    assert crosswalk == {1: 1, 2: 1, 3: 1} | {
        customer_id: customer_id for customer_id in range(10, 30)
    }


def test_master_records_account_for_every_customer_and_active_service(spark, tiny_dir):
    masters = records(master_customer_records(spark, tiny_dir))
    active_services_sql = "FROM services SEMI JOIN customers USING (customer_id) WHERE service_status = 'ACTIVE'"
    assert (
        len(masters)
        < sum(row["record_count"] for row in masters)
        == run_duckdb_query("FROM customers", tiny_dir).num_rows
    )
    assert (
        sum(row["active_services"] for row in masters)
        == run_duckdb_query(active_services_sql, tiny_dir).num_rows
    )


def test_duplicate_tickets_require_identical_text_within_one_hour(spark):
    text = "no signal " * 2000
    tickets = [
        (at(), text),
        (at(), text),
        (at(hours=1), text),
        (at(hours=2, microseconds=1), text),
    ]
    tickets += [(at(), text + "!"), (None, text), (at(), ""), (at(), "")]
    rows = [
        (ticket_id, 7, None, None, time, None, body)
        for ticket_id, (time, body) in enumerate(tickets)
    ]
    duplicates = find_duplicate_tickets(create_df(spark, "trouble_tickets", rows))
    assert collect_tuples(
        duplicates, "ticket_id", "repeated_ticket_id", "gap_seconds"
    ) == [(1, 0, 0.0), (2, 1, 3600.0)]


def test_register_conflict_is_unresolved_when_latest_versions_differ(spark):
    versions_by_id = {
        1: [("a", at()), ("a", at(days=1))],
        2: [("a", None), (None, at()), (None, at())],
        3: [("a", at()), ("b", at())],
        4: [("a", None), ("", None)],
        None: [("a", at()), ("b", at())],
    }
    rows = [
        (element_id, 1, host, None, None, None, time)
        for element_id, versions in versions_by_id.items()
        for host, time in versions
    ]
    assert collect_tuples(
        find_register_conflicts(create_df(spark, "network_elements", rows))
    ) == [
        (2, 3, "hostname", at(), False),
        (3, 2, "hostname", at(), True),
        (4, 2, "hostname", None, True),
    ]
