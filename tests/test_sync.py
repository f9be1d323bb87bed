"""Tests for CRM sync, CMDB sync and dashboard extracts."""

import csv
import http.client
import json
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, monotonically_increasing_id, when

from tests.support import assert_same_rows, at, by_key, create_df, collect_tuples
from trunkline.gold.customers import CUSTOMER_INSIGHTS, customer_insights
from trunkline.gold.network import NETWORK_METRICS
from trunkline.sources.exports import read_table
from trunkline.sync import crm_database
from trunkline.sync.cmdb import DELIVERY_LOG, Delivery, DeliveryPolicy, sync_items
from trunkline.sync.crm import (
    ACCOUNT_KEY,
    LakehouseAccounts,
    mark_synced,
    preview_merge,
    sync_accounts,
)
from trunkline.sync.crm_database import DatabaseAccounts
from trunkline.sync.extracts import read_extract, write_extract
from trunkline.sync.receivers import HttpReceiver, dry_run_receiver, identity


def make_database_accounts(accounts_df, jdbc_url):
    accounts_df.toDF(*map(str.upper, accounts_df.columns)).write.jdbc(
        jdbc_url, "account"
    )
    return DatabaseAccounts(
        accounts_df.sparkSession, jdbc_url, "account", connections=2
    )


@pytest.mark.parametrize("target", ["lakehouse", "database"])
def test_upsert_updates_inserts_and_preserves_other_data(spark, lake, jdbc_url, target):
    rows = [
        ("a", 1, "old"),
        ("b", 1, "twin"),
        ("c", 2, "old"),
        ("d", 9, "unknown"),
        ("e", None, "no id"),
    ]
    accounts = [
        {"crm_id": crm_id, ACCOUNT_KEY: key, "name": name, "owner_team": "north"}
        for crm_id, key, name in rows
    ]
    accounts_df = create_df(spark, "crm_accounts", accounts)
    store = (
        LakehouseAccounts.copy_of(accounts_df, lake)
        if target == "lakehouse"
        else make_database_accounts(accounts_df, jdbc_url)
    )
    for _ in range(2):
        store.upsert(
            create_df(
                spark,
                f"{ACCOUNT_KEY} long, name string",
                [(1, "new"), (2, None), (3, "added")],
            )
        )
    assert collect_tuples(
        store.read(), "crm_id", ACCOUNT_KEY, "name", "owner_team"
    ) == [
        ("a", 1, "new", "north"),
        ("b", 1, "new", "north"),
        ("c", 2, None, "north"),
        ("d", 9, "unknown", "north"),
        ("e", None, "no id", "north"),
        (None, 3, "added", None),
    ]


def test_merge_preview_distinguishes_changed_filled_and_cleared_fields(spark):
    schema = f"{ACCOUNT_KEY} long, name string"
    accounts_df = create_df(
        spark,
        schema,
        [(1, "a"), (1, ""), (1, None), (2, "b"), (2, None), (9, "c"), (None, "d")],
    )
    updates_df = create_df(spark, schema, [(1, "a"), (2, None), (3, "new")])
    assert collect_tuples(preview_merge(accounts_df, updates_df)) == [
        ("name", 2, 1, 1, 1, 1)
    ]


def test_upsert_rejects_duplicate_staged_rows(spark, jdbc_url):
    store = make_database_accounts(create_df(spark, "crm_accounts", []), jdbc_url)
    with pytest.raises(RuntimeError, match="staged twice"):
        store.upsert(
            create_df(spark, f"{ACCOUNT_KEY} long, name string", [(1, "a"), (1, "a")])
        )
    assert store.read().count() == 0
    assert (
        spark.read.jdbc(jdbc_url, "sys.systables")
        .filter("tablename LIKE '%STAGE%'")
        .count()
        == 0
    )


def test_upsert_deduplicates_rows_staged_by_task_retries(spark, jdbc_url, monkeypatch):
    store = make_database_accounts(create_df(spark, "crm_accounts", []), jdbc_url)
    monkeypatch.setattr(crm_database, "task_attempt", monotonically_increasing_id)
    store.upsert(
        create_df(
            spark, f"{ACCOUNT_KEY} long, name string", [(1, "a"), (2, "b"), (1, "a")]
        )
    )
    assert collect_tuples(store.read(), ACCOUNT_KEY, "name") == [(1, "a"), (2, "b")]


def test_sync_returns_count_and_marks_all_customers_synced(spark, lake, tiny_dir):
    customer_count = customer_insights(spark, tiny_dir, lake).count()
    store = LakehouseAccounts.copy_of(read_table(spark, tiny_dir, "crm_accounts"), lake)
    assert sync_accounts(lake, store, at()) == customer_count
    first_sync_snapshot = store.read().toArrow()
    assert sync_accounts(lake, store, at()) == customer_count
    assert_same_rows(store.read(), first_sync_snapshot)
    status_counts_df = (
        spark.table(lake.name(CUSTOMER_INSIGHTS))
        .groupBy("sync_status", "sync_date")
        .count()
    )
    assert collect_tuples(status_counts_df) == [("SYNCED", at(), customer_count)]


def test_customers_are_not_marked_synced_when_crm_upsert_fails(spark, lake, tiny_dir):
    def fail_upsert(_):
        raise ConnectionError

    customer_insights(spark, tiny_dir, lake)
    with pytest.raises(ConnectionError):
        sync_accounts(lake, SimpleNamespace(upsert=fail_upsert), at())
    assert "sync_status" not in lake.read(CUSTOMER_INSIGHTS).columns


def test_mark_synced_preserves_sync_status_of_other_customers(spark, lake):
    lake.overwrite(
        CUSTOMER_INSIGHTS, create_df(spark, "customer_id long", [(1,), (2,), (3,)])
    )
    mark_synced(
        lake, create_df(spark, f"{ACCOUNT_KEY} long", [(1,), (1,), (None,), (9,)]), at()
    )
    updated_df = mark_synced(
        lake, create_df(spark, f"{ACCOUNT_KEY} long", [(2,)]), at(days=1)
    )
    assert collect_tuples(updated_df) == [
        (1, "SYNCED", at()),
        (2, "SYNCED", at(days=1)),
        (3, None, None),
    ]


@pytest.fixture
def elements(spark, lake):
    """Write enough elements to span several calls and batches, and return their IDs. The first two lack a hostname."""
    hostnames = [None, "", *(f"host-{element_id}" for element_id in range(2, 1200))]
    schema = "element_id long, hostname string, network_status string, region_id int, network_health_score int"
    lake.overwrite(
        NETWORK_METRICS,
        create_df(
            spark, schema, [(*pair, "LIMITED", 4, 75) for pair in enumerate(hostnames)]
        ),
    )
    return set(range(len(hostnames)))


def make_recording_receiver(path, fail_on=None):
    """Return a receiver that logs items to a file, or raises ConnectionError if one has the CMDB ID `fail_on`."""

    def receive(items, attempts):
        if any(json.loads(item)["cmdb_id"] == fail_on for item in items):
            raise ConnectionError("simulated outage")
        with open(path, "ab", buffering=0) as log_file:
            log_file.write("".join(f"{item}\n" for item in items).encode())
        return dry_run_receiver(items, attempts)

    return receive


def read_received_items(path):
    return sorted(
        map(json.loads, path.read_text().splitlines()), key=lambda item: item["cmdb_id"]
    )


def test_every_item_is_sent_once_and_rejections_are_logged(lake, elements, tmp_path):
    responses_df = sync_items(
        lake,
        make_recording_receiver(tmp_path / "sent"),
        at(),
        DeliveryPolicy(items_per_call=7),
    )
    assert by_key(responses_df, "cmdb_id", "delivered") == {
        element_id: element_id > 1 for element_id in elements
    }
    items = read_received_items(tmp_path / "sent")
    assert [item["cmdb_id"] for item in items] == sorted(elements)
    assert items[0] == {
        "cmdb_id": 0,
        "name": None,
        "class": "Network Device",
        "operational_status": "LIMITED",
        "location": 4,
        "health_score": 75,
        "last_updated": "2024-01-10T00:00:00.000Z",
    }
    rejected_df = lake.read(DELIVERY_LOG).filter("state = 'REFUSED'")
    assert by_key(rejected_df, "cmdb_id", "response_text") == {
        0: "name is required",
        1: "name is required",
    }


def test_restart_skips_completed_items(spark, lake, elements, tmp_path):
    policy = DeliveryPolicy(items_per_wave=400)
    id_in_last_batch = (
        spark.range(len(elements)).filter("pmod(xxhash64(id), 3) = 2").first().id
    )
    with pytest.raises(PySparkException, match="simulated outage"):
        sync_items(
            lake,
            make_recording_receiver(tmp_path / "first", fail_on=id_in_last_batch),
            at(),
            policy,
        )
    completed_ids = set(by_key(lake.read(DELIVERY_LOG), "cmdb_id", "state"))
    assert len(completed_ids) > len(elements) / 2

    responses_df = sync_items(
        lake, make_recording_receiver(tmp_path / "second"), at(), policy
    )
    assert [
        item["cmdb_id"] for item in read_received_items(tmp_path / "second")
    ] == sorted(elements - completed_ids)
    assert by_key(responses_df, "cmdb_id", "delivered") == {
        element_id: element_id > 1 for element_id in elements
    }


def test_delivery_log_is_refreshed_once_for_all_batches(
    spark, lake, elements, monkeypatch
):
    refreshed_tables = []
    original_refresh = spark.catalog.refreshTable
    monkeypatch.setattr(
        spark.catalog,
        "refreshTable",
        lambda name: refreshed_tables.append(name) or original_refresh(name),
    )
    sync_items(lake, dry_run_receiver, at(), DeliveryPolicy(items_per_wave=300))
    assert refreshed_tables == [lake.name(DELIVERY_LOG)]
    assert sorted(
        row.cmdb_id for row in spark.table(lake.name(DELIVERY_LOG)).collect()
    ) == sorted(elements)


def test_items_are_resent_on_change_or_new_run_time(lake, elements, tmp_path):
    sync_items(lake, make_recording_receiver(tmp_path / "first"), at())
    updated_score = when(col("element_id") == 5, 0).otherwise(
        col("network_health_score")
    )
    lake.overwrite(
        NETWORK_METRICS,
        lake.read(NETWORK_METRICS).withColumn("network_health_score", updated_score),
    )
    sync_items(lake, make_recording_receiver(tmp_path / "changed"), at())
    sync_items(lake, make_recording_receiver(tmp_path / "next day"), at(days=1))
    assert [item["cmdb_id"] for item in read_received_items(tmp_path / "changed")] == [
        5
    ]
    assert len(read_received_items(tmp_path / "next day")) == len(elements)


def test_dry_run_does_not_suppress_real_delivery(lake, elements, tmp_path):
    sync_items(lake, dry_run_receiver, at())
    sync_items(lake, make_recording_receiver(tmp_path / "sent"), at())
    assert len(read_received_items(tmp_path / "sent")) == len(elements)


def test_transient_failures_are_retried_then_drained_from_backlog(lake, elements):
    def flaky_receiver(items, attempts):
        failures_by_id = {2: [None], 3: [500, None, 503, 599], 4: [503] * 9, 5: [499]}
        status_sequences = (
            failures_by_id.get(json.loads(item)["cmdb_id"], []) + [200]
            for item in items
        )
        return [
            (statuses[attempt - 1], "")
            for statuses, attempt in zip(status_sequences, attempts, strict=True)
        ]

    delivery = Delivery(
        lake, flaky_receiver, at(), DeliveryPolicy(first_pause_seconds=0)
    )
    delivery.send(lake.read(NETWORK_METRICS))
    delivery.drain_backlog()
    latest_responses_df = delivery.latest_answers().filter("cmdb_id BETWEEN 2 AND 6")
    assert collect_tuples(
        latest_responses_df, "cmdb_id", "run_no", "attempt", "state"
    ) == [
        (2, 1, 2, "DELIVERED"),
        (3, 2, 5, "DELIVERED"),
        (4, 2, 6, "PENDING"),
        (5, 1, 1, "REFUSED"),
        (6, 1, 1, "DELIVERED"),
    ]
    assert delivery.answers().count() == len(elements) + 1 + 4 + 5


def test_http_receiver_returns_rejections_and_timeouts_as_responses(monkeypatch):
    connected_hosts = []

    class FakeConnection(http.client.HTTPConnection):
        def __init__(self, host, timeout):
            super().__init__(host)
            connected_hosts.append(host)

        def request(self, method, target, body, headers):
            assert (method, target, headers["Authorization"]) == (
                "POST",
                "/items?key=made-up",
                "Bearer made-up",
            )
            self.body = body

        def getresponse(self):
            if self.body == b"[]":
                raise TimeoutError
            return SimpleNamespace(
                status=400 if self.body == b"{}" else 201,
                reason="Created",
                read=lambda: b"no name",
            )

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    # The key and token are dummy test values.
    receiver = HttpReceiver(
        "https://cmdb.example/items?key=made-up", {"Authorization": "Bearer made-up"}
    )
    responses = receiver(["{}", "[]", '{"name": "a"}'], [1, 1, 1])
    assert responses == [(400, "no name"), (None, "TimeoutError"), (201, "Created")]
    assert connected_hosts == ["cmdb.example"]
    assert identity(receiver) == "https://cmdb.example/items"
    assert "Bearer" not in repr(receiver)


def test_edge_case_values_round_trip_through_both_extract_formats_in_key_order(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b"',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#c",
        "\n",
        "a\r\nb",
        "\r",
    ]
    texts += ["é\u00a0😀", "\ufeffx", "x" * 50_000]
    source_df = create_df(
        spark,
        "id long, text string, amount decimal(38,2), mean double, time timestamp",
        [
            (i, text, Decimal("9" * 30), i / 7, at(microseconds=i))
            for i, text in enumerate(texts)
        ],
    )
    write_extract(spark.range(3), ("id",), str(tmp_path))
    write_extract(source_df.repartition(3), ("id",), str(tmp_path))
    for extract_df in read_extract(spark, str(tmp_path)).values():
        assert collect_tuples(extract_df) == collect_tuples(source_df)

    csv_reader_texts = []
    for path in sorted(tmp_path.glob("csv/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_reader_texts += [row["text"] for row in csv.DictReader(file)]
    assert csv_reader_texts == [text or "" for text in texts]
