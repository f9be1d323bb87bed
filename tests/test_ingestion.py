"""Tests for bronze ingestion from a database, the alarm feed and file drops."""

import json
import os
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    CrashingLakehouse,
    assert_same_rows,
    at,
    by_key,
    create_df,
    records,
    run_duckdb_query,
    collect_tuples,
    write_exports,
    write_files,
)
from trunkline.bronze import file_drop, provisioning_json, provisioning_xml
from trunkline.bronze.alarms import (
    ACCEPTED_ALARMS,
    ALARMS,
    QUARANTINED_MESSAGES,
    decode_messages,
    ingest_alarm_stream,
    load_alarm_history,
    quarantine_messages,
)
from trunkline.bronze.corrections import quarantine_replay
from trunkline.bronze.device_files import DEVICE_FILES, load_device_files
from trunkline.bronze.snapshots import SNAPSHOTS, StoredSnapshots, load_snapshots
from trunkline.definitions import load_definition
from trunkline.sources.database import SOURCE_TABLES, Database, ModuloPartitioning
from trunkline.sources.exports import Exports, read_table
from trunkline.sources.feeds import (
    TICKET_SCHEMA,
    normalize_broker_columns,
    parse_json_messages,
)


def make_messages(spark, *bodies):
    encoded = (
        json.dumps(body).encode() if isinstance(body, dict) else body for body in bodies
    )
    return create_df(
        spark, "alarm_messages", [(i, at(), body) for i, body in enumerate(encoded)]
    )


def test_partitioned_jdbc_read_returns_each_row_once(spark, jdbc_url):
    source = create_df(
        spark,
        "ID long",
        [(value,) for value in (*range(-20, 20), None, None, 7, 2**62)],
    )
    source.write.jdbc(jdbc_url, "numbers")
    partitioning = ModuloPartitioning("id", 6)
    actual = Database(spark, jdbc_url, slicing={"numbers": partitioning}).read(
        "numbers"
    )
    expected = source.withColumn("slice_no", partitioning.slice_number())
    assert_same_rows(actual.withColumn("slice_no", spark_partition_id()), expected)


def test_database_repr_hides_credentials(spark):
    # Dummy password, used only in this test.
    assert "hunter2" not in repr(
        Database(spark, "jdbc:x;password=hunter2", {"password": "hunter2"})
    )


def test_database_snapshots_overwrite_previous_snapshots(
    spark, lake, tiny_dir, jdbc_url
):
    exports = Exports(spark, tiny_dir)
    for name in SOURCE_TABLES:
        df = exports.read(name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_url, name)
    lake.overwrite(
        SNAPSHOTS["circuits"],
        spark.range(3).withColumn("ingestion_date", lit(date(2020, 1, 1))),
    )

    load_snapshots(Database(spark, jdbc_url), lake, date(2024, 2, 15))

    for name in SOURCE_TABLES:
        source = exports.read(name)
        assert_same_rows(StoredSnapshots(lake).read(name).toDF(*source.columns), source)
        partition_dirs = {
            path.split("/")[-2]
            for path in spark.table(lake.name(SNAPSHOTS[name])).inputFiles()
        }
        assert partition_dirs == {"ingestion_date=2024-02-15"}


def test_broker_columns_are_normalized_to_message_schema(spark):
    kafka_df = create_df(
        spark,
        "value binary, partition int, offset long, timestamp timestamp",
        [(b"{}", 2, 5, at())],
    )
    expected = {
        "partition_id": 2,
        "sequence_number": 5,
        "enqueued_time": at(),
        "body": b"{}",
    }
    assert records(normalize_broker_columns(kafka_df, "kafka")) == [expected]


def test_parse_json_messages_skips_empty_and_fails_on_malformed(spark):
    ticket = {"ticket_id": 1, "created_date": "2024-01-10T00:00:00", "colour": "red"}
    assert collect_tuples(
        parse_json_messages(make_messages(spark, ticket, None), TICKET_SCHEMA)
    ) == [(1, None, at())]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        parse_json_messages(
            make_messages(spark, {"ticket_id": "one"}), TICKET_SCHEMA
        ).collect()


def test_decode_messages_tolerates_unexpected_fields_and_values(spark):
    decoded = decode_messages(
        make_messages(
            spark,
            {
                "alarm_id": " a ",
                "equipment_id": 7,
                "details": {"z": 1, "a": "°"},
                "timestamp": 1704844800,
            },
            {"alarm_id": True, "Equipment_ID": "7", "timestamp": "clock not set"},
            {"alarm_id": "b", "timestamp": 10**18},
            {"alarm_id": "c", "timestamp": {"seconds": 1}},
            b'{"alarm_id": 1e3, "details": {"alarm_value": 1e400}, "timestamp": "20240110T000000Z"}',
            {"alarm_id": "d", "timestamp": 20240110},
        )
    )
    assert collect_tuples(
        decoded, "sequence_number", "alarm_id", "equipment_id", "details", "event_time"
    ) == [
        (0, " a ", "7", '{"z":1,"a":"°"}', at()),
        (1, "true", None, None, None),
        (2, "b", None, None, None),
        (3, "c", None, None, None),
        (4, "1e3", None, '{"alarm_value":1e400}', at()),
        (5, "d", None, None, datetime.fromtimestamp(20240110, UTC)),
    ]


def test_every_message_is_accepted_or_quarantined_with_raw_body(spark, lake):
    valid_alarm = {
        "alarm_id": "a",
        "equipment_id": " ",
        "timestamp": "2024-01-10T00:00:00",
    }
    # Synthetic invalid message bodies.
    invalid_cases = [
        (None, "EMPTY"),
        (b"", "EMPTY"),
        (b" ", "MALFORMED"),
        (b'{"alarm_id": "\xff"}', "MALFORMED"),
        (json.dumps(valid_alarm).encode() + b" tail", "MALFORMED"),
        (json.dumps(valid_alarm).encode() + b",{}]} garbage", "MALFORMED"),
        (json.dumps([valid_alarm]).encode(), "MALFORMED"),
        ({}, "NO_ALARM_ID"),
        (valid_alarm | {"equipment_id": ""}, "NO_EQUIPMENT"),
        (valid_alarm | {"timestamp": "soon"}, "NO_TIME"),
    ]
    messages = make_messages(spark, *(body for body, _ in invalid_cases), valid_alarm)
    quarantine_messages(messages, lake)
    quarantined = lake.read(QUARANTINED_MESSAGES)
    assert list(by_key(quarantined, "sequence_number", "reason").values()) == [
        reason for _, reason in invalid_cases
    ]
    assert_same_rows(
        quarantined.drop("reason"),
        messages.filter(col("sequence_number") < len(invalid_cases)),
    )
    assert collect_tuples(
        lake.read(ACCEPTED_ALARMS), "sequence_number", "event_time"
    ) == [(len(invalid_cases), at())]


def test_first_valid_correction_is_applied_once_after_interrupted_replay(
    spark, lake, tmp_path, monkeypatch
):
    def make_valid_body(alarm_id):
        return json.dumps(
            {"alarm_id": alarm_id, "equipment_id": "7", "timestamp": 0}
        ).encode()

    # Synthetic invalid message bodies.
    messages = [
        (1, at(), make_valid_body("kept")),
        (2, at(), b"{"),
        (3, at(), None),
        (4, at(), b""),
    ]
    candidates = [
        (1, make_valid_body("ignored")),
        (2, b"{}"),
        (2, make_valid_body("mended")),
        (2, make_valid_body("later")),
        (3, b"{"),
        (3, b"{}"),
    ]
    candidates += [(9, make_valid_body("unknown")), (None, make_valid_body("lost"))]
    corrections = [
        (i, sequence_number, at(days=-i), body)
        for i, (sequence_number, body) in enumerate(candidates)
    ]
    export_dir = write_exports(
        tmp_path / "exports", alarm_messages=messages, alarm_corrections=corrections * 2
    )
    quarantine_messages(create_df(spark, "alarm_messages", messages), lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake, "overwrite", lambda *_: 1 / 0)
        quarantine_replay(spark, export_dir, lake)
    for _ in range(2):
        report = quarantine_replay(spark, export_dir, lake)
        assert collect_tuples(report, *report.columns[:6]) == [
            (1, "ACCEPTED", None, None, None, "kept"),
            (2, "REPLAYED", 2, "MALFORMED", None, "mended"),
            (3, "QUARANTINED", 5, "EMPTY", "NO_ALARM_ID", None),
            (4, "QUARANTINED", None, "EMPTY", "EMPTY", None),
        ]
    assert by_key(lake.read(QUARANTINED_MESSAGES), "sequence_number", "body") == {
        3: None,
        4: b"",
    }


def test_history_and_stream_ingestion_are_idempotent(spark, lake, tiny_dir):
    history = read_table(spark, tiny_dir, "network_events")
    for _ in range(2):
        load_alarm_history(lake, history)
        ingested = ingest_alarm_stream(spark, tiny_dir, lake)
    assert ingested.count() == read_table(spark, tiny_dir, "alarm_messages").count()
    assert spark.table(lake.name(ALARMS)).count() == ingested.count() + history.count()


def test_every_device_file_is_stored_byte_for_byte(lake, tmp_path):
    initial_files = {
        "syslog/7/a.log": b"x\r\n\xff",
        "dump/7/empty.bin": b"",
        "top.gz": b"not gzip",
        "note/only": b"n",
    }
    new_files = {"config/_8/deep/er/.hidden": b"h", "note/9/café 100%:x=1.txt": b"n"}
    input_dir = write_files(tmp_path / "devices", initial_files)
    os.utime(f"{input_dir}/top.gz", ns=(0, 1_704_844_800_000_001_000))
    load_device_files(input_dir, lake)
    write_files(tmp_path / "devices", new_files)
    crashing_lake = CrashingLakehouse(lake)
    crashing_lake.until_done(lambda: load_device_files(input_dir, crashing_lake))
    loaded = load_device_files(input_dir, lake)

    assert (
        by_key(lake.read(DEVICE_FILES), "file_path", "file_bytes")
        == initial_files | new_files
    )
    metadata = {row["file_path"]: row for row in records(loaded)}
    assert metadata["top.gz"]["modified_at"] == at(microseconds=1)
    assert [
        (metadata[path]["file_kind"], metadata[path]["equipment_id"])
        for path in initial_files
    ] == [
        ("syslog", "7"),
        ("dump", "7"),
        (None, None),
        ("note", None),
    ]


def test_file_backlog_is_fully_loaded_in_multiple_batches(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(file_drop, "LISTING_BYTES_PER_BATCH", 3000)
    files = {f"note/{number}/a": b"x" for number in range(50)}
    loaded = load_device_files(write_files(tmp_path / "devices", files), lake)
    assert by_key(loaded, "file_path", "size_bytes") == dict.fromkeys(files, 1)
    assert lake.read(DEVICE_FILES).select("batch_id").distinct().count() > 1


@pytest.mark.parametrize(
    ("load", "statement"),
    [
        (provisioning_json.load_provisioning_json, "provisioning_json_events"),
        (provisioning_xml.load_provisioning_xml, "provisioning_xml_events"),
    ],
)
def test_provisioning_files_load_exactly_once_across_batches_and_crashes(
    spark, lake, data_dir, tmp_path, load, statement
):
    files = collect_tuples(
        read_table(spark, data_dir, "provisioning_files"), "file_path", "file_text"
    )
    crashing_lake = CrashingLakehouse(lake)
    for batch in (files[::2], files[1::2]):
        write_files(tmp_path / "drop", dict(batch))
        crashing_lake.until_done(lambda: load(str(tmp_path / "drop"), crashing_lake))
    expected = [
        (
            dict.fromkeys(row) | {"file_path": row["file_path"], "quarantined": True}
            if row["quarantined"]
            else row
        )
        for row in records(run_duckdb_query(load_definition(statement), data_dir))
    ]
    assert_same_rows(load(str(tmp_path / "drop"), lake), expected)


def test_invalid_json_lines_are_quarantined_verbatim(lake, tmp_path):
    # Synthetic invalid JSON lines.
    invalid_lines = [
        '{"order_id": "x"}',
        '{"service_id": 1.5}',
        '{"event_time": "soon"}',
        '{"resources": "[]"}',
        ' {"cut',
        "[]",
    ]
    invalid_lines += ['{"order_id": {"k": 1, "k": 2}}', '{"order_id": "5"}']
    valid_lines = [
        "{}",
        '{"order_id": null, "resources": [1, {"a": 2}, null], "stage": " a ", "priority": []}',
    ]
    valid_lines.append(
        '{"resources": [{"k": 1, "k": 2}, 3], "event_time": "20240110T101500Z"}'
    )
    input_dir = write_files(
        tmp_path / "drop",
        {
            "a.json": "\r\n".join([*invalid_lines, "", " \t", *valid_lines]),
            "b.json": "",
        },
    )
    provisioning_json.load_provisioning_json(input_dir, lake)
    assert (
        list(
            by_key(lake.read(provisioning_json.QUARANTINE), "line_no", "line").values()
        )
        == invalid_lines
    )
    events = lake.read(provisioning_json.EVENTS)
    assert collect_tuples(events, "line_no", "stage", "resource_count") == [
        (11, None, 0),
        (12, " a ", 3),
        (13, None, 2),
    ]


def test_json_schema_is_inferred_once_from_the_first_events(lake, tmp_path):
    batches = [
        {"0.json": "not json"},
        {"1.json": '{"weight": 2.5, "urgent": true, "site": {"floor": 1}}'},
        {"2.json": '{"weight": "heavy", "urgent": false, "colour": "red"}'},
    ]
    for files in batches:
        provisioning_json.load_provisioning_json(
            write_files(tmp_path / "drop", files), lake
        )
    fields = ["weight", "urgent", "site", "colour"]
    assert collect_tuples(
        provisioning_json.typed_events(lake, fields), "file_path", *fields
    ) == [
        ("1.json", 2.5, True, '{"floor":1}', None),
        ("2.json", None, False, None, "red"),
    ]
    assert collect_tuples(lake.read(provisioning_json.SCHEMA), "member_name") == [
        ("site",),
        ("urgent",),
        ("weight",),
    ]


def test_json_fields_from_every_batch_are_queryable(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(file_drop, "LISTING_BYTES_PER_BATCH", 2000)
    fields = ["siteId", "rack-no", *(f"member_{number}" for number in range(250))]
    files = {f"{name}.json": json.dumps({name: 1}) for name in fields}
    provisioning_json.load_provisioning_json(
        write_files(tmp_path / "drop", files), lake
    )
    assert lake.read(provisioning_json.EVENTS).select("batch_id").distinct().count() > 1
    events = records(provisioning_json.typed_events(lake, fields))
    assert [event[event["file_path"].removesuffix(".json")] for event in events] == [
        1.0
    ] * len(fields)


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    nested = '{"a": null, "site": {"k": 1, "k": 2}}'
    files = create_df(
        spark,
        "provisioning_files",
        [("a.json", at(), '{"a": 1, "a": "x", "A": null}\n' + nested)],
    )
    drift = provisioning_json.schema_drift(files)
    assert collect_tuples(
        drift, "member_name", "json_type", "record_count", "type_conflict"
    ) == [
        ("A", "null", 1, False),
        ("a", "null", 1, False),
        ("a", "string", 1, False),
        ("site", "object", 1, False),
    ]


def test_schema_drift_reports_every_field_of_wide_record(spark):
    line = json.dumps({f"member_{number}": number for number in range(50_000)})
    files = create_df(spark, "provisioning_files", [("a.json", at(), line)])
    assert provisioning_json.schema_drift(files).count() == 50_000


def test_xml_load_parses_events_and_quarantines_invalid_input(lake, tmp_path):
    document = """<?xml version="1.0"?>
        <provisioning>
          <event event_id=" e1 "><order_id> 5 </order_id><remark> a &amp; <![CDATA[<b>]]> </remark>
            <resource kind="port">p1</resource><resource/><colour>red</colour></event>
          <event/>
          <event event_id="e3"><service_id>unknown</service_id></event>
          <archive><event event_id="nested"/></archive>
        </provisioning>"""
    # Synthetic malformed XML files.
    malformed_files = {
        "cut.xml": document[:-9],
        "empty.xml": "",
        "twice.xml": document + "<provisioning/>",
    }
    input_dir = write_files(
        tmp_path / "drop",
        {"good.xml": "\ufeff" + document, "none.xml": "<a/>", **malformed_files},
    )
    provisioning_xml.load_provisioning_xml(input_dir, lake)

    events = lake.read(provisioning_xml.EVENTS)
    assert collect_tuples(
        events, "event_id", "order_id", "remark", "resource_count"
    ) == [
        ("e1", 5, "a & <b>", 2),
        (None, None, None, 0),
    ]
    quarantined = by_key(
        lake.read(provisioning_xml.QUARANTINE), "file_path", "rejected_text"
    )
    assert "unknown" in quarantined.pop("good.xml")
    assert quarantined == malformed_files


def test_xml_names_are_case_sensitive_and_only_internal_entities_are_expanded(
    spark, tmp_path
):
    external_dir = write_files(tmp_path, {"outside.txt": "must not be read"})
    document = f"""<!DOCTYPE provisioning [<!ENTITY who "field team"><!ENTITY far SYSTEM "{external_dir}/outside.txt">]>
        <provisioning><event Event_ID="x" order_type="&who;">
          <Stage>X</Stage><ORDER_ID>x</ORDER_ID><remark>by &who;&far;</remark><event_time>20240110T00Z</event_time>
        </event><Event/></provisioning>"""
    events = provisioning_xml.decode_documents(
        create_df(spark, "provisioning_files", [("a.xml", at(), document)])
    )
    assert collect_tuples(events, *provisioning_xml.EVENT_COLUMNS, "quarantined") == [
        (None, None, None, "field team", None, at(), "by field team", 0, False)
    ]
