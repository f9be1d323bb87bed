"""Tests for which events in an XML export retain their raw text."""

from tests.support import create_df, collect_tuples
from trunkline.bronze.provisioning_xml import _parse_raw_events, decode_documents


def test_raw_xml_is_retained_only_for_potentially_invalid_events(spark):
    # Synthetic events, some with deliberately corrupted values.
    valid = [
        "<order_id>7</order_id>",
        "<event_time>2024-02-29T23:59:59.5-14:59</event_time>",
    ]
    invalid = [f"<order_id>{'9' * 19}</order_id>", "<service_id>٣</service_id>"]
    invalid += [
        f"<event_time>{time}</event_time>"
        for time in ("2023-02-29T00:00:00Z", "2024-01-01T00:00:00+19:00")
    ]
    events = [f"<event>{content}</event>" for content in valid + invalid]
    export = f"<provisioning>{''.join(events)}</provisioning>"
    expected = [None] * len(valid) + events[len(valid) :]

    assert [
        event["source_text"] for event in _parse_raw_events("a.xml", export)
    ] == expected
    decoded = decode_documents(
        create_df(spark, "file_path string, file_text string", [("a.xml", export)])
    )
    assert collect_tuples(decoded, "event_no", "rejected_text") == list(
        enumerate(expected, 1)
    )
