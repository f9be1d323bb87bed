"""Tests for column expressions, with cases on both sides of each boundary."""

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, create_df, records
from trunkline.defaults import Period
from trunkline.functions import alarms, scores
from trunkline.functions.json import (
    json_text,
    extract_field_text,
    object_members,
    parse_object,
)
from trunkline.functions.numbers import floor_div
from trunkline.functions.time import parse_iso_time, utc_day, utc_hour


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input in `cases` (a value or a tuple of values) to its expected result."""

    def assert_cases(schema, expression, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = records(
            create_df(spark, schema, rows).select(expression.alias("result"))
        )
        assert (
            dict(zip(cases, (row["result"] for row in results), strict=True)) == cases
        )

    return assert_cases


def test_network_status(check):
    cases = {"ACTIVE": "AVAILABLE", "MAINTENANCE": "LIMITED"}
    default_cases = dict.fromkeys(
        ["DOWN", "active", "ACTIVE ", "", None], "UNAVAILABLE"
    )
    check("status string", scores.network_status(col("status")), cases | default_cases)


def test_data_quality_score(check):
    cases = {
        ("h", "ip"): 100,
        ("", ""): 100,
        ("h", None): 80,
        (None, "ip"): 80,
        (None, None): 50,
    }
    check(
        "host string, ip string",
        scores.data_quality_score(col("host"), col("ip")),
        cases,
    )


def test_network_health_score(check):
    cases = {
        (0, 0): 100,
        (5, 5): 100,
        (6, 0): 75,
        (10, 0): 75,
        (11, 0): 50,
        (20, 0): 50,
        (21, 5): 25,
    }
    cases |= {(0, 6): 0, (21, 6): 0}
    check(
        "alarms long, critical long",
        scores.network_health_score(col("alarms"), col("critical")),
        cases,
    )


def test_customer_health(check):
    cases = {
        (10, 5): "GOOD",
        (11, 5): "NEEDS_ATTENTION",
        (6, 6): "AT_RISK",
        (11, 6): "AT_RISK",
    }
    check(
        "tickets long, critical long",
        scores.customer_health(col("tickets"), col("critical")),
        cases,
    )


def test_churn_risk(check):
    cases = {
        (4, 29, 2): "HIGH",
        (4, -1, 0): "HIGH",
        (4, 30, 2): "LOW",
        (3, 0, 2): "LOW",
    }
    cases |= {(4, None, 2): "LOW", (4, None, 1): "MEDIUM", (0, 5, 1): "MEDIUM"}
    risk = scores.churn_risk(col("critical"), col("days"), col("services"))
    check("critical long, days int, services long", risk, cases)


def test_upsell_opportunity(check):
    cases = {
        ("GOOD", 2): "HIGH",
        ("GOOD", 3): "MEDIUM",
        ("AT_RISK", 2): "LOW",
        ("NEEDS_ATTENTION", 9): "LOW",
    }
    check(
        "health string, active long",
        scores.upsell_opportunity(col("health"), col("active")),
        cases,
    )


def test_event_category(check):
    cases = {
        "LINK_DOWN": "CONNECTIVITY",
        "MEMORY_UTILIZATION": "PERFORMANCE",
        "AUTH_FAILURE": "SECURITY",
    }
    default_cases = dict.fromkeys(
        ["link_down", "LINK_DOWN ", "FAN_FAILURE", None], "OTHER"
    )
    check("alarm_type string", alarms.event_category(), cases | default_cases)


def test_only_canonical_integers_parse_as_element_ids(check):
    cases = {"7": 7, "0": 0, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys(
        ["07", " 7", "7\n", "+7", "-0", "7.0", "eq-7", "٧", "", str(2**63), None]
    )
    check("equipment_id string", alarms.named_element(), cases | invalid_cases)


def test_alarm_value(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        '"42.5"': "42.50",
        "7": "7.00",
        "1.5e2": "150.00",
        "9999999999.994": "9999999999.99",
    }
    invalid = [
        "9999999999.995",
        "1e30",
        '"1e-999999999"',
        '"n/a"',
        '"1,5"',
        '""',
        "true",
        "null",
        "[1]",
    ]
    invalid.append(f'"{"1" * 100_000}x"')
    cases = {
        f'{{"alarm_value": {text}}}': Decimal(value) for text, value in valid.items()
    }
    cases |= {f'{{"alarm_value": {text}}}': None for text in invalid}
    cases[
        '{"more": {"alarm": 1, "alarm": 2}, "alarm_value": 1.00499999999999999999}'
    ] = Decimal(1)
    cases['{"alarm\\u005fvalue": 3}'] = Decimal(3)
    # Synthetic invalid `details` payloads.
    cases |= dict.fromkeys(
        [
            '{"last": {"alarm_value": 1}}',
            '{"alarm_value": 1, "x',
            '[{"alarm_value": 1}]',
            None,
        ]
    )
    check("details string", alarms.alarm_value(), cases)


def test_clock_tolerance_is_plus_or_minus_one_day_inclusive(check):
    cases = {(at(days=1), at()): True, (at(days=-1), at()): True, (None, at()): False}
    cases |= {
        (at(days=1, microseconds=1), at()): False,
        (at(days=-1, microseconds=-1), at()): False,
    }
    check(
        "event_time timestamp, ingestion_time timestamp",
        alarms.is_within_clock_tolerance(),
        cases,
    )


def test_parse_iso_time(check):
    cases = {
        "2024-01-10T00:00:00Z": at(),
        "2024-01-10T00:00:00.000001": at(microseconds=1),
        "2024-01-10T02:00:00+02:00": at(),
        "2024-01-09T18:30-0530": at(),
        "2024-01-10 01:00:00,5+01": at(milliseconds=500),
        "2024-01-10": at(),
        "20240110T101500Z": at(hours=10, minutes=15),
        "20240110T1015+0100": at(hours=9, minutes=15),
        "2024-01-10T10Z": at(hours=10),
        "2024-010T00:00": at(),
        "2024-W02-3": at(),
        "2020W535": datetime(2021, 1, 1, tzinfo=UTC),
    }
    invalid = [
        "2024",
        "10:30",
        "2024-02-30T00:00:00Z",
        "2024-01-10T25:00",
        "now",
        "",
        None,
    ]
    invalid += ["2023-366", "2024-W53-1"]
    check("text string", parse_iso_time(col("text")), cases | dict.fromkeys(invalid))


def test_utc_day_and_hour_handle_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(
        "time timestamp",
        utc_day("time"),
        {at(hours=23): date(2024, 1, 10), pre_epoch: date(1969, 12, 31)},
    )
    hour_cases = {
        at(minutes=59): at(),
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC),
    }
    check("time timestamp", utc_hour("time"), hour_cases)


def test_floor_division_is_exact(check):
    values = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    check(
        "value long",
        floor_div(col("value"), 1000),
        {value: value // 1000 for value in values},
    )


def test_month_starts_span_year_boundary():
    months = Period(date(2023, 11, 20), date(2024, 1, 1)).month_starts()
    assert months == [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]


@pytest.mark.parametrize(
    "parse",
    [lambda text: parse_object(text, ["a", "b"]), object_members],
    ids=["struct", "map"],
)
def test_only_well_formed_json_objects_are_parsed(check, parse):
    # Synthetic, deliberately malformed JSON.
    valid_json = '{"a": "x\\n", "b": [1, {"c": null}], "d": {"e": -1.5e3}, "f": true}'
    rng = random.Random(1)
    texts = {valid_json[:pos] for pos in range(len(valid_json) + 1)} | {
        valid_json[pos:] for pos in range(len(valid_json))
    }
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice([*"{}[],:\"'x0 \t", ""])
            + valid_json[pos + rng.randrange(2) :]
        )
    texts |= {
        "{}",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        '{"a": NaN}',
        "{1: 2}",
        '{"a": 1 : 2}',
        '""',
        "7",
    }
    texts |= {
        valid_json + suffix
        for suffix in (
            ",{}]} garbage",
            ',{"end":"here"}]} garbage',
            '],"items":[{}',
            '],"x":[1',
        )
    }

    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    is_parsed = parse(col("text")).isNotNull()
    check("text string", is_parsed, {text: is_object(text) for text in texts})


def test_flat_object_field_extraction_matches_json_parser(check):
    # Synthetic, deliberately malformed JSON.
    valid_json = '{"unit":"°C","level":-60.25,"slot":0,"note":"level"}'
    rng = random.Random(2)
    texts = {
        valid_json,
        '{"level":1,"level":2}',
        '{"note":"\\",\\"level\\":1"}',
        '{"level":01}',
        '{"a":"\t","level":1}',
    }
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice([*'{},:"\\.-70 \n', ""])
            + valid_json[pos + rng.randrange(2) :]
        )

    def parse_level(text):
        try:
            return float(json.loads(text)["level"])
        except (ValueError, KeyError):
            return None

    check(
        "text string",
        extract_field_text(col("text"), "level").cast("double"),
        {text: parse_level(text) for text in texts},
    )


def assert_flat_objects_use_fast_path(spark, monkeypatch, parse, fast_path_name):
    # Synthetic, deliberately malformed JSON.
    valid_json = '{"a":"\\"é😀\\"", "c" : -1.5e3,"b":"","d":true,"e":null}'
    flat_objects = {
        valid_json,
        " {} ",
        '{"b":null,"a":"null"}',
        '{"a":"\'","b":false,"":0}',
        '{"c":"\\",\\"a\\":1"}',
    }
    rng = random.Random(3)
    texts = flat_objects | {
        None,
        "",
        '{"a":1,"a":null}',
        '{"b":1,"b":"2"}',
        '{"a":[1]}',
        "\x01" * 3 + "}",
    }
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.add(
            valid_json[:pos]
            + rng.choice([*'{},:"\\.-0abn \n\x01', ""])
            + valid_json[pos + rng.randrange(2) :]
        )
    df = create_df(spark, "text string", [(text,) for text in texts])

    def parse_without(*disabled_functions):
        with monkeypatch.context() as patch:
            for name in disabled_functions:
                patch.setattr(f"trunkline.functions.json.{name}", lambda *_: lit(None))
            return dict(df.select("text", parse(col("text"))).collect())

    parser_results = parse_without(fast_path_name)
    fast_path_results = parse_without("_parse")
    assert parse_without() == parser_results
    assert all(fast_path_results[text] is not None for text in flat_objects)


def test_parse_object_uses_fast_path_for_flat_objects(spark, monkeypatch):
    assert_flat_objects_use_fast_path(
        spark, monkeypatch, lambda text: parse_object(text, ["a", "b"]), "_flat_object"
    )


def test_object_members_uses_fast_path_for_flat_objects(spark, monkeypatch):
    assert_flat_objects_use_fast_path(
        spark, monkeypatch, object_members, "_flat_members"
    )


def test_non_string_values_preserve_source_text(check):
    values = [
        "12345678901234567890.12",
        "1e3",
        "1e400",
        "-0.0",
        "true",
        "[1.10,[],null]",
        "{}",
    ]
    values += ['{"k":1.00499999999999999999,"k":"1.0","\'":"\'","":"","q":"a\\"b\\\\"}']
    cases = {f'{{"member": {value}}}': value for value in values} | {
        '{"member": "\'1e3\\u00b0"}': "'1e3°"
    }
    check(
        "text string", json_text(parse_object(col("text"), ["member"])["member"]), cases
    )
