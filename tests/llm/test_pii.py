"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from tests.llm.corpora import documents, random_text, sample_texts
from tests.support import by_key, records, collect_tuples
from trunkline.llm.pii import (
    BASE_KINDS,
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    redact_personal_data,
)
from trunkline.llm.queries import personal_data_report


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings_df):
    return {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in spans]
        for doc_id, spans in by_key(findings_df, "doc_id", "spans").items()
    }


def test_report_base_spans_match_reference(spark, data_dir):
    texts = sample_texts(data_dir)
    report = records(personal_data_report(spark, data_dir))
    assert len(report) == len(texts) and any(row["spans"] for row in report)
    for row in report:
        expected = reference_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.startswith(BASE_KINDS)
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in BASE_KINDS
        )


def test_base_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "7",
        "1.2",
        "0255",
        "256",
        "4111 1111",
        "1111",
        "😀",
        "\n",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=40)) for doc_id in range(10, 400)}
    texts |= {
        0: None,
        1: "",
        2: "a@b.c_d@e.f",
        3: "😀 +4111 1111 1117 and 1.2.3.4@example.com",
        4: "999.1.1.1.1 then 00000000000000000001.2.3.4, 99999999999999999999.2.3.4",
    }
    # The naive reference regexes would take minutes or overflow the stack on this input.
    pathological_text = (
        "x" * 200_000
        + " "
        + "1 " * 50_000
        + "x"
        + "7" * 200_000
        + "@b"
        + ".c" * 50_000
        + " 1.2.3.4"
    )
    actual = collect_spans(
        find_personal_data(
            documents(spark, texts | {5: pathological_text}),
            DisclosurePolicy(generalise_from=2),
        )
    )
    assert actual.pop(5) == [("email", 300_001, 600_004), ("ip", 600_005, 600_012)]
    assert actual == {doc_id: reference_spans(text) for doc_id, text in texts.items()}


def test_revealing_terms_are_removed_or_generalised(spark, as_if_large):
    texts = {
        doc_id: f"write to us at {random_text(doc_id, 8)}" for doc_id in range(100, 200)
    }
    texts |= {
        doc_id: f"Write to Quillon, Larkhollow, at q@example.com{'!' * doc_id}"
        for doc_id in range(4)
    }
    texts |= {
        4: "😀 The road to LARKHOLLOW.",
        5: "Onlyhere 10.0.0.1",
        6: "Copied",
        7: "To Grey Fever.",
    }
    texts |= dict.fromkeys(range(10, 19), "Copied 10.0.0.2")
    docs_df = documents(spark, texts)
    policy = DisclosurePolicy(generalise_from=0.9, protected_terms=("grey fever",))

    partial_disclosure = 1 + math.log(4 / 5) / math.log(len(texts) / 4)
    assert collect_tuples(find_revealing_terms(docs_df, policy)) == [
        ("larkhollow", pytest.approx(partial_disclosure), "email"),
        ("onlyhere", pytest.approx(1), "ip"),
        ("quillon", pytest.approx(1), "email"),
    ]
    redacted = by_key(
        redact_personal_data(docs_df, find_personal_data(docs_df, policy)),
        "doc_id",
        "text",
    )
    assert redacted == texts | {
        **{
            doc_id: f"Write to , [email-related], at [email]{'!' * doc_id}"
            for doc_id in range(4)
        },
        4: "😀 The road to [email-related].",
        5: " [ip]",
        7: "To [protected].",
        **dict.fromkeys(range(10, 19), "Copied [ip]"),
    }


def test_context_window_extends_past_matches_of_same_kind(spark):
    texts = {
        1: "Alice Moreno, 42 Elm Street, card 4111 1111 1111 1111",
        2: "far b1 ab12cd 1999 b4 😀 b5 b6 b7 b8 b9 bx 5555-5555-5555-4444 a1 77 a3 e55f a5 a6 a7 a8 a9 ax beyond",
        3: "first 10.0.0.1 then 20.3.3.2 last",
        4: "glued378282246310005on",
        5: "nothing here",
    }
    expected = {
        "alice",
        "moreno",
        "42",
        "elm",
        "street",
        "card",
        texts[4],
        *re.findall(r"\w+", texts[3]),
    }
    expected |= set(re.findall(r"\w+", texts[2])) - {"far", "beyond", "5555", "4444"}
    assert {
        row["term"] for row in records(find_revealing_terms(documents(spark, texts)))
    } == expected


def test_heading_term_reveals_recurring_signature_at_any_distance(spark):
    body = random_text(1, 40)
    texts = dict.fromkeys(range(10, 30), body)
    texts |= {
        doc_id: f"Quillon {body} q@example.com{'!' * doc_id}" for doc_id in range(3)
    }
    texts |= dict.fromkeys((3, 4), f"Larkhollow {body} once@example.org")
    assert collect_tuples(find_revealing_terms(documents(spark, texts))) == [
        ("quillon", pytest.approx(1), "email")
    ]


def test_overlapping_spans_merge_into_one_mask(spark):
    docs_df = documents(
        spark,
        {
            1: "Call +4111 1111 1117 or 1.2.3.4@example.com now",
            2: None,
            3: "Call now or",
        },
    )
    redacted_df = redact_personal_data(docs_df, find_personal_data(docs_df))
    assert collect_tuples(redacted_df) == [
        (1, "Call [phone] or [email] now"),
        (2, ""),
        (3, "Call now or"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_personal_data(documents(spark, {}))) == []
