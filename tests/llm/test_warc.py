"""Tests for reading and writing WARC archives. All pages and forged or damaged records are synthetic."""

import gzip

import pytest

from tests.llm.corpora import run_reference_query, random_text, with_conflicting_columns
from tests.support import assert_same_rows, at, create_df, collect_tuples, write_files
from trunkline.llm.queries import archived_pages
from trunkline.llm.warc import read_archives, resolve_revisits, write_archives
from trunkline.llm.warc_format import encode

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id, block, gzip_level=None):
    return encode(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<{record_id}>"}, block, gzip_level
    )


def test_report_matches_reference_query(spark, data_dir):
    assert_same_rows(
        archived_pages(spark, data_dir), run_reference_query("archived_pages", data_dir)
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, gzip_level):
    large_html, small_html = "é" * 500, "x" * 999
    html_by_id = {
        1: large_html,
        2: large_html,
        3: large_html,
        4: small_html,
        5: small_html,
        6: None,
        7: "",
        8: "\r\n\r\n\x00",
        9: random_text(1, 300_000),
    }
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        rows[0],
        (None, None, large_html),
        (10, None, "a"),
        (11, "u\r\nContent-Length: 0", "b"),
    ]
    pages_df = with_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    files_df = write_archives(pages_df, str(tmp_path), at(), gzip_level=gzip_level)
    assert sum(count for _, count in collect_tuples(files_df)) == 11

    records_df = resolve_revisits(
        read_archives(spark, str(tmp_path), range_bytes=500_000), "payload"
    )
    revisit = ("revisit", "urn:page:3")
    response = ("response", None)
    assert collect_tuples(
        records_df, "record_id", "record_type", "refers_to", "payload"
    ) == sorted(
        (
            f"urn:page:{page_id}",
            *(revisit if page_id < 3 else response),
            (html or "").encode(),
        )
        for page_id, html in (html_by_id | {10: "a", 11: "b"}).items()
    )
    content = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    assert (gzip.decompress(content) if gzip_level else content).count(
        b"WARC/1.1\r\nWARC-Type: "
    ) == 11


def test_reader_ignores_embedded_records_and_flags_damaged_records(spark, tmp_path):
    files = {"empty.warc": b"", "notes.txt": record("ignored", b"")}
    expected = []
    for path, gzip_level in (("plain.warc", None), ("deep/stored.warc.gz", 0)):
        forged = record("forged", b"x" * 90, gzip_level)
        # With its trailing CRLFs removed, an uncompressed forged record ends at the same offset as the enclosing record.
        blocks = [
            b"",
            forged * 12,
            forged * 3 + forged[:-4],
            b"WARC/1.1\r\n" * 50,
            b"\x1f\x8b\x08" * 99,
        ] * 5
        encoded_records = [
            record(f"true{i}", block, gzip_level) for i, block in enumerate(blocks)
        ]
        files[path] = b"".join(encoded_records)
        expected += [
            (path, len(b"".join(encoded_records[:i])), "resource", f"true{i}", block)
            for i, block in enumerate(blocks)
        ]
        files[f"cut/{path}"] = encoded_records[0] + encoded_records[1][:-20]
        expected += [(f"cut/{path}", 0, "resource", "true0", b"")]
        expected += [(f"cut/{path}", len(encoded_records[0]), "damaged", None, None)]
    files["junk.warc"] = b"junk" + files["plain.warc"]
    expected.append(("junk.warc", 0, "damaged", None, None))

    records_df = read_archives(spark, write_files(tmp_path, files), range_bytes=301)
    assert collect_tuples(
        records_df, "file_path", "offset", "record_type", "record_id", "payload"
    ) == sorted(expected)


def test_write_to_non_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(
            create_df(spark, PAGE_SCHEMA, []),
            write_files(tmp_path, {"old.warc": ""}),
            at(),
        )


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert (
        collect_tuples(
            write_archives(create_df(spark, PAGE_SCHEMA, []), str(tmp_path), at())
        )
        == []
    )
    assert collect_tuples(read_archives(spark, str(tmp_path))) == []
