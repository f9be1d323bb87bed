"""Write web pages to WARC archives, and read archives in parallel by byte range.

A task that starts mid-file cannot assume that the first magic bytes it finds mark a record boundary: a page may
quote a record, or be an archive itself. Tasks therefore only emit candidate record offsets, each with the offset
of its successor. Pointer jumping from the start of each file then finds the candidates on the real record chain.
A chain embedded in a payload is never reached, even if it ends on a real record boundary.
"""

import base64
import hashlib
import io
import itertools
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, length, lit, sha2, unhex, when

from trunkline.llm import warc_format
from trunkline.llm.arrays import CHUNK_BYTES, chunks, search_sorted
from trunkline.llm.corpus import deduplicate_by_id, stored
from trunkline.llm.warc_format import Record
from trunkline.operators.skew import skew_join, get_shuffle_partitions
from trunkline.sources.folders import list_files, open_folder
from trunkline.storage.control_files import qualify_path, resolve_hadoop_path
from trunkline.storage.scratch import IterationState

RECORD_ID_PREFIX = "urn:page:"
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BUFFER_BYTES = 2**20
_RECORD_OVERHEAD_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write a record for each page (`page_id`, `url`, `html`) to an empty folder, one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is written as
    a response, and the others as revisits that refer to it. Files are uncompressed if `gzip_level` is None. Returns
    `file_path` and `records`. Files get their final name only once complete, so task retries create no duplicates.

    A null `html` becomes an empty payload, and a null `url` an empty target URI. Pages are never truncated.
    Ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input writes no files.
    """
    spark = pages.sparkSession
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if file_system.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{folder} is not empty")

    unique_pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    unique_pages = unique_pages.selectExpr(
        "page_id", "coalesce(url, '') AS url", "binary(coalesce(html, '')) AS payload"
    )
    large_pages = unique_pages.filter(length("payload") >= min_revisit_bytes)
    digests = stored(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    responses = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    revisits = skew_join(
        digests, stored(responses.filter("copies > 1")), "digest", "page_id", "inner"
    )
    revisits = stored(
        revisits.filter("page_id < refers_to").select("page_id", "refers_to")
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_file,
        folder=qualify_path(spark, folder),
        date=date,
        gzip_level=gzip_level,
    )
    return stored(
        unique_pages.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "file_path string, records long"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under a folder, in ranges of `range_bytes`.

    Returns `file_path`, `offset`, `record_type`, `record_id`, `target_uri`, `refers_to` (a record id), all header
    `fields` and the `payload`, which is null for revisits. If corruption breaks a file's record chain, one row of
    type `damaged` marks the offset and the rest of the file is skipped. Empty files and folders return no rows.
    """
    folder = qualify_path(spark, folder)
    files = (
        list_files(spark, folder)
        .filter(col("file_path").rlike(r"\.warc(\.gz)?$"))
        .select("file_path")
    )
    offset_schema = "file_path string, size long, offset long"
    ranges = stored(
        files.mapInArrow(
            partial(_list_ranges, folder=folder, range_bytes=range_bytes), offset_schema
        )
    )

    num_partitions = max(get_shuffle_partitions(spark), ranges.count() // 4)
    find_candidates = partial(
        _find_candidate_records, folder=folder, range_bytes=range_bytes
    )
    candidates = ranges.repartition(num_partitions, "file_path", "offset").mapInArrow(
        find_candidates, f"{offset_schema}, leaves_to long"
    )
    entry_offsets = _find_range_entry_offsets(
        ranges.filter("offset = 0"), stored(candidates)
    )

    read_partition = partial(_read_ranges, folder=folder, range_bytes=range_bytes)
    record_schema = (
        "file_path string, offset long, fields map<string, string>, payload binary"
    )
    records = entry_offsets.repartition(
        num_partitions, "file_path", "offset"
    ).mapInArrow(read_partition, record_schema)
    fields = col("fields")
    return records.select(
        "file_path",
        "offset",
        when(fields.isNull(), DAMAGED)
        .otherwise(fields["warc-type"])
        .alias("record_type"),
        btrim(fields["warc-record-id"], lit("<> ")).alias("record_id"),
        fields["warc-target-uri"].alias("target_uri"),
        btrim(fields["warc-refers-to"], lit("<> ")).alias("refers_to"),
        "fields",
        when(fields["warc-type"] != "revisit", col("payload")).alias("payload"),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's `columns` from the record it refers to, or with null if that is not in `records`."""
    originals = records.filter("record_type != 'revisit'").select(
        col("record_id").alias("refers_to"), *columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    resolved = skew_join(
        revisits,
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        spread_by="record_id",
    )
    return records.filter("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved
    )


def _encode_page_record(
    page: dict[str, Any], date: str, gzip_level: int | None
) -> bytes:
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{RECORD_ID_PREFIX}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER.format(len(payload)).encode()
    if page["refers_to"] is None:
        return warc_format.encode(fields, header + payload, gzip_level)
    fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{RECORD_ID_PREFIX}{page['refers_to']}>"
    return warc_format.encode(fields, header, gzip_level)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    page_chunks = chunks(batches, "payload")
    if (first_chunk := next(page_chunks, None)) is None:
        return
    task_context = TaskContext.get()
    file_system = open_folder(folder)
    num_records = 0
    file_name = f"part-{task_context.partitionId():06}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_name = f"{file_name}.{task_context.taskAttemptId()}.open"
    with file_system.open_output_stream(temp_name, compression=None) as file:
        for chunk in itertools.chain([first_chunk], page_chunks):
            file.write(
                b"".join(
                    _encode_page_record(page, date, gzip_level)
                    for page in chunk.to_pylist()
                )
            )
            num_records += chunk.num_rows
    file_system.move(temp_name, file_name)
    yield pa.record_batch({"file_path": [file_name], "records": [num_records]})


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_offset_batch(
    path: str, file_size: int, offsets: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    file_columns = {
        "file_path": pa.repeat(path, len(offsets)),
        "size": np.full(len(offsets), file_size),
    }
    return pa.record_batch({**file_columns, "offset": offsets, **extra_columns})


def _list_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(folder)
    for row in _rows(batches):
        file_size = file_system.get_file_info(row["file_path"]).size
        yield _build_offset_batch(
            row["file_path"], file_size, np.arange(0, file_size, range_bytes)
        )


def _open(folder: str, path: str) -> BinaryIO:
    return io.BufferedReader(open_folder(folder).open_input_file(path), _BUFFER_BYTES)


def _find_all(file: BinaryIO, magic: bytes, start: int, end: int) -> Iterator[int]:
    for block_start in range(start, end, _BUFFER_BYTES):
        file.seek(block_start)
        block = file.read(min(_BUFFER_BYTES, end - block_start) + len(magic) - 1)
        position = -1
        while (position := block.find(magic, position + 1)) >= 0:
            yield block_start + position


def _find_candidate_records(
    batches: Iterator[pa.RecordBatch], folder: str, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate offset whose record chain exits its byte range, with the exit offset as `leaves_to`."""
    for path, file_size, start in map(dict.values, _rows(batches)):
        end, compressed = min(start + range_bytes, file_size), path.endswith(".gz")
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
        with _open(folder, path) as file:
            candidates = list(_find_all(file, magic, start, end))
            links = [
                (
                    offset,
                    warc_format.find_next_record_offset(
                        file, offset, file_size, compressed
                    ),
                )
                for offset in candidates
            ]
        if links := [link for link in links if link[1]]:
            offsets, next_offsets = np.array(links).T
            # Resolve jumps within the range locally, since they need no shuffle.
            while (lookup := search_sorted(offsets, next_offsets))[1].any():
                next_offsets = np.where(
                    lookup[1], next_offsets[lookup[0]], next_offsets
                )
            yield _build_offset_batch(
                path,
                file_size,
                offsets[next_offsets >= end],
                leaves_to=next_offsets[next_offsets >= end],
            )


def _find_range_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the offsets where each file's real record chain enters a range. Each iteration doubles the jump distance."""
    key_columns = file_starts.columns
    jump_targets = candidates.select(
        "file_path", "size", col("leaves_to").alias("offset")
    ).filter("offset < size")
    entries = (
        file_starts.union(jump_targets).distinct().join(candidates, key_columns, "left")
    )
    state = IterationState()
    entries = state.advance(entries.withColumn("reached", col("offset") == 0))
    while not (frontier := entries.filter("reached AND leaves_to < size")).isEmpty():
        newly_reached = frontier.select(
            "file_path",
            "size",
            col("leaves_to").alias("offset"),
            lit(True).alias("landed"),
        )
        next_jumps = entries.selectExpr(
            "file_path", "offset AS leaves_to", "leaves_to AS then_to"
        )
        joined = entries.join(newly_reached, key_columns, "left").join(
            next_jumps, ["file_path", "leaves_to"], "left"
        )
        entries = joined.selectExpr(
            *key_columns, "then_to AS leaves_to", "coalesce(landed, reached) AS reached"
        )
        entries = state.advance(entries)
    return entries.filter("reached").select(key_columns)


def _read_range(
    file: BinaryIO, file_size: int, end: int, compressed: bool
) -> Iterator[tuple[int, Record | None]]:
    """Yield (offset, record) from the current position up to `end`. On a corrupt record, yield (offset, None) and stop."""
    while (offset := file.tell()) < end:
        if not compressed:
            record = warc_format.read_record(file, file_size)
            yield offset, record
            if record is None:
                return
        elif (member := warc_format.read_gzip_member(file)) and member.startswith(
            warc_format.PLAIN_MAGIC
        ):
            for _, record in _read_range(
                io.BytesIO(member), len(member), len(member), compressed=False
            ):
                yield offset, record
        else:
            yield offset, None
            return


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, file_size, entry_offset in map(dict.values, _rows(batches)):
        end = min((entry_offset // range_bytes + 1) * range_bytes, file_size)
        with _open(folder, path) as file:
            file.seek(entry_offset)
            for offset, record in _read_range(
                file, file_size, end, path.endswith(".gz")
            ):
                content = (
                    {"fields": list(record.fields.items()), "payload": record.payload}
                    if record
                    else {}
                )
                rows.append({"file_path": path, "offset": offset, **content})
                buffered_bytes += (
                    len(content.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
