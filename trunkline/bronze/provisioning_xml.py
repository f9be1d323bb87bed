"""Ingestion of the provisioning system's XML exports: documents with `event` elements under a single root."""

import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from trunkline.bronze.file_drop import load_new_files
from trunkline.functions.numbers import parse_integer
from trunkline.functions.text import decode_utf8
from trunkline.functions.time import parse_iso_time
from trunkline.operators.rows import union_all
from trunkline.storage.lakehouse import Lakehouse, Table
from trunkline.storage.scratch import cached

EVENTS = Table("bronze", "provisioning_xml_events")
QUARANTINE = Table("bronze", "provisioning_xml_quarantine")

# Declared schema. Values are read as strings, so an invalid value affects only its own event.
ATTRIBUTES = ("event_id", "order_type")
CHILDREN = ("order_id", "service_id", "stage", "event_time", "remark")
EVENT_COLUMNS = (
    "event_id",
    "order_id",
    "service_id",
    "order_type",
    "stage",
    "event_time",
    "remark",
    "resource_count",
)
EVENT_KEY = ("file_path", "event_no")
_FIELD_PARSERS = {
    "order_id": parse_integer,
    "service_id": parse_integer,
    "event_time": parse_iso_time,
}
_RAW_EVENT_SCHEMA = pa.schema(
    dict.fromkeys(("file_path", *ATTRIBUTES, *CHILDREN, "source_text"), pa.string())
    | dict.fromkeys(("event_no", "resource_count"), pa.int32())
)
_EVENTS_PER_BATCH = 10_000
_WHITE_SPACE = " \t\r\n"
_SIMPLE_ID_PATTERN = re.compile(r"\d{1,18}", re.ASCII)
_SIMPLE_TIME_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-](0\d|1[0-4]):[0-5]\d)",
    re.ASCII,
)
_FAST_PATH_PATTERNS = {
    parse_integer: _SIMPLE_ID_PATTERN,
    parse_iso_time: _SIMPLE_TIME_PATTERN,
}


def decode_documents(files: DataFrame) -> DataFrame:
    """Parse the `file_text` of `.xml` files into one row per event, with a 1-based `event_no`.

    An event with an unparseable ID or timestamp is marked `quarantined`. A malformed file yields a single
    quarantined row with `event_no` 0. `rejected_text` contains the XML of the rejected event or file.
    """
    documents = (
        files.where(col("file_path").endswith(".xml"))
        .select("file_path", "file_text")
        .fillna("")
    )
    events = documents.mapInArrow(
        _parse_document_batches, from_arrow_schema(_RAW_EVENT_SCHEMA)
    )
    parsed = {name: parse(col(name)) for name, parse in _FIELD_PARSERS.items()}
    is_invalid = greatest(
        col("event_no") == 0,
        *(isnotnull(name) & parsed[name].isNull() for name in parsed),
    )
    validated = events.withColumns({**parsed, "quarantined": is_invalid})
    rejected_text = when(col("quarantined"), col("source_text"))
    return validated.select(
        *EVENT_KEY, *EVENT_COLUMNS, rejected_text.alias("rejected_text"), "quarantined"
    )


def load_provisioning_xml(folder: str, lake: Lakehouse) -> DataFrame:
    """Load new `.xml` files under `folder` and return the outcome of every event loaded so far."""
    load_new_files(
        lake, "provisioning_xml", folder, partial(_write_batch, lake), suffix=".xml"
    )
    valid_events = lake.read(EVENTS).select(
        "file_path", *EVENT_COLUMNS, lit(False).alias("quarantined")
    )
    return union_all(
        [
            valid_events,
            lake.read(QUARANTINE).select("file_path", lit(True).alias("quarantined")),
        ]
    )


def _write_batch(lake: Lakehouse, files: DataFrame, batch_id: int) -> None:
    text_files = files.select(
        "file_path", decode_utf8(col("file_bytes")).alias("file_text")
    )
    with cached(decode_documents(text_files)) as events:
        valid_events = events.where(~col("quarantined"))
        invalid_events = events.where("quarantined")
        lake.append_batch(
            EVENTS, valid_events.select(*EVENT_KEY, *EVENT_COLUMNS), batch_id, EVENT_KEY
        )
        lake.append_batch(
            QUARANTINE,
            invalid_events.select(*EVENT_KEY, "rejected_text"),
            batch_id,
            EVENT_KEY,
        )


def _parse_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = chain.from_iterable(
        _parse_raw_events(**file) for batch in batches for file in batch.to_pylist()
    )
    while chunk := list(islice(events, _EVENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RAW_EVENT_SCHEMA)


def _parse_raw_events(file_path: str, file_text: str) -> Iterator[dict]:
    """Yield raw events from an XML document, using one parser to check well-formedness and extract values.

    Internal entities are expanded and external entities are never fetched. Spark's XML reader is unsuitable
    because it stops at the end of the root element, is case-insensitive and does not support declared entities.
    """
    tree = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    try:
        parser.Parse(file_text, True)
    except expat.ExpatError:
        yield {"file_path": file_path, "event_no": 0, "source_text": file_text}
        return
    for event_no, event in enumerate(tree.close().findall("event"), start=1):
        values = {
            name: event.attrib[name] for name in ATTRIBUTES if name in event.attrib
        }
        values |= {
            child.tag: "".join(child.itertext())
            for child in event
            if child.tag in CHILDREN
        }
        values = {name: value.strip(_WHITE_SPACE) for name, value in values.items()}
        yield values | {
            "file_path": file_path,
            "event_no": event_no,
            "resource_count": len(event.findall("resource")),
            "source_text": (
                None
                if _passes_fast_validation(values)
                else ElementTree.tostring(event, "unicode")
            ),
        }


def _passes_fast_validation(values: dict[str, str]) -> bool:
    """Return whether the event is guaranteed to pass validation.

    This lets the caller skip serializing the event back to XML, which costs more than parsing it.
    """
    if not all(
        _FAST_PATH_PATTERNS[parse].fullmatch(values[name])
        for name, parse in _FIELD_PARSERS.items()
        if name in values
    ):
        return False
    try:
        return "event_time" not in values or bool(
            datetime.fromisoformat(values["event_time"])
        )
    except ValueError:
        return False
