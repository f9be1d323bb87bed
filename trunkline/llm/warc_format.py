"""Encode and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):[ \t]*(.*)\r\n")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 2**26
_READ_BYTES = 2**13


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with headers stripped if it is an HTTP message. Transfer encodings are not decoded."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def encode(fields: Mapping[str, str], block: bytes, gzip_level: int | None) -> bytes:
    """Serialize a record. Line breaks in field values are percent-encoded to prevent header injection."""
    escaped_fields = {
        name: value.replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in escaped_fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def find_next_record_offset(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the next record's offset, or None if no valid record starts at `offset`. Does not buffer the content block."""
    file.seek(offset)
    if compressed:
        prefix = _inflate(file, keep=len(PLAIN_MAGIC))
        return file.tell() if prefix == PLAIN_MAGIC else None
    fields = _read_fields(file)
    if (
        fields is None
        or (block_end := file.tell() + int(fields["content-length"])) > file_size
    ):
        return None
    file.seek(block_end)
    return file.tell() if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def read_record(file: BinaryIO, file_size: int) -> Record | None:
    """Read the uncompressed record at the current file position, or return None if it is corrupt."""
    fields = _read_fields(file)
    if fields is None or file.tell() + int(fields["content-length"]) > file_size:
        return None
    block = file.read(int(fields["content-length"]))
    return Record(fields, block) if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def read_gzip_member(file: BinaryIO) -> bytes | None:
    """Decompress the gzip member at the current file position, or return None if it is corrupt."""
    return _inflate(file, keep=None)


def _inflate(file: BinaryIO, keep: int | None) -> bytes | None:
    """Advance past a gzip member and return its first `keep` decompressed bytes, or all of them if `keep` is None."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            return None
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if keep is not None:
            del content[keep:]
    file.seek(file.tell() - len(decompressor.unused_data))
    return bytes(content)


def _read_fields(file: BinaryIO) -> dict[str, str] | None:
    if not _VERSION.fullmatch(file.readline(len(b"WARC/1.1\r\n"))):
        return None
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES)) != b"\r\n":
        if field_match := _FIELD.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if re.fullmatch(r" *[0-9]{1,18} *", fields.get("content-length", ""))
        else None
    )
