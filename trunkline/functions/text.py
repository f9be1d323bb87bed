"""String decoding and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    split,
    trim,
)

# Space, tab, carriage return, line feed and no-break space.
_WHITESPACE_PATTERN = "[ \t\r\n\u00a0]+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Split a string into an array of lines on LF or CRLF."""
    return split(text, r"\r?\n")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim. Returns null if the result is empty."""
    return null_if_empty(trim(regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def digits_only(text: Column) -> Column:
    """Remove all characters except ASCII digits. Returns null if the result is empty."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", ""))
