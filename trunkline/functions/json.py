"""Strict JSON decoding with Spark's built-in parser, preserving field types and numeric precision.

With a string schema, `"7"` and `7` would be indistinguishable and `1e3` would be converted through a double. The
input is therefore tagged before parsing: strings are prefixed with an apostrophe and numbers are quoted. Each field
is returned as a tagged value whose first character identifies its type. The `json_*` functions decode these values.

Tagging and parser initialization cost several times more than reading a short object. Short, flat objects therefore
use a regex fast path that produces the same values, and all other input falls back to the parser.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from trunkline.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# A JSON scalar with no escape sequences other than escaped quotes.
_SCALAR_PATTERN = (
    rf'"[^"\\\x00-\x1f]*+(?:\\"[^"\\\x00-\x1f]*+)*+"|{_NUMBER_PATTERN}|true|false|null'
)
# Safe as a delimiter because it cannot occur in a matched scalar.
_DELIMITER = "\x01"
# Longer input falls back to the parser, which enforces a limit on field name length.
_MAX_FLAT_BYTES = 10_000
_TYPE_BY_FIRST_CHARACTER = {
    "'": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of tagged values. Returns null unless `text` is exactly one complete JSON object."""
    fields_ddl = "".join(f"`'{name}`: string, " for name in field_names)

    def restore_field_names(parsed: Column) -> Column:
        return struct(*(parsed[f"'{name}"].alias(name) for name in field_names))

    return coalesce(
        _flat_object(text, field_names),
        _parse(text, f"struct<{fields_ddl}end: string>", restore_field_names),
    )


def object_members(text: Column) -> Column:
    """Like `parse_object`, but return a map of all fields. Duplicate keys keep their last value."""

    def deduplicate_keys(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~get(entries, i + 1)["name"].eqNullSafe(entry["name"]),
        )
        return map_from_entries(
            transform(deduplicated, lambda entry: entry.dropFields("at"))
        )

    def index_entry(entry: Column, index: Column) -> Column:
        return struct(
            _strip_marker(entry["key"]).alias("name"),
            index.alias("at"),
            entry["value"].alias("value"),
        )

    def to_map(parsed: Column) -> Column:
        return let(
            sort_array(transform(map_entries(parsed), index_entry)), deduplicate_keys
        )

    return coalesce(_flat_members(text), _parse(text, "map<string, string>", to_map))


def extract_field_text(text: Column, field_name: str) -> Column:
    """Extract a top-level JSON field, formatted as by `json_text`. `field_name` must be a simple identifier.

    Parser initialization costs several times more than reading a short object, so two common cases skip it:
    input that cannot contain the field, and flat, compact objects where the field is a number.
    """
    other_field = rf'(?!"{field_name}"){_UNESCAPED_STRING_PATTERN}:(?:{_UNESCAPED_STRING_PATTERN}|{_NUMBER_PATTERN})'
    flat_pattern = rf'^\{{(?:{other_field},)*+"{field_name}":({_NUMBER_PATTERN})(?:,{other_field})*+\}}\z'
    regex_value = get(regexp_extract_all(text, lit(flat_pattern)), 0)
    parsed_value = let(parse_object(text, [field_name])[field_name], json_text)
    # The field name may be encoded with Unicode escapes.
    return when(
        text.contains(field_name) | text.contains("\\u"),
        coalesce(regex_value, parsed_value),
    )


def json_type(value: Column) -> Column:
    """Return a tagged value's JSON type: string, number, boolean, object, array, or "null" if null or missing."""
    cases = (
        when(value.startswith(prefix), type_name)
        for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items()
    )
    return coalesce(when(value.isNull(), "null"), *cases, lit("number"))


def json_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return when(value.startswith("'"), _strip_marker(value))


def json_text(value: Column) -> Column:
    """Return the contents of a JSON string, or any other value as compact JSON with numeric literals preserved."""
    string_or_number = rf""""(?:'({_STRING_BODY_PATTERN})(")|([^"]*+)")"""
    return coalesce(
        json_string(value), regexp_replace(value, string_or_number, "$2$1$2$3")
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON integer to long. Returns null on overflow or for any other value."""
    return when(value.rlike(r"^-?\d+\z"), value.try_cast("long"))


def json_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other type."""
    return when(value.startswith("["), json_array_length(value))


def _strip_marker(tagged_string: Column) -> Column:
    return substr(tagged_string, lit(2))


def _object_pattern(field_pattern: str) -> str:
    """Build a regex for a complete object whose fields match `field_pattern`. The last group is the closing brace."""
    return rf'{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:(?:{field_pattern}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}})))*+(\}}(?={_WHITESPACE_PATTERN}\z)){_WHITESPACE_PATTERN}'


def _split_marked_values(delimited: Column) -> Column:
    """Split delimited JSON scalars into an array of tagged values. JSON nulls become empty strings."""
    replacements = {
        f'"{_DELIMITER}': _DELIMITER,
        f'{_DELIMITER}"': f"{_DELIMITER}'",
        f"{_DELIMITER}null": _DELIMITER,
        '\\"': '"',
    }
    for old, new in replacements.items():
        delimited = replace(delimited, lit(old), lit(new))
    return split(delimited, _DELIMITER)


def _flat_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a short, flat object as the fast path for `parse_object`. Returns null for any other input."""
    field_patterns = "".join(
        f'"{re.escape(name)}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_SCALAR_PATTERN})|'
        for name in field_names
    )
    flat_pattern = _object_pattern(
        f"{field_patterns}{_UNESCAPED_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_SCALAR_PATTERN})"
    )
    replacement = "".join(f"{_DELIMITER}${i}" for i in range(1, len(field_names) + 2))

    def to_struct(values: Column) -> Column:
        fields = (
            when(values[i] != "", values[i]).alias(name)
            for i, name in enumerate(field_names, 1)
        )
        return when(values[len(field_names) + 1] == "}", struct(*fields))

    delimited = regexp_replace(text, f"(?s)^(?:{flat_pattern}|.*+)", replacement)
    return when(
        octet_length(text) <= _MAX_FLAT_BYTES,
        let(_split_marked_values(delimited), to_struct),
    )


def _flat_members(text: Column) -> Column:
    """Parse a short, flat object with unique keys as the fast path for `object_members`. Returns null otherwise."""
    field_pattern = rf'"([^"\\\x00-\x1f]*+)"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}({_SCALAR_PATTERN})'
    delimited = concat_ws(
        _DELIMITER, lit(""), regexp_extract_all(text, lit(field_pattern), 2), lit("")
    )

    def to_map(keys: Column) -> Column:
        values = transform(
            F.slice(_split_marked_values(delimited), 2, size(keys)),
            lambda x: when(x != "", x),
        )
        return when(
            size(array_distinct(keys)) == size(keys), map_from_arrays(keys, values)
        )

    is_flat = (octet_length(text) <= _MAX_FLAT_BYTES) & text.rlike(
        f"^{_object_pattern(field_pattern)}"
    )
    return when(is_flat, let(regexp_extract_all(text, lit(field_pattern), 1), to_map))


def _parse(text: Column, item_type: str, convert: Callable[[Column], Column]) -> Column:
    """Parse `text` as the first item of an array, followed by a sentinel.

    `from_json` ignores trailing content after the first value, so the sentinel confirms that the parser consumed
    the entire input. The input cannot forge the sentinel because the sentinel's key is untagged.
    """
    tagged = regexp_replace(text, rf'"({_STRING_BODY_PATTERN}"?)', "\"'$1")
    tagged = regexp_replace(
        tagged,
        rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})(?!\s*+:)',
        '$1"$2"',
    )
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":"here"}]}'))

    def extract_payload(result: Column) -> Column:
        payload, sentinel = (get(result["items"], i) for i in (0, 1))
        return when(
            result["fault"].isNull()
            & payload.isNotNull()
            & sentinel["end"].isNotNull(),
            convert(payload),
        )

    return let(
        from_json(
            wrapped, f"items array<{item_type}>, fault string", _STRICT_JSON_OPTIONS
        ),
        extract_payload,
    )
