"""Column expressions for device JSON payloads and their file names."""

import uuid
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    greatest,
    lit,
    map_keys,
    regexp_replace,
    substring_index,
    to_json,
    unix_seconds,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Randomized so that it cannot collide with a key in an incoming payload.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only whitespace."""
    return ~text.rlike(r"\S")


def starts_as_object(text: Column) -> Column:
    """Return whether the text starts with a JSON object rather than an array."""
    return text.rlike(r"^\s*\{")


def quote_numeric_text(text: Column, field_types: Mapping[str, str]) -> Column:
    """Put quotes around numbers sent for text fields; Spark would otherwise respell 1741348922.5 as 1.7413489225E9."""
    string_keys = [
        key for key, data_type in field_types.items() if data_type == "string"
    ]
    # Plain integers are not reformatted. Checking each key for other numbers is far cheaper than the rewrite.
    needs_quoting = reduce(
        or_, (text.rlike(rf'"{key}"\s*+:\s*+(?:-|\d++[.eE])') for key in string_keys)
    )
    quoted = regexp_replace(
        text, rf'("(?:{"|".join(string_keys)})"\s*+:\s*+)({_JSON_NUMBER})', '$1"$2"'
    )
    return when(needs_quoting, quoted).otherwise(text)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``s`` so that strings stay identifiable when read as text."""
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')


def parse_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array into a struct for :func:`array_items`, with ``damage`` as the corrupt record field.

    That field is set on any error, whether malformed JSON or just a type mismatch. Spark stops parsing after the first
    JSON value, so to detect trailing content the array is wrapped as the first entry of a map whose second and last
    key must be the sentinel.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":{{"items":'), text, lit(f',"{_SENTINEL}":[]}}}}')
    )
    return from_json(
        envelope,
        f"{_SENTINEL} map<string, array<{element_type}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def array_items(parsed: Column) -> Column:
    """Return the items from :func:`parse_array`, or null if the text was not exactly one array."""
    return when(
        map_keys(parsed[_SENTINEL]) == lit(["items", _SENTINEL]),
        parsed[_SENTINEL]["items"],
    )


def encode_json(value: Column) -> Column:
    """Serialize a reading, or an array of readings, to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def batch_file_name(
    timestamp: Column | str, counter: Column | str, prefix: str = "telemetry"
) -> Column:
    """Build the file name ``<prefix>_<epoch seconds>_<counter>.json``; timestamps before 1970 are clamped to 0."""
    epoch_seconds = greatest(unix_seconds(timestamp), lit(0))
    return concat(concat_ws("_", lit(prefix), epoch_seconds, counter), lit(".json"))


def file_basename(path: Column | str) -> Column:
    """Return the part of a path after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)
