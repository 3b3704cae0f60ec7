"""Strict JSON Lines parsing and typed accessors for the parsed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line"
_STRING_PREFIX = "s"


def parse_object(line: Column, fields: str) -> Column:
    """Parse ``fields`` (DDL) from a line. Return null unless it is exactly one JSON object.

    Declare a field as ``variant`` to inspect its type, or as ``string`` to read any value as text.
    As strings, integers keep their digits and other numbers are formatted as the nearest double:
    ``1.50`` becomes ``1.5`` and ``1e3`` becomes ``1000.0``. Duplicate keys take the last value.
    """
    return _parse_single_object(line, f"struct<{fields}, {_END_SENTINEL} boolean>")


def parse_prefixed_entries(line: Column) -> Column:
    """Parse a line into top-level ``(key, value)`` string pairs, including duplicate keys.

    Return null unless the line is exactly one JSON object. Every JSON string, including keys, gets
    a one-character prefix so that :func:`json_type` can distinguish it from other values. Unlike
    variants, strings tolerate duplicate keys in nested values.
    """
    prefixed = regexp_replace(line, r'"((?:[^"\\]++|\\.)*+)"', f'"{_STRING_PREFIX}$1"')
    return map_entries(_parse_single_object(prefixed, "map<string, string>"))


def _parse_single_object(line: Column, object_type: str) -> Column:
    # Spark stops after the first JSON value and ignores the rest of the line. Wrap the line in an
    # array that ends with a sentinel so that trailing text is rejected too.
    wrapped = concat(lit("["), line, lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    is_single_object = (size(parsed) == 2) & get(parsed, 1)[_END_SENTINEL].isNotNull()
    return get(parsed, when(is_single_object, 0))


def json_type(prefixed_value: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_prefixed_entries`, or null for null.

    The type is ``string``, ``integer``, ``number``, ``boolean``, ``object`` or ``array``.
    """
    return (
        when(prefixed_value.startswith(_STRING_PREFIX), "string")
        .when(prefixed_value.startswith("{"), "object")
        .when(prefixed_value.startswith("["), "array")
        .when(prefixed_value.isin("true", "false"), "boolean")
        .when(prefixed_value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(prefixed_value.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Return a variant as a bigint if it is an integral JSON number, otherwise null."""
    return when(json_number(value) % 1 == 0, value.try_cast("bigint"))
