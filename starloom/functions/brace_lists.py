"""Format and parse array literals as exported by relational databases: ``{a,"b, c",NULL}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

_NULL_LITERAL_PATTERN = r"\A(?i:null)\z"
_NEEDS_QUOTES = rf'\A\z|{_NULL_LITERAL_PATTERN}|[\s,{{}}"\\]'
_ELEMENT = r'(?s)"(?:[^"\\]++|\\.)*+"|[^\s,{}](?:[^,{}]*[^\s,{}])?'


def format_brace_list(items: Column) -> Column:
    """Serialize a string array as an array literal, quoting elements only when necessary."""

    def quote(item: Column) -> Column:
        escaped = regexp_replace(item, r'["\\]', r"\\$0")
        quoted = concat(lit('"'), escaped, lit('"'))
        return when(item.rlike(_NEEDS_QUOTES), quoted).otherwise(item)

    return concat(lit("{"), array_join(transform(items, quote), ",", "NULL"), lit("}"))


def parse_brace_list(text: Column) -> Column:
    """Parse :func:`format_brace_list` syntax, ignoring whitespace around unquoted elements."""

    def parse_element(element: Column) -> Column:
        unquoted = substr(element, lit(2), length(element) - 2)
        unescaped = regexp_replace(unquoted, r"(?s)\\(.)", "$1")
        is_quoted = element.startswith('"')
        return when(is_quoted, unescaped).when(
            ~element.rlike(_NULL_LITERAL_PATTERN), element
        )

    return transform(regexp_extract_all(text, lit(_ELEMENT), 0), parse_element)
