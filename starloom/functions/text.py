"""String helpers for name formatting, tokenization and concatenation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

LIST_SEPARATOR = ", "


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def split_on_whitespace(text: Column) -> Column:
    """Split on runs of ASCII whitespace. Leading or trailing whitespace yields an empty token."""
    return split(text, r"\s+")


def search_terms(text: Column) -> Column:
    """Extract the distinct lowercase tokens made of Unicode letters and digits."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return array_distinct(transform(tokens, lambda token: lower(token)))


def distinct_non_null(items: Column) -> Column:
    """Remove nulls and duplicates from an array."""
    return array_distinct(array_compact(items))


def sorted_join(items: Column) -> Column:
    """Sort a string array in code point order and join it with commas."""
    return array_join(sort_array(items), LIST_SEPARATOR)


def group_concat(text: Column, distinct: bool = False) -> Column:
    """Aggregate a group into a sorted, comma-separated string, or null if all values are null.

    This collects the whole group into a single value, so use it only on small groups.
    """
    values = collect_set(text) if distinct else collect_list(text)
    return when(count(text) > 0, sorted_join(values))
