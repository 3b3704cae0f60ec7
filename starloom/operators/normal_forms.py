"""Losslessly normalize a wide table. Joining the resulting tables reconstructs the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import StructType

from starloom.operators.joins import lookup
from starloom.operators.numbering import add_row_numbers


def flatten_list(
    df: DataFrame, column: str, position_column: str = "position"
) -> DataFrame:
    """Explode an array into rows with 1-based positions, flattening struct elements (1NF).

    Rows with a null or empty array are kept with a null position, so no data is lost.
    """
    other_columns = [name for name in df.columns if name != column]
    exploded = df.select(
        *other_columns, posexplode_outer(column).alias(position_column, column)
    )
    is_struct = isinstance(exploded.schema[column].dataType, StructType)
    return exploded.select(
        *other_columns,
        (col(position_column) + 1).alias(position_column),
        f"{column}.*" if is_struct else column,
    )


def split_parent(
    df: DataFrame, key: Sequence[str], dependent_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``(parent, child)``, moving columns determined by ``key`` to the parent (2NF)."""
    return df.select(*key, *dependent_columns).distinct(), df.drop(*dependent_columns)


def extract_lookup(
    df: DataFrame, attribute: str, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``attribute`` with a surrogate key and return ``(df, lookup_table)`` (3NF).

    Distinct values are numbered from 1 in ascending order. Null values get a null id.
    """
    distinct_values = df.select(attribute).dropna().distinct()
    lookup_table = add_row_numbers(distinct_values, id_column, attribute).select(
        id_column, attribute
    )
    columns = [id_column if name == attribute else name for name in df.columns]
    return lookup(df, lookup_table, [attribute], "left").select(*columns), lookup_table
