"""Helpers for running an analyst's Python functions as UDFs.

Values are sent to Python in Arrow batches. The functions run on the executors, so they must be
importable there or defined in the calling script. Nothing else in the library runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_column_udf(
    func: Callable[..., Any], return_type: str = "string"
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF.

    As with built-in SQL functions, any null argument yields null; ``func`` is not called.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def to_python_list(column: pa.Array) -> list[Any]:
        # Converting through pandas is faster, and lossless for these types.
        if pa.types.is_string(column.type) or pa.types.is_integer(column.type):
            return column.to_pandas(integer_object_nulls=True).tolist()
        if pa.types.is_struct(column.type) and not column.null_count:
            names = column.type.names
            return [
                dict(zip(names, row))
                for row in zip(*map(to_python_list, column.flatten()))
            ]
        return column.to_pylist()

    def on_batch(*columns: pa.Array) -> pa.Array:
        arguments = zip(*map(to_python_list, columns))
        return pa.array(
            [None if None in row else func(*row) for row in arguments], arrow_type
        )

    return arrow_udf(on_batch, return_type)


def make_map_udf(
    func: Callable[..., Mapping[str, Any]], value_type: str = "string"
) -> Callable[..., Column]:
    """Wrap a function that returns a dict as a map-typed UDF. Index the result to get entries."""
    return make_column_udf(func, f"map<string, {value_type}>")


def register_udf(
    spark: SparkSession,
    name: str,
    func: Callable[..., Any],
    return_type: str = "string",
) -> None:
    """Register a scalar Python function as a SQL UDF in the session."""
    spark.udf.register(name, make_column_udf(func, return_type))


def apply_row_udf(
    func: Callable[[dict[str, Any]], Any], return_type: str = "string"
) -> Column:
    """Return a column that applies ``func`` to each row, passed as a dict.

    Select the columns that ``func`` needs first, since every column is serialized to Python. Use a
    ``struct`` return type to return several values.
    """
    return make_column_udf(func, return_type)(struct("*"))
