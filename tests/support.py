"""Helpers for comparing Spark results with DuckDB and inspecting job execution."""

from __future__ import annotations

import inspect
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Surrogate key values are implementation-defined, so the reference SQL covers only the other columns.
SURROGATE_KEY_COLUMNS = {"songplay_id", "sales_key"}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(rows: list, schema_ddl: str) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts where missing columns become null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically with nulls first."""
    return _sorted_rows(result.toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order and float rounding."""
    expected = run_sql(sql, data_dir)
    actual = result.toArrow()
    ignored_columns = SURROGATE_KEY_COLUMNS.intersection(
        actual.column_names
    ).difference(expected.column_names)
    actual = actual.drop_columns(list(ignored_columns))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Map name to (function, SQL) for each public query with a matching uppercase constant in ``sql_module``."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    }


def largest_task_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of task skew."""
    partition_ids = result.select("*", spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall clock"
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value: object) -> object:
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            value = float(f"{value:.9g}")
        return (
            value is not None,
            repr(value) if isinstance(value, (list, dict)) else value,
        )

    rows = zip(
        *[map(normalize_timezone, column.to_pylist()) for column in table.columns]
    )
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
