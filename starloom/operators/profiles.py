"""Data profiling: column statistics, row counts and time ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructField

from starloom.operators.frames import union_all

# Several narrow aggregations run about twice as fast as one over a dozen string columns.
_COLUMNS_PER_SCAN = 3


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one typed row of statistics per column.

    Numeric columns get a mean, sample standard deviation, min and max; string columns get a min
    and max in code point order. On a columnar table each column is read once.
    """
    fields = sorted(df.schema, key=lambda field: isinstance(field.dataType, StringType))
    groups = [
        fields[i : i + _COLUMNS_PER_SCAN]
        for i in range(0, len(fields), _COLUMNS_PER_SCAN)
    ]
    summaries = union_all(
        df.agg(array(*map(_column_stats, group)).alias("all")) for group in groups
    )
    return summaries.select(inline("all")).select("column_name", "figures.*")


def get_time_range(df: DataFrame, time: str) -> DataFrame:
    """Return one row with ``row_count`` and the ``earliest`` and ``latest`` value of ``time``."""
    return df.agg(
        count("*").alias("row_count"),
        F.min(time).alias("earliest"),
        F.max(time).alias("latest"),
    )


def _column_stats(field: StructField) -> Column:
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    numeric_expr = (
        f"double({quoted_name if isinstance(field.dataType, NumericType) else 'NULL'})"
    )
    is_string = isinstance(field.dataType, StringType)
    stat_exprs = {
        "filled": f"count({quoted_name})",
        "nulls": f"count(*) - count({quoted_name})",
        "mean": f"avg({numeric_expr})",
        "stddev": f"stddev_samp({numeric_expr})",
        "min_number": f"min({numeric_expr})",
        "max_number": f"max({numeric_expr})",
        "min_text": f"min({quoted_name})" if is_string else "string(NULL)",
        "max_text": f"max({quoted_name})" if is_string else "string(NULL)",
    }
    stats = expr(
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in stat_exprs.items())})"
    )
    return struct(lit(field.name).alias("column_name"), stats.alias("figures"))
