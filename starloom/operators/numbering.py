"""Gapless surrogate keys. ``row_number`` over a whole table would run in a single task."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, spark_partition_id, xxhash64

from starloom.operators.joins import lookup
from starloom.operators.skew import array_literal, range_index
from starloom.plans.sizes import get_shuffle_partitions


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_col: str,
    start: int = 1,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by the unique column ``order_col``.

    A first pass range-partitions that column alone and counts the rows in each range. Each task
    then numbers one range. If ``df`` is expensive to compute, pass as ``same_keys`` a cheaper
    DataFrame with exactly the same values of ``order_col``.
    """
    range_stats = (
        (df if same_keys is None else same_keys)
        .select(order_col)
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), order_col)
        .groupBy(spark_partition_id().alias("place"))
        .agg(F.min(order_col).alias("lowest"), count("*").alias("rows"))
        .collect()
    )
    range_stats.sort(key=lambda stats: stats.place)
    boundaries = lit([stats.lowest for stats in range_stats[1:]])
    offsets = list(accumulate((stats.rows for stats in range_stats), initial=start - 1))

    ranged_df = df.withColumn(
        "_range", range_index(col(order_col), boundaries, len(range_stats))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_col)
    )
    return (
        ranged_df.repartitionById(max(len(range_stats), 1), "_range")
        .withColumn(
            output_col, get(array_literal(offsets), "_range") + local_row_number
        )
        .drop("_range")
    )


def add_row_numbers_by_file(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, file by file. Duplicate rows are allowed.

    ``df`` must be a plain scan of whole Parquet files. Each row's index within its file is offset
    by the row counts of the preceding files in path order, so no rows are sorted and the numbering
    is deterministic across task retries. Only one count per file is collected to the driver.
    """
    path = col("_metadata.file_path")
    counts = (
        df.groupBy(path.alias("path")).count().withColumn("_file", xxhash64("path"))
    )
    files = counts.toArrow().sort_by("path")
    start_numbers = list(accumulate(files["count"].to_pylist(), initial=start))[:-1]
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {"_file": files["_file"], "_first": pa.array(start_numbers, pa.int64())}
        )
    )
    indexed_df = df.withColumns(
        {"_file": xxhash64(path), "_place": col("_metadata.row_index")}
    )
    row_number = col("_first") + col("_place")
    return lookup(indexed_df, offsets, ["_file"]).select(
        *df.columns, row_number.alias(output_col)
    )
