"""Reports on parsed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number

from starloom.operators.ranking import frequent_values


def get_top_hosts_and_endpoints(requests: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hosts and top ``k`` endpoints by request count, in a single pass.

    Spark pushes the row number limit down into each task, before the window's shuffle.
    """
    unpivoted_df = requests.unpivot([], ["host", "endpoint"], "kind", "name")
    counts = unpivoted_df.groupBy("kind", "name").agg(count("*").alias("requests"))
    rank = row_number().over(
        Window.partitionBy("kind").orderBy(desc("requests"), "name")
    )
    return counts.withColumn("place", rank).filter(col("place") <= k).drop("place")


def get_largest_responses(requests: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest responses by numeric size, breaking ties by file and line number."""
    responses = requests.select("file_path", "line_no", "endpoint", "content_size")
    sort_columns = [desc_nulls_last("content_size"), "file_path", "line_no"]
    return (
        responses.orderBy(*sort_columns)
        .limit(k)
        .filter(col("content_size").isNotNull())
    )


def find_frequent_endpoints(requests: DataFrame, min_share: float) -> DataFrame:
    """Find endpoints with at least ``min_share`` of requests, with error up to ``min_share / 10``."""
    frequent_endpoints = frequent_values(
        requests, "endpoint", min_share, error=min_share / 10
    )
    return frequent_endpoints.toDF("endpoint", "requests", "total_requests")
