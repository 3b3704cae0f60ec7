"""Predefined queries over a data directory containing the ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.work import new_work_path
from starloom.weblogs import reports
from starloom.weblogs.parsing import ACCESS_LINES, parse_lines, requests
from starloom.weblogs.traffic import update_traffic, with_bigint_bytes


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into typed fields, flagging malformed lines."""
    return parse_lines(ACCESS_LINES.read(spark, data_dir))


def access_top_hosts_endpoints(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` client hosts and top ``k`` endpoints by request count."""
    return reports.get_top_hosts_and_endpoints(_read_requests(spark, data_dir), k)


def access_largest_responses(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` requests with the largest responses."""
    return reports.get_largest_responses(_read_requests(spark, data_dir), k)


def approx_frequent_endpoints(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return endpoints with at least ``min_share`` of all requests, with approximate counts."""
    return reports.find_frequent_endpoints(_read_requests(spark, data_dir), min_share)


def access_traffic_stream(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Stream the log into hourly totals per status. Pass the same ``table_dir`` to resume."""
    table_dir = table_dir or new_work_path(spark, "hourly_traffic")
    return with_bigint_bytes(
        update_traffic(ACCESS_LINES.stream(spark, data_dir), table_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(ACCESS_LINES.read(spark, data_dir))
