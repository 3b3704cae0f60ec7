"""Measurement star schema: tests, reports and start times, partitioned by type and upload month."""

from __future__ import annotations

import logging
from collections.abc import Container
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.types import StructType

from starloom.functions.times import WeekdayNumbering, time_attributes
from starloom.months import MonthRange
from starloom.probes.keys import list_date_folders, read_store, filter_report_rows
from starloom.probes.records import TIME_FIELDS, parse_tests
from starloom.session import run_concurrently
from starloom.storage.lake import make_month_predicate, read_table, replace_partitions
from starloom.storage.work import staging_scope, staged

logger = logging.getLogger(__name__)

SCHEMAS = {
    "tests": """
        object_key string, line_no bigint, test_type string, month string, id string,
        measurement_start_time timestamp, test_start_time timestamp, probe_cc string,
        probe_asn string, report_id string
    """,
    "reports": "test_type string, month string, report_id string, report_filename string",
    "start_times": """
        test_type string, upload_month string, start_time timestamp, hour int, day int,
        weekday int, week int, month int, year int
    """,
    "rejected": "object_key string, line_no bigint, month string, line string",
}


def build_start_time_dimension(tests: DataFrame) -> DataFrame:
    """Build a dimension of distinct measurement and test start times per type and upload month."""
    start_times = tests.select(
        "test_type",
        col("month").alias("upload_month"),
        explode(array(*TIME_FIELDS)).alias("start_time"),
    ).distinct()
    time_dim = start_times.withColumns(
        time_attributes(col("start_time"), WeekdayNumbering.SUNDAY_1)
    )
    return _select_schema_columns(time_dim, "start_times")


def build_star(
    lines: DataFrame, star_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Overwrite the given upload months (default: all) from raw lines and return all stored tests.

    Lines are parsed once. Invalid lines are quarantined in the ``rejected`` table.
    """
    _overwrite_months(filter_report_rows(lines, months), star_dir, months)
    return read_star_table(lines.sparkSession, star_dir, "tests")


def build_star_from_store(
    spark: SparkSession,
    store_dir: str,
    star_dir: str,
    months: MonthRange | None = None,
    months_at_once: int = 6,
) -> DataFrame:
    """Overwrite the given upload months (default: all) from the report objects in a store.

    Months with no folder in the store are left unchanged. Spark holds a scan's entire file listing
    on the driver, so large backfills are read in batches of ``months_at_once`` months.
    """
    for month_batch in map(
        dict,
        batched(list_date_folders(spark, store_dir, months).items(), months_at_once),
    ):
        with staging_scope():
            lines = read_store(spark, store_dir, list(chain(*month_batch.values())))
            _overwrite_months(filter_report_rows(lines), star_dir, month_batch)
    return read_star_table(spark, star_dir, "tests")


def read_star_table(spark: SparkSession, star_dir: str, table: str) -> DataFrame:
    """Read all partitions of ``tests``, ``reports``, ``start_times`` or ``rejected``."""
    return read_table(spark, f"{star_dir}/{table}", SCHEMAS[table])


def _overwrite_months(
    report_lines: DataFrame, star_dir: str, months: Container[str] | None
) -> None:
    spark = report_lines.sparkSession
    parsed = parse_tests(report_lines)
    raw_if_rejected = when(~col("accepted"), col("line"))

    def write_partitions(
        table: str, df: DataFrame, partition_by: list[str], key_columns: list[str]
    ) -> None:
        partition_filter = make_month_predicate(partition_by[-1], months)
        path = f"{star_dir}/{table}"
        replace_partitions(
            _select_schema_columns(df, table),
            path,
            partition_by,
            partition_filter,
            key_columns,
        )

    with staged(parsed.withColumn("line", raw_if_rejected)) as (records,):
        tests = records.filter("accepted")
        rejected = records.filter("NOT accepted")
        reports = _select_schema_columns(tests, "reports").distinct()
        time_dim = build_start_time_dimension(tests)
        run_concurrently(
            spark,
            lambda: write_partitions(
                "tests", tests, ["test_type", "month"], ["object_key", "line_no"]
            ),
            lambda: write_partitions(
                "reports", reports, ["test_type", "month"], reports.columns[2:]
            ),
            lambda: write_partitions(
                "start_times", time_dim, ["test_type", "upload_month"], ["start_time"]
            ),
            lambda: write_partitions(
                "rejected", rejected, ["month"], ["object_key", "line_no"]
            ),
        )
        if rejected_count := rejected.count():
            logger.warning(
                "%d lines do not fit the schema; see %s/rejected",
                rejected_count,
                star_dir,
            )


def _select_schema_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS[table]).names)
