"""A deduplicated table of network tests, updated incrementally despite late or repeated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.merge import KeepFirst
from starloom.probes.keys import filter_report_rows, stream_store
from starloom.probes.records import parse_valid_tests
from starloom.sources.text_files import number_lines
from starloom.storage.keyed import KeyedTable
from starloom.streaming.catch_up import merge_stream

# Keep the record with the lowest object key, not the first to arrive, so batch order is irrelevant.
TEST_MERGE_RULE = KeepFirst(["id"], order=["object_key", "line_no"])


def update_tests(line_stream: DataFrame, table_dir: str) -> DataFrame:
    """Merge the new lines of a stream into the test table, and return it."""
    table = KeyedTable(line_stream.sparkSession, table_dir, TEST_MERGE_RULE)
    return merge_stream(table, _extract_tests(line_stream)).drop("line_no")


def update_tests_from_store(
    spark: SparkSession,
    store_dir: str,
    table_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the reports added to the store since the last run into the test table."""

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return _extract_tests(
            number_lines(batch_df).withColumnRenamed("file_path", "object_key")
        )

    table = KeyedTable(spark, table_dir, TEST_MERGE_RULE)
    lines = stream_store(spark, store_dir, files_per_batch)
    return merge_stream(table, lines, parse_batch).drop("line_no")


def _extract_tests(lines: DataFrame) -> DataFrame:
    tests_with_id = parse_valid_tests(filter_report_rows(lines)).filter(
        col("id").isNotNull()
    )
    return tests_with_id.select(
        "id",
        "object_key",
        "line_no",
        "test_type",
        "measurement_start_time",
        "probe_cc",
        "probe_asn",
        "report_id",
    )
