"""List and parse the measurement store's object keys, which encode upload date and test type.

Report keys have the form ``jsonl/YYYY-MM-DD/STAMP-COUNTRY-NETWORK-TYPE-TOKEN.json``.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    lit,
    right,
    substring,
    substring_index,
)

from starloom.months import MonthRange
from starloom.sources.listing import list_files
from starloom.sources.tables import InputTable
from starloom.sources.text_files import read_numbered_lines
from starloom.storage.files import Folder
from starloom.storage.lake import make_month_predicate, read_table, replace_partitions
from starloom.storage.work import staging_scope
from starloom.streaming.files import stream_lines_with_position

PROBE_LINES = InputTable(
    "probe_lines", "object_key string, line_no bigint, line string"
)

# Test types included in the star schema.
TEST_TYPES = (
    "http_requests",
    "meek_fronted_requests_test",
    "psiphon",
    "tor",
    "vanilla_tor",
)

_PREFIX = "jsonl"
_KEY_FIELD_PATTERN = "[^-/]+"
_REPORT_FILE_GLOB = "*-{" + ",".join(TEST_TYPES) + "}-*.json"


def filter_report_rows(
    df: DataFrame,
    months: MonthRange | None = None,
    test_types: Sequence[str] = TEST_TYPES,
) -> DataFrame:
    """Keep rows whose ``object_key`` is a report key for the given test types and upload months.

    Includes all months by default. Adds ``test_type`` and ``month`` columns parsed from the key.
    """
    key = col("object_key")
    if months:
        # Express the months as a key range to allow predicate pushdown.
        df = df.filter(
            key.between(f"{_PREFIX}/{months.first}-", f"{_PREFIX}/{months.last}.")
        )
    type_pattern = "|".join(map(re.escape, test_types))
    key_pattern = rf"\A{_PREFIX}/\d{{4}}-\d\d-\d\d/(?:{_KEY_FIELD_PATTERN}-){{3}}(?:{type_pattern})-{_KEY_FIELD_PATTERN}\.json\z"
    return df.filter(key.rlike(key_pattern)).withColumns(
        {
            "test_type": substring_index(substring_index(key, "-", -2), "-", 1),
            "month": substring(key, len(_PREFIX) + 2, 7),
        }
    )


def list_date_folders(
    spark: SparkSession, store_dir: str, months: MonthRange | None = None
) -> dict[str, list[str]]:
    """List date folders by month for ``months`` (default: all). Raises if the store is missing."""
    folder_names = Folder(spark, store_dir).require().names(_PREFIX)
    return {
        month: [f"{_PREFIX}/{name}/" for name in dates]
        for month, dates in groupby(folder_names, lambda name: name[:7])
        if re.fullmatch(r"\d{4}-\d\d", month) and (months is None or month in months)
    }


def list_store(
    spark: SparkSession, store_dir: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return ``(object_key, size_bytes)`` for each object matching any of the key ``prefixes``."""
    return list_files(spark, store_dir, prefixes).toDF("object_key", "size_bytes")


def read_store(
    spark: SparkSession, store_dir: str, folders: Sequence[str]
) -> DataFrame:
    """Read report lines from the given date folders. Only files for ``TEST_TYPES`` are opened."""
    lines = read_numbered_lines(spark, store_dir, folders, _REPORT_FILE_GLOB)
    return lines.withColumnRenamed("file_path", "object_key")


def stream_store(
    spark: SparkSession, store_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream report lines as files arrive in the store, without assigning line numbers."""
    return stream_lines_with_position(
        spark, store_dir, _REPORT_FILE_GLOB, files_per_batch
    )


def write_manifest(
    listing: DataFrame, manifest_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Overwrite ``months`` (default: all) from an object listing and return the full manifest."""
    return _overwrite_manifest_months(
        filter_report_rows(listing.select("object_key"), months), manifest_dir, months
    )


@staging_scope()
def write_store_manifest(
    spark: SparkSession,
    store_dir: str,
    manifest_dir: str,
    months: MonthRange | None = None,
) -> DataFrame:
    """List the store and overwrite the manifest partitions for ``months`` (default: all).

    Partitions for months with no folder in the store are left unchanged.
    """
    folders_by_month = list_date_folders(spark, store_dir, months)
    listing = list_store(
        spark, store_dir, [f"{_PREFIX}/{month}" for month in folders_by_month]
    )
    return _overwrite_manifest_months(
        filter_report_rows(listing.select("object_key")), manifest_dir, folders_by_month
    )


def index_store(
    spark: SparkSession, store_dir: str, manifest_dir: str, prefix: str = ""
) -> DataFrame:
    """List the store's objects and sizes, write the monthly manifest, and return the listing.

    If ``prefix`` is given, only matching keys are listed and only the months it fully covers are
    overwritten. If the store is missing, the job fails without modifying the manifest.
    """
    months = {
        m
        for m in list_date_folders(spark, store_dir)
        if f"{_PREFIX}/{m}-".startswith(prefix)
    }
    listing = list_store(spark, store_dir, [prefix])
    report_keys = filter_report_rows(listing.select("object_key")).filter(
        col("month").isin(months)
    )
    _overwrite_manifest_months(report_keys, manifest_dir, months)
    return listing


def key_counts_by_date(
    listing: DataFrame, months: MonthRange, days: Sequence[int]
) -> DataFrame:
    """Count objects per upload date for the given days of each month, with 0 for empty dates."""
    start_date = months.first.start.date()
    end_date = (months.last + 1).start.date()
    dates = (
        listing.sparkSession.range(0, (end_date - start_date).days, numPartitions=1)
        .select(date_add(lit(start_date), col("id").cast("int")).alias("upload_date"))
        .filter(dayofmonth("upload_date").isin(list(days)))
        .withColumn("folder", concat(lit(f"{_PREFIX}/"), "upload_date", lit("/")))
    )
    folder = substring("object_key", 1, len(f"{_PREFIX}/{start_date}/"))
    is_selected_day = right(folder, lit(3)).isin([f"{day:02d}/" for day in days])
    counts = (
        listing.filter(is_selected_day)
        .groupBy(folder.alias("folder"))
        .agg(count_distinct("object_key").alias("key_count"))
    )
    return dates.join(counts, "folder", "left").drop("folder").fillna(0, "key_count")


def monthly_volume(lines: DataFrame) -> DataFrame:
    """Count report objects and lines per test type and upload month."""
    line_counts = filter_report_rows(
        lines.groupBy("object_key").agg(count("*").alias("lines"))
    )
    return line_counts.groupBy("test_type", "month").agg(
        count("*").alias("objects"), F.sum("lines").alias("lines")
    )


def _overwrite_manifest_months(
    report_keys: DataFrame, manifest_dir: str, months: Container[str] | None
) -> DataFrame:
    partition_filter = make_month_predicate("month", months)
    replace_partitions(
        report_keys.distinct(),
        manifest_dir,
        ["month"],
        partition_filter,
        ["object_key"],
    )
    return read_table(report_keys.sparkSession, manifest_dir, report_keys.schema)
