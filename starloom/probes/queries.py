"""Query entry points for a data directory containing ``probe_lines`` and ``lookup_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.months import MonthRange
from starloom.probes import keys, lake, lookups, records, reports, star
from starloom.probes.daily import update_tests
from starloom.probes.keys import PROBE_LINES, TEST_TYPES
from starloom.sources.csv_files import CsvFormat
from starloom.sources.lookup_files import LOOKUP_LINES
from starloom.storage.work import new_work_path


def probe_key_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    months: MonthRange | None = None,
) -> DataFrame:
    """Write and return the report key manifest for ``TEST_TYPES``, partitioned by upload month."""
    manifest_dir = manifest_dir or new_work_path(spark, "manifest")
    return keys.write_manifest(PROBE_LINES.read(spark, data_dir), manifest_dir, months)


def probe_key_counts_by_date(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = MonthRange.parse("2013-01..2020-12"),
    days: Sequence[int] = (5, 15, 25),
    csv_dir: str | None = None,
) -> DataFrame:
    """Export upload counts for the given days of each month to CSV, to track store growth."""
    counts = keys.key_counts_by_date(PROBE_LINES.read(spark, data_dir), months, days)
    return CsvFormat().export(counts, csv_dir or new_work_path(spark, "key_counts"))


def probe_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report objects and raw lines per test type and upload month."""
    return keys.monthly_volume(PROBE_LINES.read(spark, data_dir))


def probe_measurement_star(
    spark: SparkSession,
    data_dir: str,
    star_dir: str | None = None,
    months: MonthRange | None = None,
) -> DataFrame:
    """Write the star schema and return ``tests``. Pass ``months`` to rebuild only those months."""
    star_dir = star_dir or new_work_path(spark, "measurement_star")
    return star.build_star(PROBE_LINES.read(spark, data_dir), star_dir, months)


def probe_start_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the start time dimension per test type and upload month."""
    return star.build_start_time_dimension(_read_valid_tests(spark, data_dir))


def probe_daily_stream(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Stream lines into a deduplicated table of tests. Pass the same ``table_dir`` to resume."""
    table_dir = table_dir or new_work_path(spark, "daily_tests")
    return update_tests(PROBE_LINES.stream(spark, data_dir), table_dir)


def probe_nested_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each test's nested requests into one row per request."""
    return records.explode_requests(PROBE_LINES.read(spark, data_dir))


def probe_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level JSON field with its inferred type and non-null count."""
    return records.discover_fields(PROBE_LINES.read(spark, data_dir))


def probe_tests_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests per type, country and network, enriched with country and network names."""
    return reports.counts_by_network(
        _read_valid_tests(spark, data_dir), LOOKUP_LINES.read(spark, data_dir)
    )


def indicator_tables_load(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write country-year values partitioned by indicator and return all stored rows."""
    tables_dir = tables_dir or new_work_path(spark, "indicators")
    return lookups.write_indicators(LOOKUP_LINES.read(spark, data_dir), tables_dir)


def tests_vs_population(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2014,
    last_year: int = 2019,
    k: int = 10,
    csv_dir: str | None = None,
) -> DataFrame:
    """Export yearly HTTP test counts and population of the ``k`` most populous countries to CSV."""
    tests = _read_valid_tests(spark, data_dir, ["http_requests"])
    years = range(first_year, last_year + 1)
    report = reports.counts_with_population(
        tests, LOOKUP_LINES.read(spark, data_dir), years, k
    )
    return CsvFormat().export(
        report, csv_dir or new_work_path(spark, "tests_vs_population")
    )


def population_tests_fit(
    spark: SparkSession, data_dir: str, first_year: int = 2014, last_year: int = 2019
) -> DataFrame:
    """Fit a yearly linear regression of per-country HTTP test counts on population."""
    tests = _read_valid_tests(spark, data_dir, ["http_requests"])
    years = range(first_year, last_year + 1)
    return reports.fit_population_regression(
        tests, LOOKUP_LINES.read(spark, data_dir), years
    )


def country_indicator_panel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the lake and export each country's yearly test counts and indicators to CSV."""
    lake_dir = lake_dir or new_work_path(spark, "measurement_lake")
    lookup_lines = LOOKUP_LINES.read(spark, data_dir)
    lake.build_lake(PROBE_LINES.read(spark, data_dir), lookup_lines, lake_dir)
    return CsvFormat().export(
        lake.build_country_panel(lookup_lines, lake_dir), f"{lake_dir}/panel"
    )


def _read_valid_tests(
    spark: SparkSession, data_dir: str, test_types: Sequence[str] = TEST_TYPES
) -> DataFrame:
    lines = PROBE_LINES.read(spark, data_dir)
    return records.parse_valid_tests(
        keys.filter_report_rows(lines, test_types=test_types)
    )
