"""Parse country, network and yearly indicator lookup tables from raw file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from starloom.functions.json_values import (
    json_number,
    json_string,
    json_integer,
    parse_object,
)
from starloom.functions.text import is_non_empty
from starloom.operators.frames import with_expensive_column
from starloom.operators.merge import KeepFirst, KeepLast
from starloom.sources.lookup_files import parse_csv_records
from starloom.sources.text_files import read_numbered_lines
from starloom.storage.lake import read_table, write_table
from starloom.storage.work import staging_scope

COUNTRIES_FILE = "csv/country_codes.csv"
NETWORKS_FILE = "csv/asn.csv"
POPULATION_INDICATOR = "SP.POP.TOTL"

_INDICATOR_FILE_PATTERN = r"\Aindicators/([^/]+)\.json\z"
_INDICATOR_MERGE_RULE = KeepLast(["indicator", "iso_code_3", "year"], order=["line_no"])


def countries(lookup_lines: DataFrame, code_column: str) -> DataFrame:
    """Return ``(country, alpha_2, alpha_3)``, keeping the first record per ``code_column``."""
    schema = "country string, alpha_2 string, alpha_3 string"
    return _deduplicate_by_code(
        parse_csv_records(lookup_lines, COUNTRIES_FILE, schema), code_column
    )


def parse_networks(lookup_lines: DataFrame) -> DataFrame:
    """Return the first ``(asn, network, alpha_2)`` per ASN; ``alpha_2`` is its home country."""
    schema = "asn string, network string, alpha_2 string"
    return _deduplicate_by_code(
        parse_csv_records(lookup_lines, NETWORKS_FILE, schema), "asn"
    )


def indicators(lookup_lines: DataFrame) -> DataFrame:
    """Return ``(indicator, iso_code_3, year, value)``, keeping the last line for duplicate keys."""
    indicator_lines = lookup_lines.filter(
        col("file_path").rlike(_INDICATOR_FILE_PATTERN)
    )
    record = parse_object(
        col("line"), "iso_code_3 variant, year variant, value variant"
    )
    parsed = with_expensive_column(indicator_lines, "record", record).select(
        regexp_extract("file_path", _INDICATOR_FILE_PATTERN, 1).alias("indicator"),
        json_string(col("record.iso_code_3")).alias("iso_code_3"),
        json_integer(col("record.year")).try_cast("int").alias("year"),
        json_number(col("record.value")).alias("value"),
        "line_no",
    )
    valid_records = parsed.filter(
        is_non_empty(col("iso_code_3")) & col("year").isNotNull()
    )
    return _INDICATOR_MERGE_RULE.apply(valid_records).drop("line_no")


def population(lookup_lines: DataFrame) -> DataFrame:
    """Return ``(alpha_3, year, population)``, excluding null populations."""
    records = indicators(
        lookup_lines.filter(
            col("file_path") == f"indicators/{POPULATION_INDICATOR}.json"
        )
    )
    non_null_records = records.filter(col("value").isNotNull())
    return non_null_records.select("iso_code_3", "year", "value").toDF(
        "alpha_3", "year", "population"
    )


def write_indicators(lookup_lines: DataFrame, tables_dir: str) -> DataFrame:
    """Overwrite the ``<tables_dir>/indicator=<code>`` partitions and return all stored rows."""
    write_table(indicators(lookup_lines), tables_dir, ["indicator"])
    return read_indicators(lookup_lines.sparkSession, tables_dir)


def read_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all indicator partitions into one DataFrame."""
    schema = "indicator string, iso_code_3 string, year int, value double"
    return read_table(spark, tables_dir, schema)


@staging_scope()
def load_indicator_files(
    spark: SparkSession, landing_dir: str, tables_dir: str
) -> DataFrame:
    """Overwrite the indicator partitions from ``<landing_dir>/indicators/<code>.json`` files."""
    return write_indicators(
        read_numbered_lines(spark, landing_dir, ["indicators"]), tables_dir
    )


def _deduplicate_by_code(records: DataFrame, code_column: str) -> DataFrame:
    valid_records = records.filter(col(code_column).isNotNull())
    return (
        KeepFirst([code_column], order=["line_no"]).apply(valid_records).drop("line_no")
    )
