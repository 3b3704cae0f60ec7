"""Ingest the service's raw JSON files, which have no row ids and some camelCase field names.

Jobs that depend on arrival order need ``line_id`` and ``record_id``. These are assigned from 1,
ordered by file path and line number, which matches arrival order for dated file names. For
incremental ingestion, see :class:`starloom.music.incremental_star.RawIncrementalStar`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lpad

from starloom.music.landed_files import EITHER_SPELLING
from starloom.music.tables import EVENT_FIELDS, LISTEN_LOG, SONG_CATALOG, SONG_FIELDS
from starloom.operators.numbering import add_row_numbers
from starloom.sources import json_records
from starloom.sources.json_files import JSON_FILES
from starloom.sources.text_files import read_numbered_lines
from starloom.storage.lake import write_table
from starloom.storage.work import staging_scope, staged


def read_raw_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Parse the log files under ``log_dir`` and assign each line a ``line_id``."""
    return _read_numbered_records(
        spark, log_dir, "line_id", EVENT_FIELDS, EITHER_SPELLING
    )


def read_raw_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Parse the song files under ``catalog_dir`` and assign each line a ``record_id``."""
    return _read_numbered_records(spark, catalog_dir, "record_id", SONG_FIELDS, {})


@staging_scope()
def import_raw_files(
    spark: SparkSession, log_dir: str, catalog_dir: str, data_dir: str
) -> DataFrame:
    """Overwrite ``listen_log`` and ``song_catalog`` in ``data_dir``, and return the log.

    Lines that are not JSON objects go to ``listen_log_rejected`` and ``song_catalog_rejected``.
    """
    with staged(
        read_raw_log(spark, log_dir), read_raw_catalog(spark, catalog_dir)
    ) as parsed:
        for table, records in zip([LISTEN_LOG, SONG_CATALOG], parsed):
            write_table(
                table.conform(json_records.accepted(records)), table.path(data_dir)
            )
            json_records.set_aside(records, f"{data_dir}/{table.name}_rejected.parquet")
    return LISTEN_LOG.read(spark, data_dir)


def _read_numbered_records(
    spark: SparkSession,
    root: str,
    id_column: str,
    schema: str,
    json_paths: Mapping[str, str],
) -> DataFrame:
    sort_key = concat(
        "file_path", lit("\0"), lpad(col("line_no").cast("string"), 19, "0")
    )
    lines = read_numbered_lines(spark, root, names=JSON_FILES).withColumn(
        "place", sort_key
    )
    numbered = add_row_numbers(lines, id_column, "place").drop("place")
    return json_records.parse_records(numbered, schema, json_paths)
