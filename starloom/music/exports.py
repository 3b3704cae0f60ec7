"""Convert event files between data interchange formats."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, to_json
from pyspark.sql.types import StructType

from starloom.functions.text import is_non_empty
from starloom.music.tables import LOG_RECORD_SCHEMA, with_numeric_user_id
from starloom.sources.csv_files import CsvFormat
from starloom.sources.json_files import read_json_inferred

logger = logging.getLogger(__name__)

DAILY_CSV = CsvFormat()
CONSOLIDATED_CSV = CsvFormat(quote_all=True)
LOSSLESS_CSV = CsvFormat(keep_empty=True)

CONSOLIDATED_COLUMNS = [
    "artist",
    "first_name",
    "gender",
    "item_in_session",
    "last_name",
    "length",
    "level",
    "location",
    "session_id",
    "song",
    "user_id",
]


class ConsolidationResult(NamedTuple):
    """The consolidated events read back from the output, and the number of rows written."""

    events: DataFrame
    rows_written: int


def consolidate_event_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    source_columns: str = LOG_RECORD_SCHEMA,
) -> ConsolidationResult:
    """Consolidate daily event CSV files into one narrow, fully quoted dataset of plays.

    Events without an artist are dropped. ``source_columns`` is the input schema as a DDL string.
    """
    events = DAILY_CSV.read(spark, source_dir, source_columns)
    plays = with_numeric_user_id(events.filter(is_non_empty(col("artist"))))
    metrics = Observation()
    output = plays.select(*CONSOLIDATED_COLUMNS).observe(
        metrics, count("*").alias("rows")
    )
    result = ConsolidationResult(
        CONSOLIDATED_CSV.export(output, output_dir), metrics.get["rows"]
    )
    logger.info("wrote %d events to %s", result.rows_written, output_dir)
    return result


def export_events_as_csv(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Export JSON events with an inferred schema to lossless CSV and read the result back.

    Standard log fields come first and keep their declared types, even if missing from the input.
    """
    raw_events = read_json_inferred(spark, source_dir)
    schema = StructType.fromDDL(LOG_RECORD_SCHEMA)
    missing_columns = {
        name: lit(None) for name in schema.names if name not in raw_events.columns
    }

    def to_csv_column(name: str, dtype: str) -> Column:
        column = col(f"`{name}`")
        return to_json(column).alias(name) if "<" in dtype else column

    events = raw_events.withColumns(missing_columns).select(
        *[col(field.name).cast(field.dataType) for field in schema],
        *[
            to_csv_column(name, dtype)
            for name, dtype in raw_events.dtypes
            if name not in schema.names
        ],
    )
    return LOSSLESS_CSV.export(events, output_dir)
