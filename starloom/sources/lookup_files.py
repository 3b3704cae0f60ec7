"""Small lookup files stored as a table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv

from starloom.sources.tables import InputTable

LOOKUP_LINES = InputTable(
    "lookup_lines", "file_path string, line_no bigint, line string"
)


def parse_csv_records(lines: DataFrame, file_path: str, schema_ddl: str) -> DataFrame:
    """Parse one CSV file by position with ``schema_ddl``. Skip the header and keep ``line_no``."""
    records = lines.filter((col("file_path") == file_path) & (col("line_no") > 1))
    parsed = from_csv("line", schema_ddl, {"escape": '"'})
    return records.select("line_no", parsed.alias("record")).select(
        "line_no", "record.*"
    )
