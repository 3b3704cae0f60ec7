"""Common Log Format parsing. Malformed lines are flagged and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, right, split, when

from starloom.functions.numbers import digits_to_long
from starloom.functions.times import parse_log_timestamp, timestamp_ntz_at_offset
from starloom.operators.frames import with_expensive_column
from starloom.sources.tables import InputTable
from starloom.sources.text_files import read_numbered_lines

ACCESS_LINES = InputTable(
    "access_lines", "file_path string, line_no bigint, line string"
)

# Common Log Format: host, identity, user, [time], "method path protocol", status and size.
# The protocol is an optional group, which keeps matching linear on very long, malformed paths.
_LOG_LINE_PATTERN = r'(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)(?:\s+(\S*))?" (\d{3}) (\S+)'

# Extracting each group would run the regex nine times per line. Instead, rewrite the line once as
# space-delimited groups. The timestamp goes last because it is the only group containing a space.
_ANY_LINE_PATTERN = rf"\A(?:{_LOG_LINE_PATTERN})?(?s:.*)"
_GROUP_REPLACEMENT = "$1 $2 $3 $5 $6 $7 $8 $9 $4"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``is_valid`` and typed fields, which are null for an invalid line.

    A size of ``-`` is parsed as 0. An invalid date or time leaves the line valid, with null
    ``local_time`` and ``utc_time``.
    """
    groups = split(
        regexp_replace("line", _ANY_LINE_PATTERN, _GROUP_REPLACEMENT), " ", 9
    )
    is_valid = col("_groups")[0] != ""
    host, identd, user, method, endpoint, protocol, status, size, raw_time = (
        when(is_valid, col("_groups")[index]) for index in range(9)
    )
    utc_time = parse_log_timestamp(raw_time)
    return with_expensive_column(lines, "_groups", groups).select(
        *[name for name in lines.columns if name != "line"],
        is_valid.alias("is_valid"),
        host.alias("host"),
        identd.alias("client_identd"),
        user.alias("user_id"),
        raw_time.alias("date_time"),
        method.alias("method"),
        endpoint.alias("endpoint"),
        protocol.alias("protocol"),
        status.try_cast("int").alias("response_code"),
        when(size == "-", 0).otherwise(digits_to_long(size)).alias("content_size"),
        timestamp_ntz_at_offset(utc_time, right(raw_time, lit(5))).alias("local_time"),
        utc_time.alias("utc_time"),
    )


def requests(lines: DataFrame) -> DataFrame:
    """Parse log lines and return only the valid requests."""
    return parse_lines(lines).filter("is_valid")


def parse_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Parse the plain and gzip log files under ``log_dir``, keeping file paths and line numbers."""
    return parse_lines(read_numbered_lines(spark, log_dir))
