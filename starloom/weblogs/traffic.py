"""A table of hourly request and byte totals, updated incrementally as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error

from starloom.functions.times import utc_hour_start
from starloom.operators.frames import with_expensive_column
from starloom.operators.merge import Accumulate
from starloom.storage.keyed import KeyedTable
from starloom.streaming.catch_up import merge_stream
from starloom.streaming.files import stream_lines
from starloom.weblogs.parsing import requests

HOURLY_TOTALS = Accumulate(
    key=["hour_start", "response_code"],
    measures={"requests": F.sum, "total_bytes": F.sum},
)


def update_traffic(line_stream: DataFrame, table_dir: str) -> DataFrame:
    """Aggregate a stream's new lines into hourly totals by UTC event time, and return all totals.

    Byte counts use ``decimal(38,0)`` so that outlier sizes cannot overflow and block the stream.
    """
    hour_start = utc_hour_start(col("utc_time"))
    requests_with_hour = with_expensive_column(
        requests(line_stream), "hour_start", hour_start
    )
    increments = requests_with_hour.filter(col("hour_start").isNotNull()).select(
        "hour_start",
        "response_code",
        lit(1).cast("bigint").alias("requests"),
        coalesce("content_size", lit(0)).cast("decimal(38,0)").alias("total_bytes"),
    )
    table = KeyedTable(line_stream.sparkSession, table_dir, HOURLY_TOTALS)
    return merge_stream(table, increments)


def with_bigint_bytes(totals: DataFrame) -> DataFrame:
    """Cast ``total_bytes`` to bigint. On overflow, evaluation fails with an error naming the row."""
    error_message = format_string(
        "the %s bytes of status %s in the hour from %s do not fit 64 bits",
        *[
            col(name).cast("string")
            for name in ("total_bytes", "response_code", "hour_start")
        ],
    )
    bigint_bytes = coalesce(
        col("total_bytes").try_cast("bigint"), raise_error(error_message)
    )
    return totals.withColumn("total_bytes", bigint_bytes)


def update_traffic_from_files(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the hourly totals from the log files that have arrived since the last run."""
    return update_traffic(stream_lines(spark, log_dir, files_per_batch), table_dir)
