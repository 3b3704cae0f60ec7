"""Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starloom.plans.sizes import get_shuffle_partitions
from starloom.sources.text_files import placed_lines

# By default Spark ignores files over a week older than the newest one it has seen. A late-arriving
# file may keep its original modification time, so effectively disable the limit.
_UNLIMITED_FILE_AGE = "36500d"
_BATCH_BYTES_PER_TASK = 1 << 30


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests every file once, however late it arrives.

    Batches are limited by size unless ``files_per_batch`` is given, so an interruption during a
    large backlog requires reprocessing one batch rather than the whole run.
    """
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
    )


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the plain or compressed text files under ``root``, one row per ``line``."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .text(root, recursiveFileLookup=True)
        .toDF("line")
    )


def stream_lines_with_position(
    spark: SparkSession,
    root: str,
    glob_pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines of matching files with the positions ``number_lines`` needs in each batch."""
    reader = build_file_stream_reader(spark, files_per_batch)
    return placed_lines(
        reader.text(root, recursiveFileLookup=True, pathGlobFilter=glob_pattern), root
    )
