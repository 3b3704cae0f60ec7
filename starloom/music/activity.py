"""Listening activity reports. Each query filters or pre-aggregates before its first shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lower,
    timestamp_millis,
)

from starloom.functions.text import is_non_empty
from starloom.functions.times import utc_hour
from starloom.music.tables import plays
from starloom.operators.ranking import top_with_ties
from starloom.sources.text_files import read_lines

# An HLL sketch with 2**14 registers has a 0.8% standard error and stays small at low cardinality.
_SKETCH_BITS = 14


def count_titles(titles: DataFrame) -> DataFrame:
    """Return case-sensitive and case-insensitive title counts for a single-column DataFrame."""
    counts = (
        titles.toDF("title").dropna().groupBy("title").agg(count("*").alias("plays"))
    )
    title_window = Window.partitionBy("lower_title")
    return counts.withColumn("lower_title", lower("title")).withColumn(
        "plays_any_case", F.sum("plays").over(title_window)
    )


def count_titles_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Count titles in text files containing one title per line."""
    return count_titles(read_lines(spark, path))


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Return play count and average length per UTC hour. Null timestamps form one group."""
    hour = utc_hour(col("start_time")).alias("hour")
    return (
        plays(log)
        .groupBy(hour)
        .agg(count("*").alias("plays"), avg("length").alias("average_length"))
    )


def top_artists(log: DataFrame, max_rank: int) -> DataFrame:
    """Return the top artists ranked by play count. Tied artists share a rank."""
    counts = (
        plays(log)
        .dropna(subset="artist")
        .groupBy("artist")
        .agg(count("*").alias("plays"))
    )
    return top_with_ties(counts, "plays", max_rank)


def user_totals(log: DataFrame) -> DataFrame:
    """Return play count and seconds listened per user ID, including empty and null IDs."""
    return (
        plays(log)
        .groupBy("user_id")
        .agg(count("*").alias("plays"), F.sum("length").alias("total_length"))
    )


def find_unvisited_pages(log: DataFrame, user_id: str) -> DataFrame:
    """Return logged pages that the user never visited, using one scan instead of an anti join."""
    visits = count_if(col("user_id") == user_id).alias("visits")
    pages = log.dropna(subset="page").groupBy("page").agg(visits)
    return pages.filter(col("visits") == 0).select("page")


def summarize_segments(log: DataFrame, *group_columns: str) -> DataFrame:
    """Return user and event counts, mean song length and latest hour per logged-in user segment."""
    return (
        log.filter(is_non_empty(col("user_id")))
        .groupBy(*group_columns)
        .agg(
            count_distinct("user_id").alias("users"),
            count("*").alias("events"),
            avg("length").alias("average_length"),
            F.max(utc_hour(timestamp_millis("ts"))).alias("latest_hour"),
        )
    )


def estimate_listeners_per_artist(log: DataFrame) -> DataFrame:
    """Count plays and estimate distinct listeners per artist without shuffling user IDs."""
    listeners = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        plays(log)
        .filter(col("artist").isNotNull() & is_non_empty(col("user_id")))
        .groupBy("artist")
        .agg(count("*").alias("plays"), listeners.alias("listeners"))
    )
