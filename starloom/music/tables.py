"""Schemas for the event log and song catalog, and filters for play events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_millis

from starloom.functions.numbers import digits_to_long
from starloom.sources.tables import InputTable

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"

# Page event schema. ``ts`` is in epoch milliseconds; ``user_id`` is empty for logged-out visitors.
EVENT_FIELDS = """
    artist string, auth string, first_name string, gender string, item_in_session bigint,
    last_name string, length double, level string, location string, method string, page string,
    registration double, session_id bigint, song string, status bigint, ts bigint,
    user_agent string, user_id string
"""

SONG_FIELDS = """
    artist_id string, artist_latitude double, artist_location string, artist_longitude double,
    artist_name string, duration double, num_songs bigint, song_id string, title string, year bigint
"""

# Column names mapped to their camelCase equivalents in the service's raw files.
CAMEL_CASE_FIELDS = {
    "first_name": "firstName",
    "item_in_session": "itemInSession",
    "last_name": "lastName",
    "session_id": "sessionId",
    "user_agent": "userAgent",
    "user_id": "userId",
}

# ``line_id`` and ``record_id`` are unique and increase in arrival order.
LOG_RECORD_SCHEMA = f"line_id bigint, {EVENT_FIELDS}"
CATALOG_RECORD_SCHEMA = f"record_id bigint, {SONG_FIELDS}"

LISTEN_LOG = InputTable(
    "listen_log", f"line_id bigint, file_path string, {EVENT_FIELDS}"
)
SONG_CATALOG = InputTable("song_catalog", CATALOG_RECORD_SCHEMA)

# One row per line of the service's raw files, which have no row ids.
RAW_LOG_LINES = InputTable(
    "raw_log_lines", "file_path string, line_no bigint, line string"
)
RAW_SONG_LINES = InputTable("raw_song_lines", RAW_LOG_LINES.columns)


def on_page(page: str) -> Column:
    """Return a predicate matching events on ``page``; null if the event's page is null."""
    return col("page") == page


def plays(log: DataFrame) -> DataFrame:
    """Filter to play events, drop request metadata and derive ``start_time`` from ``ts``."""
    play_events = log.filter(on_page(PLAY_PAGE)).drop(
        "page", "auth", "method", "registration", "status"
    )
    return play_events.withColumn("start_time", timestamp_millis("ts"))


def filter_timestamped_plays(log: DataFrame) -> DataFrame:
    """Return the plays with a non-null timestamp."""
    return plays(log).filter(col("ts").isNotNull())


def with_numeric_user_id(log: DataFrame) -> DataFrame:
    """Convert ``user_id`` to a long, which is null for logged-out visitors."""
    return log.withColumn("user_id", digits_to_long(col("user_id")))
