"""Match plays to catalog songs by title, artist and duration, since the log has no song ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from starloom.music.dimensions import (
    ARTIST_MERGE_RULE,
    SONG_MERGE_RULE,
    extract_artist_records,
    extract_song_records,
)
from starloom.music.tables import filter_timestamped_plays
from starloom.operators.joins import JoinType, lookup
from starloom.operators.merge import KeepFirst

# Join keys that identify a recording, mapped from catalog column name to log column name.
_CATALOG_TO_LOG_COLUMNS = {
    "title": "song",
    "artist_name": "artist",
    "duration": "length",
}
MATCH_COLUMNS = list(_CATALOG_TO_LOG_COLUMNS.values())
_MAX_COPIES_PER_CHUNK = 65_536

# Columns that follow the id column in every variant of the fact table.
PLAY_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]
PLAY_FIELDS = """
    start_time timestamp, user_id bigint, level string, song_id string, artist_id string,
    session_id bigint, location string, user_agent string
"""


def match_songs(plays: DataFrame, songs: DataFrame, how: JoinType) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` to each play, with one row per match in ``songs``."""
    return lookup(plays, _select_match_candidates(songs), MATCH_COLUMNS, how)


def match_songs_with_duplicates(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join like :func:`match_songs`, against a catalog that has not been deduplicated.

    Duplicates are collapsed to counts before the join and expanded afterwards to avoid skew.
    """
    candidates = _select_match_candidates(catalog)
    candidate_counts = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("copies")
    )
    matched = lookup(plays, candidate_counts, MATCH_COLUMNS, "left").fillna(1, "copies")
    # Explode in chunks to keep both arrays small, even for very large duplicate counts.
    remaining = explode(sequence("copies", lit(1), lit(-_MAX_COPIES_PER_CHUNK)))
    copy_index = explode(sequence(lit(1), least("copies", lit(_MAX_COPIES_PER_CHUNK))))
    return (
        matched.withColumn("copies", remaining)
        .withColumn("copies", copy_index)
        .drop("copies")
    )


def song_index(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the earliest song per title, artist name and duration, so no play matches twice.

    Both inputs must be dimensions with one row per id, and ``songs`` must include ``record_id``.
    """
    artist_names = artists.select("artist_id", col("name").alias("artist_name"))
    joined = lookup(songs, artist_names, ["artist_id"]).dropna(
        subset=list(_CATALOG_TO_LOG_COLUMNS)
    )
    return KeepFirst(list(_CATALOG_TO_LOG_COLUMNS), order=["record_id"]).apply(
        joined.drop("year")
    )


def plays_per_song(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays per ``song_id`` (null if unmatched), pre-aggregating before the join."""
    index = song_index(
        SONG_MERGE_RULE.apply(extract_song_records(catalog).drop("year")),
        ARTIST_MERGE_RULE.apply(
            extract_artist_records(catalog).select("artist_id", "name", "record_id")
        ),
    )
    play_counts = (
        filter_timestamped_plays(log)
        .groupBy(*MATCH_COLUMNS)
        .agg(count("*").alias("plays"))
    )
    matched = play_counts.join(_select_match_candidates(index), MATCH_COLUMNS, "left")
    return matched.groupBy("song_id").agg(F.sum("plays").alias("plays"))


def _select_match_candidates(songs: DataFrame) -> DataFrame:
    return songs.select(
        *_CATALOG_TO_LOG_COLUMNS, "song_id", "artist_id"
    ).withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS)
