"""Denormalized lookup tables built from the log, each keyed and stored for one query pattern.

All three use last-write-wins upserts, so loading a batch is idempotent.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import is_non_empty
from starloom.music.tables import with_numeric_user_id
from starloom.operators.merge import KeepLast
from starloom.storage.keyed import KeyedTable

_COLUMN_RENAMES = {
    "artist": "artist_name",
    "song": "song_title",
    "length": "song_length",
}


class _LookupTable:
    """Base class for lookup tables. Tables that serve range scans are clustered by key."""

    key: ClassVar[list[str]]
    values: ClassVar[list[str]]
    read_in_ranges: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        merge_rule = KeepLast(self.key, order=["line_id"])
        self._table = KeyedTable(spark, path, merge_rule, clustered=self.read_in_ranges)

    def load(self, log: DataFrame) -> DataFrame:
        """Upsert events that have an artist and return the table, creating it if needed."""
        plays = with_numeric_user_id(self._accepted(log)).withColumnsRenamed(
            _COLUMN_RENAMES
        )
        self._table.merge(
            plays.dropna(subset=self.key).select(*self.key, *self.values, "line_id")
        )
        return self.read()

    def read(self) -> DataFrame:
        return self._table.read().drop("line_id")

    def _accepted(self, log: DataFrame) -> DataFrame:
        return log.filter(is_non_empty(col("artist")))

    def _lookup(self, *key: object) -> DataFrame:
        return self._table.lookup(*key).drop("line_id")


class SessionItems(_LookupTable):
    """Lookup table for the song played at each position in a session."""

    key = ["session_id", "item_in_session"]
    values = ["artist_name", "song_title", "song_length"]
    read_in_ranges = False

    def song_at(self, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
        """Return the artist, title and length for a session item, or no rows if not found."""
        return self._lookup(session_id, item_in_session)


class SessionPlaylists(_LookupTable):
    """Lookup table for the songs a user played in a session, in playback order."""

    key = ["user_id", "session_id", "item_in_session"]
    values = ["artist_name", "song_title", "first_name", "last_name"]

    def playlist(self, user_id: int = 10, session_id: int = 182) -> DataFrame:
        """Return a session's plays in ascending ``item_in_session`` order."""
        return self._lookup(user_id, session_id)


class SongListeners(_LookupTable):
    """Lookup table for the users who played each song title."""

    key = ["song_title", "user_id"]
    values = ["first_name", "last_name"]

    def listeners(self, song_title: str) -> DataFrame:
        """Return the users who played ``song_title`` in ascending user ID order."""
        return self._lookup(song_title)

    def _accepted(self, log: DataFrame) -> DataFrame:
        return super()._accepted(log).filter(is_non_empty(col("song")))
