"""Data lake variant of the songplay star schema: partitioned Parquet without a metastore.

Each play produces one fact row per exactly matching song version. User IDs remain strings, and
weekday numbering starts at Sunday = 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, struct, when, year

from starloom.functions.times import WeekdayNumbering, utc_date
from starloom.music import dimensions as dims
from starloom.music import landed_files
from starloom.music.matching import PLAY_COLUMNS, match_songs
from starloom.music.tables import PLAY_PAGE, on_page, plays
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.session import run_concurrently
from starloom.sources import json_records
from starloom.storage.lake import read_table, write_table
from starloom.storage.small_partitions import (
    read_small_partitions,
    write_small_partitions,
)
from starloom.storage.work import staged

BY_YEAR_AND_ARTIST = ("year", "artist_id")
_BY_MONTH = ("year", "month")
_SONG_COLUMNS = ["song_id", "title", "artist_id", "artist_name", "year", "duration"]
_SONG_ORDER = ["song_id", "title", "duration"]
_SCHEMAS = {
    "songs": """
        song_id string, title string, artist_id string, artist_name string, year bigint,
        duration double, artist_id_is_empty boolean
    """,
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "users": "user_id string, first_name string, last_name string, gender string, level string",
    "time": dims.TIME.columns,
    "songplays": """
        songplay_id bigint, start_time timestamp, user_id string, level string, song_id string,
        artist_id string, session_id bigint, location string, user_agent string, year int, month int
    """,
}


def build_lake(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    song_partitions: Sequence[str] = BY_YEAR_AND_ARTIST,
) -> DataFrame:
    """Rebuild all five tables from ``log_data`` and ``song_data`` and return the fact table.

    Partitioning by year and artist creates many small files. Pass ``("year",)`` as
    ``song_partitions`` unless most song queries filter on a single artist. Lines that are not
    JSON objects are written to ``rejected_lines``.
    """
    log = landed_files.read_log(spark, f"{input_dir}/log_data")
    song_records = landed_files.read_catalog(spark, f"{input_dir}/song_data")
    with staged(
        json_records.wanted_or_rejected(log, on_page(PLAY_PAGE)), song_records
    ) as parsed:
        events, catalog = map(json_records.accepted, parsed)
        write_lake(plays(events), catalog, lake_dir, song_partitions)
        json_records.set_aside(union_all(parsed), f"{lake_dir}/rejected_lines")
    return read_lake_table(spark, lake_dir, "songplays")


def write_lake(
    all_plays: DataFrame,
    catalog: DataFrame,
    lake_dir: str,
    song_partitions: Sequence[str] = BY_YEAR_AND_ARTIST,
    tables: Sequence[str] = tuple(_SCHEMAS),
) -> None:
    """Overwrite the selected tables. Both inputs are read repeatedly and should be cheap to scan."""
    songs = catalog.select(*_SONG_COLUMNS).distinct()
    # Partition paths cannot distinguish empty IDs from nulls, so store a flag in the data files.
    song_rows = songs.withColumn("artist_id_is_empty", col("artist_id") == "")
    artists = dims.versions(dims.select_artist_columns(catalog))
    users = all_plays.select(*dims.USER_COLUMNS).distinct()
    time_dim = dims.build_time_dimension(all_plays, WeekdayNumbering.SUNDAY_1)
    start_date = utc_date(col("start_time"))
    fact = match_songs(all_plays, songs, "inner").select(
        *PLAY_COLUMNS, year(start_date).alias("year"), month(start_date).alias("month")
    )
    writers = {
        "songplays": partial(
            write_table, fact, partition_by=_BY_MONTH, identity="songplay_id"
        ),
        "songs": partial(
            write_small_partitions,
            song_rows,
            partition_by=song_partitions,
            key=_SONG_ORDER,
        ),
        "artists": partial(write_table, artists),
        "users": partial(write_table, users),
        "time": partial(
            write_table, time_dim, partition_by=_BY_MONTH, key=["start_time"]
        ),
    }
    run_concurrently(
        catalog.sparkSession, *[partial(writers[t], f"{lake_dir}/{t}") for t in tables]
    )


def read_lake_table(
    spark: SparkSession, lake_dir: str, table: str, in_full: bool = False
) -> DataFrame:
    """Read one of the five lake tables, including its partition columns.

    Set ``in_full`` for full scans with no partition pruning. The many small files in ``songs``
    are then listed and read in parallel by executor tasks.
    """
    path = f"{lake_dir}/{table}"
    if table != "songs":
        return read_table(spark, path, _SCHEMAS[table])
    songs = (read_small_partitions if in_full else read_table)(
        spark, path, _SCHEMAS[table]
    )
    artist_id = when(col("artist_id_is_empty"), "").otherwise(col("artist_id"))
    return songs.withColumn("artist_id", artist_id).select(*_SONG_COLUMNS)


def plays_with_songs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join plays to the song dimension, returning one row per play and song version."""
    fact = read_lake_table(spark, lake_dir, "songplays")
    fact = fact.select("songplay_id", "start_time", "song_id")
    joined = lookup(
        fact, read_lake_table(spark, lake_dir, "songs", in_full=True), ["song_id"]
    )
    return joined.select("songplay_id", "start_time", *_SONG_COLUMNS)


def plays_with_users(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join plays to the user dimension on user ID and level, returning one row per play.

    The dimension holds every version of a user, so a direct join would fan out. If a user has
    multiple ``versions`` at one level, the first in name order is used.
    """
    join_key = struct("user_id", "level").alias("account")
    details = struct("first_name", "last_name", "gender")
    users = (
        read_lake_table(spark, lake_dir, "users")
        .groupBy(join_key)
        .agg(F.min(details).alias("details"), count("*").alias("versions"))
    )
    fact = read_lake_table(spark, lake_dir, "songplays")
    fact = fact.select("songplay_id", "start_time", "location", join_key)
    return lookup(fact, users, ["account"]).select(
        "songplay_id", "start_time", "location", "account.*", "details.*", "versions"
    )


def preview(spark: SparkSession, lake_dir: str, rows: int = 10) -> DataFrame:
    """Return a few plays with song details as a quick sanity check after a load."""
    return plays_with_songs(spark, lake_dir).limit(rows)
