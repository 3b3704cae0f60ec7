"""Warehouse variant of the song-play star schema: only distinct plays that match the catalog.

Plays and songs are co-bucketed by ``song_id``, so joining them needs no shuffle. Weekdays are
numbered from Sunday = 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import WeekdayNumbering
from starloom.music import staging
from starloom.music.dimensions import TIME, build_time_dimension
from starloom.music.matching import PLAY_COLUMNS, PLAY_FIELDS, match_songs
from starloom.operators.joins import join_bucketed, lookup
from starloom.session import run_concurrently
from starloom.storage.warehouse import Table, Warehouse

SONGPLAYS = Table(
    "songplays",
    f"songplay_id bigint, {PLAY_FIELDS}",
    bucket_by="song_id",
    sort_by=("start_time",),
    identity="songplay_id",
)
TABLES = [*staging.TABLES, SONGPLAYS]


def reset_tables(warehouse: Warehouse) -> None:
    """Drop and recreate the staging tables and the five star schema tables."""
    warehouse.reset(TABLES)


def load_tables(
    warehouse: Warehouse,
    log_dir: str,
    catalog_dir: str,
    log_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage the JSON files, load the star schema from staging, and return the fact table.

    Each log column is read from its path in ``log_paths``, or by its snake_case or camelCase name.
    Lines that are not JSON objects go to each staging table's ``_rejected`` table.
    """
    spark = warehouse.spark
    warehouse.create(TABLES)
    staging.stage_inputs(warehouse, log_dir, catalog_dir, log_paths)

    def load_fact_and_time_dimension() -> None:
        warehouse.reload(SONGPLAYS, _distinct_plays(warehouse))
        warehouse.reload(
            TIME,
            build_time_dimension(
                warehouse.read(SONGPLAYS.name), WeekdayNumbering.SUNDAY_0
            ),
        )

    run_concurrently(
        spark,
        load_fact_and_time_dimension,
        lambda: staging.reload_dimensions(warehouse),
    )
    return warehouse.read(SONGPLAYS.name)


def plays_with_names(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored play, with its song title and artist name.

    The dimensions hold every version of an id, so the title or name that sorts first is used.
    """
    songs = warehouse.read(staging.SONGS.name)
    artists = warehouse.read(staging.ARTISTS.name)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    with_titles = join_bucketed(warehouse.read(SONGPLAYS.name), titles, ["song_id"])
    with_names = lookup(with_titles, artist_names, ["artist_id"])
    return with_names.select(
        "songplay_id", "start_time", "song_id", "title", "artist_id", "name"
    )


def _distinct_plays(warehouse: Warehouse) -> DataFrame:
    plays = staging.staged_plays(warehouse).dropna(subset=["ts", "user_id"])
    songs = (
        warehouse.read(staging.STAGING_SONGS.name)
        .select("title", "artist_name", "duration", "song_id", "artist_id")
        .dropna()
        .distinct()
    )
    return match_songs(plays, songs, "inner").select(*PLAY_COLUMNS).distinct()
