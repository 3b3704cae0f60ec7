"""Keyed variant of the song-play star schema: one row per dimension key, one fact row per play.

Use it when dimension joins must never fan out. Weekdays are numbered from Monday = 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.times import WeekdayNumbering
from starloom.music import dimensions as dims
from starloom.music import landed_files
from starloom.music.matching import PLAY_FIELDS, match_songs, song_index
from starloom.music.raw_files import read_raw_catalog, read_raw_log
from starloom.music.tables import (
    PLAY_PAGE,
    on_page,
    filter_timestamped_plays,
    with_numeric_user_id,
)
from starloom.operators.frames import union_all
from starloom.operators.numbering import add_row_numbers
from starloom.session import run_concurrently
from starloom.sources import json_records
from starloom.steps import reload_tables
from starloom.storage.warehouse import Table, Warehouse
from starloom.storage.work import staging_scope, staged

SONGS = Table(
    "songs",
    "song_id string, title string, artist_id string, year bigint, duration double",
)
ARTISTS = Table(
    "artists",
    "artist_id string, name string, location string, latitude double, longitude double",
)
SONGPLAYS = Table("songplays", f"songplay_id bigint, {PLAY_FIELDS}")
REJECTED_LINES = Table("rejected_lines", json_records.REJECTED_COLUMNS)
TABLES = [SONGPLAYS, dims.USERS, SONGS, ARTISTS, dims.TIME, REJECTED_LINES]


@staging_scope()
def build_star(
    warehouse: Warehouse, log_dir: str, catalog_dir: str, raw: bool = False
) -> DataFrame:
    """Rebuild the five star schema tables from the JSON files, and return the fact table.

    ``songplay_id`` numbers the plays from 1 in arrival order. Set ``raw`` for the format described
    in :mod:`starloom.music.raw_files`. Lines that are not JSON objects go to
    ``rejected_lines``.
    """
    spark = warehouse.spark
    if raw:
        log = read_raw_log(spark, log_dir)
        song_records = read_raw_catalog(spark, catalog_dir)
    else:
        log = landed_files.require_line_ids(landed_files.read_log(spark, log_dir))
        song_records = landed_files.require_record_ids(
            landed_files.read_catalog(spark, catalog_dir)
        )

    with staged(
        json_records.wanted_or_rejected(log, on_page(PLAY_PAGE)), song_records
    ) as parsed:
        events, catalog = parsed
        songs = dims.SONG_MERGE_RULE.apply(dims.extract_song_records(catalog))
        artists = dims.ARTIST_MERGE_RULE.apply(dims.extract_artist_records(catalog))
        with staged(songs, artists) as staged_dims:
            warehouse.reset(TABLES)
            run_concurrently(
                spark,
                lambda: _load_star(
                    warehouse,
                    with_numeric_user_id(filter_timestamped_plays(events)),
                    *staged_dims,
                ),
                lambda: _report_invalid_records(warehouse, union_all(parsed)),
            )
    return warehouse.read(SONGPLAYS.name)


def _load_star(
    warehouse: Warehouse, plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> None:
    dimensions = {
        SONGS: songs,
        ARTISTS: artists,
        dims.USERS: dims.USER_MERGE_RULE.apply(dims.extract_user_records(plays)),
        dims.TIME: dims.build_time_dimension(plays, WeekdayNumbering.MONDAY_0),
    }

    def load_fact() -> None:
        # Materialize the index for accurate size stats; broadcasting a small one avoids a shuffle.
        with staged(song_index(songs, artists)) as (index,):
            matched = match_songs(plays, index, "left")
            numbered = add_row_numbers(
                matched, "songplay_id", "line_id", same_keys=plays
            )
            warehouse.reload(SONGPLAYS, numbered)

    run_concurrently(
        warehouse.spark, load_fact, lambda: reload_tables(warehouse, dimensions)
    )


def _report_invalid_records(warehouse: Warehouse, records: DataFrame) -> None:
    warehouse.reload(REJECTED_LINES, json_records.rejected(records))
    json_records.report_faults(records, warehouse.sql_name(REJECTED_LINES.name))
