"""Scheduled variant of the song-play star schema: each run appends plays, then runs data checks.

All plays by known users are kept, matched or not. The play id is a hash of the session id and the
start time truncated to seconds. Weekdays are numbered from Sunday = 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, md5

from starloom.functions.times import (
    WeekdayNumbering,
    format_utc_timestamp,
    truncate_to_seconds,
)
from starloom.music import staging
from starloom.music.dimensions import DIMENSION_KEYS, TIME, build_time_dimension
from starloom.music.matching import PLAY_FIELDS, match_songs_with_duplicates
from starloom.operators.checks import Check, SqlCheck, not_null, row_count, run_checks
from starloom.session import run_concurrently
from starloom.storage.warehouse import Table, Warehouse

SONGPLAYS = Table(
    "songplays", f"playid string, {PLAY_FIELDS}, run_id string", partition_by="run_id"
)
TABLES = [*staging.TABLES, SONGPLAYS]

NOT_NULL_COLUMNS = [
    ("songplays", "playid"),
    ("songplays", "start_time"),
    *DIMENSION_KEYS.items(),
]


def run(
    warehouse: Warehouse,
    run_id: str,
    log_dir: str,
    catalog_dir: str,
    expected_rows: Mapping[str, int] | None = None,
    log_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage the files, append plays, reload dimensions, validate, and return the fact table.

    ``run_id`` identifies the scheduled interval; the append is idempotent for a given id.
    The run fails on a null key, or if a table's row count differs from its ``expected_rows`` entry.
    """
    checks = [
        row_count(f"{name}_rows", name, count)
        for name, count in (expected_rows or {}).items()
    ]
    checks += [
        not_null(f"{table}_null_{column}", table, column)
        for table, column in NOT_NULL_COLUMNS
    ]
    run_with_checks(
        warehouse, run_id, log_dir, catalog_dir, checks, log_paths, strict=True
    )
    return warehouse.read(SONGPLAYS.name).drop("run_id")


def run_with_checks(
    warehouse: Warehouse,
    run_id: str,
    log: str | DataFrame,
    catalog: str | DataFrame,
    checks: Sequence[SqlCheck | Check],
    log_paths: Mapping[str, str] | None = None,
    strict: bool = False,
    digits_only_users: bool = True,
) -> DataFrame:
    """Run the scheduled load, then return the results of the given data quality checks.

    See ``staging.stage_inputs`` for the input arguments. With ``strict``, any failed check
    fails the run.
    """
    warehouse.create(TABLES)
    staging.stage_inputs(warehouse, log, catalog, log_paths, digits_only_users)

    def load_fact_and_time_dimension() -> None:
        warehouse.append_once(SONGPLAYS, _build_plays_with_hash_key(warehouse), run_id)
        warehouse.reload(
            TIME,
            build_time_dimension(
                warehouse.read(SONGPLAYS.name), WeekdayNumbering.SUNDAY_0
            ),
        )

    run_concurrently(
        warehouse.spark,
        load_fact_and_time_dimension,
        lambda: staging.reload_dimensions(warehouse),
    )
    return run_checks(
        {table.name: warehouse.read(table.name) for table in TABLES}, checks, strict
    )


def _build_plays_with_hash_key(warehouse: Warehouse) -> DataFrame:
    hash_input = concat(
        col("session_id").cast("string"), format_utc_timestamp(col("start_time"))
    )
    plays = (
        staging.staged_plays(warehouse)
        .dropna(subset=["ts", "session_id", "user_id"])
        .withColumn("start_time", truncate_to_seconds(col("start_time")))
    )
    matched = match_songs_with_duplicates(
        plays, warehouse.read(staging.STAGING_SONGS.name)
    )
    return matched.withColumn("playid", md5(hash_input))
