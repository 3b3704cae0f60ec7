"""Dimension tables for the songplay star schema, with merge rules that keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.times import WeekdayNumbering, time_attributes, utc_date
from starloom.music.tables import filter_timestamped_plays, with_numeric_user_id
from starloom.operators.merge import KeepFirst, UpdateColumns
from starloom.storage.keyed import KeyedTable
from starloom.storage.warehouse import Table

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
DIMENSION_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

USERS = Table(
    "users",
    "user_id bigint, first_name string, last_name string, gender string, level string",
    sort_by=("user_id",),
)
TIME = Table(
    "time",
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday int",
    sort_by=("start_time",),
)

SONG_MERGE_RULE = KeepFirst(["song_id"], order=["record_id"])
ARTIST_MERGE_RULE = KeepFirst(["artist_id"], order=["record_id"])
USER_MERGE_RULE = UpdateColumns(["user_id"], updated=["level"], order="line_id")


def extract_song_records(catalog: DataFrame) -> DataFrame:
    """Select the song columns from catalog records with a non-null song ID."""
    columns = [
        "song_id",
        "title",
        "artist_id",
        "year",
        "duration",
        *_arrival_order_columns(catalog),
    ]
    return catalog.filter(col("song_id").isNotNull()).select(*columns)


def select_artist_columns(catalog: DataFrame) -> DataFrame:
    """Select the artist columns from all catalog records."""
    attributes = ["name", "location", "latitude", "longitude"]
    renamed_columns = [col(f"artist_{name}").alias(name) for name in attributes]
    return catalog.select(
        "artist_id", *renamed_columns, *_arrival_order_columns(catalog)
    )


def extract_artist_records(catalog: DataFrame) -> DataFrame:
    """Select the artist columns from catalog records with a non-null artist ID."""
    return select_artist_columns(catalog).filter(col("artist_id").isNotNull())


def extract_user_records(plays: DataFrame) -> DataFrame:
    """Select the user columns from plays with a non-null user ID."""
    return plays.filter(col("user_id").isNotNull()).select(
        *USER_COLUMNS, *_arrival_order_columns(plays)
    )


def versions(records: DataFrame) -> DataFrame:
    """Deduplicate records, ignoring arrival order. A key may still have multiple versions."""
    return records.drop(*_arrival_order_columns(records)).distinct()


def build_time_dimension(
    df: DataFrame, weekday_numbering: WeekdayNumbering
) -> DataFrame:
    """Build the time dimension with one row per distinct non-null ``start_time``."""
    timestamps = df.select("start_time").dropna().distinct()
    return timestamps.withColumns(time_attributes(col("start_time"), weekday_numbering))


def build_time_dimension_with_all_weekdays(df: DataFrame) -> DataFrame:
    """Build the time dimension with every weekday numbering used by the star schema variants."""
    start_date = utc_date(col("start_time"))
    weekday_cols = {
        "weekday_mon0": WeekdayNumbering.MONDAY_0.of(start_date),
        "weekday_sun0": WeekdayNumbering.SUNDAY_0.of(start_date),
        "weekday_sun1": WeekdayNumbering.SUNDAY_1.of(start_date),
    }
    return (
        build_time_dimension(df, WeekdayNumbering.MONDAY_0)
        .drop("weekday")
        .withColumns(weekday_cols)
    )


def merge_users(
    spark: SparkSession,
    path: str,
    log: DataFrame,
    key: Sequence[str] = ("user_id",),
    update_columns: Sequence[str] = ("level",),
) -> DataFrame:
    """Upsert users from a log batch into the user dimension at ``path``.

    For an existing ``key``, only ``update_columns`` change; the rest keep their first-seen values.
    """
    table = KeyedTable(spark, path, UpdateColumns(key, update_columns, order="line_id"))
    table.merge(
        extract_user_records(with_numeric_user_id(filter_timestamped_plays(log)))
    )
    return table.read()


def merge_songs(spark: SparkSession, path: str, catalog: DataFrame) -> DataFrame:
    """Merge a catalog batch into the song dimension at ``path``, ignoring existing songs."""
    table = KeyedTable(spark, path, SONG_MERGE_RULE)
    table.merge(extract_song_records(catalog))
    return table.read().drop("record_id")


def _arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the arrival-order columns present in ``df``. Staged data may have none."""
    return [name for name in ("record_id", "line_id") if name in df.columns]
