"""Predefined queries over a data directory containing the event log and song catalog."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.music import (
    activity,
    downgrade_risk,
    journeys,
    lake_star,
    lookup_tables,
    matching,
)
from starloom.music.artist_groups import build_identity_groups
from starloom.music.dimensions import build_time_dimension_with_all_weekdays
from starloom.music.sessions import update_sessions
from starloom.music.tables import (
    LISTEN_LOG,
    RAW_LOG_LINES,
    RAW_SONG_LINES,
    SONG_CATALOG,
    plays,
)
from starloom.operators import user_code
from starloom.storage.warehouse import Warehouse
from starloom.storage.work import stage, new_work_path


def plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per catalog song; unmatched plays are counted under a null id."""
    log = LISTEN_LOG.read(spark, data_dir)
    catalog = SONG_CATALOG.read(spark, data_dir)
    return matching.plays_per_song(log, catalog)


def dim_time_of_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for all plays, with three weekday numbering conventions."""
    return build_time_dimension_with_all_weekdays(
        plays(LISTEN_LOG.read(spark, data_dir))
    )


def lake_plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays and songs to the lake, then return each play joined to its song."""
    return lake_star.plays_with_songs(
        spark, _write_plays_and_dimension(spark, data_dir, "songs")
    )


def lake_plays_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays and users to the lake, then return each play joined to its user."""
    return lake_star.plays_with_users(
        spark, _write_plays_and_dimension(spark, data_dir, "users")
    )


def session_item_table(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Load the table of songs played, keyed by session and item number."""
    table = lookup_tables.SessionItems(
        spark, table_dir or new_work_path(spark, "session_items")
    )
    return table.load(LISTEN_LOG.read(spark, data_dir))


def session_playlist_table(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Load the keyed table of each user's sessions in play order."""
    table = lookup_tables.SessionPlaylists(
        spark, table_dir or new_work_path(spark, "playlists")
    )
    return table.load(LISTEN_LOG.read(spark, data_dir))


def song_listeners_table(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Load the keyed table of listeners per song title."""
    table = lookup_tables.SongListeners(
        spark, table_dir or new_work_path(spark, "song_listeners")
    )
    return table.load(LISTEN_LOG.read(spark, data_dir))


def song_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive and case-insensitive play counts per title."""
    return activity.count_titles(plays(LISTEN_LOG.read(spark, data_dir)).select("song"))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and mean play length for each UTC hour of the day."""
    return activity.plays_by_hour(LISTEN_LOG.read(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most played artists, including ties at the cutoff."""
    return activity.top_artists(LISTEN_LOG.read(spark, data_dir), top_n)


def user_listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play count and total listening time in seconds."""
    return activity.user_totals(LISTEN_LOG.read(spark, data_dir))


def pages_anonymous_never_saw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that no logged-out user has visited."""
    return activity.find_unvisited_pages(LISTEN_LOG.read(spark, data_dir), user_id="")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize users and their activity by subscription level and gender."""
    return activity.summarize_segments(
        LISTEN_LOG.read(spark, data_dir), "level", "gender"
    )


def listeners_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize users and their activity by gender; a user whose level changed counts once."""
    return activity.summarize_segments(LISTEN_LOG.read(spark, data_dir), "gender")


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count and approximate distinct listener count."""
    return activity.estimate_listeners_per_artist(LISTEN_LOG.read(spark, data_dir))


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned log, with each user's events split into phases at each downgrade."""
    return journeys.downgrade_phases(LISTEN_LOG.read(spark, data_dir))


def running_play_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's cumulative play count."""
    return journeys.plays_so_far(LISTEN_LOG.read(spark, data_dir))


def home_visit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign plays and home page visits to numbered periods delimited by those visits.

    Registers the log as the temp view ``listen_log`` and the result as ``home_visit_periods``.
    """
    log = LISTEN_LOG.read(spark, data_dir)
    log.createOrReplaceTempView("listen_log")
    journeys.home_visit_periods(log).createOrReplaceTempView("home_visit_periods")
    return spark.sql("SELECT * FROM home_visit_periods")


def songs_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of songs played between consecutive home page visits."""
    return journeys.songs_between_home_visits(LISTEN_LOG.read(spark, data_dir))


def listen_sessions_stream(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Stream the log into a table of session summaries. Pass the same ``table_dir`` to resume."""
    table_dir = table_dir or new_work_path(spark, "sessions")
    return update_sessions(LISTEN_LOG.stream(spark, data_dir), table_dir)


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist id to a group of ids connected by shared names."""
    return build_identity_groups(SONG_CATALOG.read(spark, data_dir))


def downgrade_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2018, 12, 10, tzinfo=UTC),
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model of downgrades after ``cutoff``, and score users active before it."""
    model_dir = model_dir or new_work_path(spark, "downgrade_model")
    users = stage(
        downgrade_risk.aggregate_user_activity(
            LISTEN_LOG.read(spark, data_dir), cutoff
        ),
        "activity",
    )
    downgrade_risk.fit_model(users, model_dir)
    return downgrade_risk.score(users, model_dir).select(
        "user_id", "downgraded", "risk"
    )


def user_function_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive columns with scalar, map-valued, SQL-registered and row-level Python UDFs."""

    def split_location(location: str) -> dict[str, str]:
        place, separator, area = location.rpartition(", ")
        return {"place": place, "area": area} if separator else {"place": location}

    def lowercase_song(event: dict) -> str | None:
        return event["song"] and event["song"].lower()

    mark_artist_udf = user_code.make_column_udf(lambda artist: f"X_{artist}_X")
    location_parts = user_code.make_map_udf(split_location)("location")
    user_code.register_udf(
        spark, "hour_of_event", lambda ts: ts // 3_600_000 % 24, "int"
    )

    log = LISTEN_LOG.read(spark, data_dir).select(
        "line_id", "artist", "ts", "location", "song"
    )
    return log.select(
        "line_id",
        mark_artist_udf("artist").alias("marked_artist"),
        expr("hour_of_event(ts)").alias("hour"),
        location_parts["place"].alias("place"),
        location_parts["area"].alias("area"),
        user_code.apply_row_udf(lowercase_song).alias("lower_song"),
    )


def _write_plays_and_dimension(
    spark: SparkSession, data_dir: str, dimension: str
) -> str:
    lake_dir = new_work_path(spark, "lake")
    log = LISTEN_LOG.read(spark, data_dir)
    catalog = SONG_CATALOG.read(spark, data_dir)
    lake_star.write_lake(plays(log), catalog, lake_dir, tables=["songplays", dimension])
    return lake_dir
