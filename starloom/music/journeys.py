"""User journey analysis: downgrade phases, running counts and periods between home page visits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from starloom.functions.numbers import flag
from starloom.functions.text import is_non_empty
from starloom.music.tables import DOWNGRADE_PAGE, HOME_PAGE, PLAY_PAGE, on_page
from starloom.operators.running import running_count

_EVENT_COLUMNS = ["line_id", "user_id", "ts", "page"]
_running_count_per_user = partial(
    running_count, key=["user_id"], time="ts", row_id="line_id"
)


def filter_identified_events(log: DataFrame) -> DataFrame:
    """Keep events that have both a session ID and a logged-in user."""
    return log.filter(col("session_id").isNotNull() & is_non_empty(col("user_id")))


def downgrade_phases(log: DataFrame) -> DataFrame:
    """Add ``phase``, the user's downgrade count at or after each event. The last phase is 0."""
    is_downgrade = on_page(DOWNGRADE_PAGE)
    events = filter_identified_events(log).select(
        *_EVENT_COLUMNS, "level", flag(is_downgrade).alias("downgraded")
    )
    return _running_count_per_user(events, "phase", is_downgrade, backwards=True)


def plays_so_far(log: DataFrame) -> DataFrame:
    """Add a running count of each logged-in user's plays at or before each event."""
    events = log.filter(is_non_empty(col("user_id"))).select(*_EVENT_COLUMNS)
    return _running_count_per_user(events, "plays_so_far", on_page(PLAY_PAGE))


def home_visit_periods(log: DataFrame, split_ties: bool = True) -> DataFrame:
    """Label each play and home visit with ``period``, the user's home visit count at or after it.

    If ``split_ties`` is true, timestamp ties are broken by arrival order. Otherwise, tied events
    share a period.
    """
    events = log.filter(col("page").isin(PLAY_PAGE, HOME_PAGE)).select(*_EVENT_COLUMNS)
    is_home = on_page(HOME_PAGE)
    return _running_count_per_user(
        events, "period", is_home, backwards=True, split_ties=split_ties
    )


def songs_between_home_visits(log: DataFrame) -> DataFrame:
    """Summarize periods with plays in one row: period count, total plays and average plays."""
    periods = (
        home_visit_periods(log, split_ties=False)
        .filter(on_page(PLAY_PAGE))
        .groupBy("user_id", "period")
        .agg(count("*").alias("songs"))
    )
    return periods.agg(
        count("*").alias("periods"),
        coalesce(F.sum("songs"), lit(0)).alias("plays"),
        avg("songs").alias("average_plays"),
    )
