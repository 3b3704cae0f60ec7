"""Incrementally maintained listening session summaries that handle out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis

from starloom.functions.numbers import flag
from starloom.functions.text import is_non_empty
from starloom.music import landed_files
from starloom.music.tables import PLAY_PAGE, on_page
from starloom.operators.merge import Accumulate
from starloom.sources import json_records
from starloom.storage.keyed import KeyedTable
from starloom.storage.work import stage
from starloom.streaming.catch_up import merge_stream

SESSION_MERGE_RULE = Accumulate(
    key=["user_id", "session_id"],
    measures={"started": F.min, "events": F.sum, "plays": F.sum, "last_event": F.max},
)


def update_sessions(log_stream: DataFrame, table_dir: str) -> DataFrame:
    """Merge a stream's new events into the session table, and return one summary per session.

    The table stores each session's latest event, so late-arriving events can be ordered against it.
    """
    table = KeyedTable(log_stream.sparkSession, table_dir, SESSION_MERGE_RULE)
    return _to_session_summaries(
        merge_stream(table, _to_single_event_sessions(log_stream))
    )


def update_sessions_from_files(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the JSON log files that have landed since the last run into the session table.

    Lines that are not JSON objects go to ``<table_dir>/rejected``.
    """

    def quarantine_invalid_lines(batch: DataFrame, batch_id: int) -> None:
        invalid_lines = stage(
            json_records.wanted_or_rejected(batch, col("misfits") > 0), "faulty_lines"
        )
        json_records.set_aside(invalid_lines, f"{table_dir}/rejected/batch={batch_id}")

    log = landed_files.stream_log(spark, log_dir, files_per_batch)
    table = KeyedTable(spark, table_dir, SESSION_MERGE_RULE)
    return _to_session_summaries(
        merge_stream(
            table, log, _to_single_event_sessions, also=quarantine_invalid_lines
        )
    )


def _to_single_event_sessions(log: DataFrame) -> DataFrame:
    events = log.dropna(subset=["ts", "session_id"]).filter(
        is_non_empty(col("user_id"))
    )
    return events.select(
        "user_id",
        "session_id",
        timestamp_millis("ts").alias("started"),
        lit(1).cast("bigint").alias("events"),
        flag(on_page(PLAY_PAGE)).cast("bigint").alias("plays"),
        struct("ts", "line_id", "level").alias("last_event"),
    )


def _to_session_summaries(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        "session_id",
        "started",
        timestamp_millis("last_event.ts").alias("ended"),
        "events",
        "plays",
        col("last_event.level").alias("last_level"),
    )
