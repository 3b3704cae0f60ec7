"""Incremental variants of the songplay star schema. Each run ingests only new log files.

They produce the same rows as the keyed variant. Plays are identified by ``line_id``, or by file
path and line number for raw files. Run cost scales with the new input, not the existing tables.
All writes are idempotent, so replaying an interrupted batch neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, struct, year
from pyspark.sql.types import StructType

from starloom.functions.times import WeekdayNumbering, utc_date
from starloom.music import dimensions as dims
from starloom.music import landed_files
from starloom.music.matching import PLAY_FIELDS, match_songs, song_index
from starloom.music.tables import (
    EVENT_FIELDS,
    PLAY_PAGE,
    on_page,
    filter_timestamped_plays,
    with_numeric_user_id,
)
from starloom.operators.checks import not_null, run_checks
from starloom.operators.joins import lookup
from starloom.operators.merge import Distinct
from starloom.session import run_concurrently
from starloom.sources import json_records
from starloom.sources.json_files import JSON_FILES
from starloom.sources.text_files import number_lines
from starloom.storage.files import Folder
from starloom.storage.keyed import KeyedTable
from starloom.storage.lake import read_table, write_table
from starloom.storage.work import staging_scope, stage, staged
from starloom.streaming.catch_up import process_available_batches
from starloom.streaming.files import stream_lines_with_position

_SONG_INDEX_SCHEMA = "title string, artist_name string, duration double, song_id string, artist_id string"
_RAW_EVENT_SCHEMA = EVENT_FIELDS.replace("user_id string", "user_id bigint")


class IncrementalStar:
    """An incrementally loaded star schema, stored in ``star_dir`` with its streaming checkpoint."""

    _PLAY_ID = "line_id bigint"

    def __init__(self, spark: SparkSession, star_dir: str) -> None:
        self.spark = spark
        self.star_dir = star_dir
        self.songs = KeyedTable(spark, f"{star_dir}/songs", dims.SONG_MERGE_RULE)
        self.artists = KeyedTable(spark, f"{star_dir}/artists", dims.ARTIST_MERGE_RULE)
        self.users = KeyedTable(spark, f"{star_dir}/users", dims.USER_MERGE_RULE)
        self.time = KeyedTable(spark, f"{star_dir}/time", Distinct(["start_time"]))
        self._play_columns = f"{self._PLAY_ID}, {PLAY_FIELDS}, year int, month int"

    def load_catalog(self, catalog: DataFrame) -> None:
        """Merge catalog records into songs and artists, and rebuild the index for later plays."""
        run_concurrently(
            self.spark,
            lambda: self.songs.merge(dims.extract_song_records(catalog)),
            lambda: self.artists.merge(dims.extract_artist_records(catalog)),
        )
        index = song_index(self.songs.read(), self.artists.read())
        write_table(index, f"{self.star_dir}/song_index")

    def load_new_logs(self, log_dir: str, files_per_batch: int | None = None) -> None:
        """Ingest unprocessed JSON files under ``log_dir``."""
        self._catch_up(landed_files.stream_log(self.spark, log_dir, files_per_batch))

    def songplays(self) -> DataFrame:
        """Return plays from all batches. Filters on ``year`` and ``month`` prune partitions."""
        return self._by_batch("songplays", self._play_columns).drop("batch")

    def rejected_lines(self) -> DataFrame:
        """Return log lines that could not be parsed as JSON objects."""
        return self._by_batch("rejected", json_records.REJECTED_COLUMNS).drop("batch")

    def _by_batch(self, table: str, schema: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.star_dir}/{table}", f"{schema}, batch bigint"
        )

    def _catch_up(self, stream: DataFrame) -> None:
        folder = Folder(self.spark, self.star_dir)
        if not folder.exists("song_index"):
            raise FileNotFoundError(
                f"no catalog has been loaded into {self.star_dir} yet"
            )
        folder.create("songplays")
        folder.create("rejected")
        process_available_batches(stream, f"{self.star_dir}/_checkpoint", self._load)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        with staged(json_records.wanted_or_rejected(batch, on_page(PLAY_PAGE))) as (
            records,
        ):
            self._store(with_numeric_user_id(records), batch_id)

    def _store(self, records: DataFrame, batch_id: int) -> None:
        plays = filter_timestamped_plays(records)
        plays_dir, rejected_dir = (
            f"{self.star_dir}/{table}/batch={batch_id}"
            for table in ("songplays", "rejected")
        )
        run_concurrently(
            self.spark,
            lambda: write_table(self._matched(plays), plays_dir, ["year", "month"]),
            lambda: json_records.set_aside(records, rejected_dir),
            lambda: self.users.merge(dims.extract_user_records(plays), batch_id),
            lambda: self.time.merge(
                dims.build_time_dimension(plays, WeekdayNumbering.MONDAY_0), batch_id
            ),
        )
        self._check_keys(read_table(self.spark, plays_dir, self._play_columns))

    def _matched(self, plays: DataFrame) -> DataFrame:
        index = read_table(
            self.spark, f"{self.star_dir}/song_index", _SONG_INDEX_SCHEMA
        )
        start_date = utc_date(col("start_time"))
        dated_plays = plays.withColumns(
            {"year": year(start_date), "month": month(start_date)}
        )
        columns = StructType.fromDDL(self._play_columns).names
        return match_songs(dated_plays, index, "left").select(*columns)

    def _check_keys(self, new_plays: DataFrame) -> None:
        """Raise if any key is null. Parquet null-count statistics avoid scanning the rows."""
        keys = {"songplays": "start_time", **dims.DIMENSION_KEYS}
        tables = {
            "songplays": new_plays,
            "users": self.users.read(),
            "songs": self.songs.read(),
            "artists": self.artists.read(),
            "time": self.time.read(),
        }
        null_key_rows = {
            name: tables[name].filter(col(key).isNull()) for name, key in keys.items()
        }
        checks = [
            not_null(f"{name}_null_{key}", name, key) for name, key in keys.items()
        ]
        run_checks(null_key_rows, checks, strict=True)


class RawIncrementalStar(IncrementalStar):
    """An incremental star schema for logs without IDs. File path order defines arrival order."""

    _PLAY_ID = "file_path string, line_no bigint"

    def __init__(self, spark: SparkSession, star_dir: str) -> None:
        super().__init__(spark, star_dir)
        self._files = KeyedTable(
            spark, f"{star_dir}/files", Distinct(["file_path", "batch"])
        )

    def load_new_logs(self, log_dir: str, files_per_batch: int | None = None) -> None:
        self._catch_up(
            stream_lines_with_position(self.spark, log_dir, JSON_FILES, files_per_batch)
        )

    def load_new_lines(self, lines: DataFrame) -> None:
        """Ingest a stream of ``(file_path, line_no, line)``, ignoring redelivered lines."""
        self._catch_up(lines)

    def plays_with_current_level(self) -> DataFrame:
        """Return each play with its user's current subscription level as ``current_level``."""
        levels = self.users.read().select(
            "user_id", col("level").alias("current_level")
        )
        return lookup(self.songplays(), levels, ["user_id"], "left")

    @staging_scope()
    def _load(self, batch: DataFrame, batch_id: int) -> None:
        line_key = ["file_path", "line_no"]
        lines = (
            batch.dropDuplicates(line_key)
            if "line_no" in batch.columns
            else number_lines(batch)
        )
        parsed = json_records.parse_records(
            lines, _RAW_EVENT_SCHEMA, landed_files.EITHER_SPELLING
        )
        with staged(json_records.wanted_or_rejected(parsed, on_page(PLAY_PAGE))) as (
            records,
        ):
            files = records.select("file_path").distinct()
            self._files.merge(
                files.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
            )
            seen_files = (
                self._files.read()
                .filter(col("batch") < batch_id)
                .join(files, "file_path")
            )
            if prior_batches := [
                row.batch for row in seen_files.select("batch").distinct().collect()
            ]:
                for table in ("songplays", "rejected"):
                    existing = self._by_batch(table, self._PLAY_ID).filter(
                        col("batch").isin(prior_batches)
                    )
                    records = records.join(existing, line_key, "left_anti")
                records = stage(records, "new_lines")
            self._store(records.withColumn("line_id", struct(*line_key)), batch_id)


def update_star(
    spark: SparkSession,
    star_dir: str,
    log_dir: str,
    catalog_dir: str | None = None,
    files_per_batch: int | None = None,
    raw: bool = False,
) -> DataFrame:
    """Ingest new log files and return the fact table. The first run requires ``catalog_dir``.

    Set ``raw`` on every run if the log files have no IDs.
    """
    star = (RawIncrementalStar if raw else IncrementalStar)(spark, star_dir)
    if catalog_dir:
        parsed = landed_files.require_record_ids(
            landed_files.read_catalog(spark, catalog_dir)
        )
        with staged(parsed) as (records,):
            star.load_catalog(json_records.accepted(records))
            json_records.set_aside(records, f"{star_dir}/rejected_songs")
    star.load_new_logs(log_dir, files_per_batch)
    return star.songplays()
