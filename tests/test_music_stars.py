"""Test the five song-play star schema variants on a small input that gives different results in each."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starloom.music import (
    lake_star,
    raw_files,
    scheduled_star,
    upsert_star,
    warehouse_star,
)
from starloom.music.incremental_star import (
    IncrementalStar,
    RawIncrementalStar,
    update_star,
)
from starloom.plans.summary import PlanSummary
from tests.awkward_data import make_event, to_raw_json, song, write_lines
from tests.support import collect_sorted_rows, override_spark_conf

# All events occur on Monday 2018-12-31, in the hour given by the line ID.
EVENTS = [
    make_event(1),
    make_event(2, length=229.1),
    make_event(3, song="Unknown", level="paid", last_name="Ray"),
    make_event(4, user_id=""),
    make_event(5, page="Home"),
]
SONGS = [song(1), song(2, song_id="S0"), song(3, year=1999, artist_latitude=-3.7)]


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    write_lines(tmp_path / "log_data/2018/12/a.json", EVENTS[:2])
    write_lines(tmp_path / "log_data/b.json", EVENTS[2:])
    write_lines(tmp_path / "song_data/A/B/C/songs.json", SONGS)
    return str(tmp_path / "log_data"), str(tmp_path / "song_data")


@pytest.fixture
def raw_folders(tmp_path) -> tuple[str, str]:
    write_lines(
        tmp_path / "raw_log/2018/12/30.json", [*map(to_raw_json, EVENTS[:2]), ""]
    )
    write_lines(
        tmp_path / "raw_log/2018/12/31.json", list(map(to_raw_json, EVENTS[2:]))
    )
    for name, record in zip("ABC", SONGS):
        write_lines(tmp_path / f"raw_songs/{name}/song.json", [to_raw_json(record)])
    return str(tmp_path / "raw_log"), str(tmp_path / "raw_songs")


def test_upsert_star(warehouse, folders, raw_folders):
    expected = [(1, 10, "S1"), (2, 10, None), (3, 10, None), (4, None, "S1")]
    for input_dirs, is_raw in [(folders, False), (raw_folders, True)]:
        fact_df = upsert_star.build_star(warehouse, *input_dirs, raw=is_raw)
        assert (
            collect_sorted_rows(fact_df.select("songplay_id", "user_id", "song_id"))
            == expected
        )
        assert collect_sorted_rows(warehouse.read("users")) == [
            (10, "Kim", "Ode", "F", "paid")
        ]
    songs_df = warehouse.read("songs").select("song_id", "year")
    assert collect_sorted_rows(songs_df) == [("S0", 2001), ("S1", 2001)]
    assert collect_sorted_rows(warehouse.read("artists")) == [
        ("A1", "Ann", None, None, None)
    ]
    first_play_time = datetime(2018, 12, 31, 1, 0, 0, 123_000, UTC)
    assert collect_sorted_rows(warehouse.read("time"))[0] == (
        first_play_time,
        1,
        31,
        1,
        12,
        2018,
        0,
    )


def test_files_without_line_ids_are_rejected_when_order_matters(
    warehouse, folders, raw_folders
):
    with pytest.raises(Exception, match="has no line_id"):
        upsert_star.build_star(warehouse, raw_folders[0], folders[1])
    assert scheduled_star.run(warehouse, "01:00", *raw_folders).count() == 7


def test_raw_import_assigns_ids_in_file_and_line_order(spark, raw_folders, tmp_path):
    log_df = raw_files.import_raw_files(spark, *raw_folders, str(tmp_path / "data"))
    assert collect_sorted_rows(
        log_df.select("line_id", "file_path", "item_in_session")
    )[1:3] == [
        (2, "2018/12/30.json", 2),
        (4, "2018/12/31.json", 3),
    ]


def test_warehouse_star(warehouse, raw_folders, no_broadcast):
    warehouse_star.reset_tables(warehouse)
    fact_df = warehouse_star.load_tables(warehouse, *raw_folders)

    assert (
        collect_sorted_rows(fact_df.select("user_id", "song_id"))
        == [(10, "S0")] * 2 + [(10, "S1")] * 2
    )
    assert len(set(collect_sorted_rows(fact_df.select("songplay_id")))) == 4
    assert collect_sorted_rows(warehouse.read("time").select("hour", "weekday")) == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(warehouse.read("users").select("level")) == [
        ("free",),
        ("paid",),
    ]
    assert collect_sorted_rows(warehouse.read("artists").select("latitude")) == [
        (None,),
        (-3,),
    ]
    assert warehouse_star.plays_with_names(warehouse).count() == 4
    assert (
        PlanSummary.of(fact_df.join(warehouse.read("songs"), "song_id")).shuffles == 0
    )

    warehouse_star.reset_tables(warehouse)
    assert all(warehouse.read(table.name).isEmpty() for table in warehouse_star.TABLES)


def test_lake_star(spark, folders, tmp_path):
    lake_dir = tmp_path / "lake"
    write_lines(
        lake_dir / "songs/year=1/artist_id=stale/part.parquet",
        ["left by an earlier run"],
    )
    fact_df = lake_star.build_lake(spark, str(tmp_path), str(lake_dir))

    def read_table(name: str):
        return lake_star.read_lake_table(spark, str(lake_dir), name)

    assert collect_sorted_rows(fact_df.groupBy("user_id", "year", "month").count()) == [
        ("", 2018, 12, 3),
        ("10", 2018, 12, 3),
    ]
    assert len(set(collect_sorted_rows(fact_df.select("songplay_id")))) == 6
    assert (lake_dir / "songs/year=1999/artist_id=A1").is_dir()
    assert (lake_dir / "time/year=2018/month=12").is_dir()
    assert [read_table(name).count() for name in ["songs", "artists", "users"]] == [
        3,
        2,
        3,
    ]
    assert collect_sorted_rows(read_table("time").select("weekday")) == [(2,)] * 4
    assert lake_star.plays_with_songs(spark, str(lake_dir)).count() == 10
    assert lake_star.preview(spark, str(lake_dir), rows=3).count() == 3


def test_lake_writes_one_file_per_song_partition(spark, folders, tmp_path):
    extra_songs = [
        song(n, song_id=f"S{n}", artist_id=f"A{n}", year=1990 + n % 3)
        for n in range(4, 40)
    ]
    write_lines(tmp_path / "song_data/more.json", extra_songs)
    lake_star.build_lake(spark, str(tmp_path), str(tmp_path / "lake"))
    songs_dir = tmp_path / "lake/songs"
    assert [
        len(list(path.iterdir()))
        for path in songs_dir.glob("year=199[012]/artist_id=*")
    ] == [1] * 36
    stored_df = spark.read.parquet(str(songs_dir)).filter("year BETWEEN 1990 AND 1992")
    expected = sorted(
        (record["song_id"], record["artist_id"], record["year"])
        for record in extra_songs
    )
    assert (
        collect_sorted_rows(stored_df.select("song_id", "artist_id", "year"))
        == expected
    )


def test_plays_join_songs_without_listing_song_files(spark, tmp_path):
    versions = [(None, None), ("", None), ("007", 0), ("A/B=1%", 1999)]
    records = [
        song(n, artist_id=artist, year=year)
        for n, (artist, year) in enumerate(versions)
    ]
    write_lines(tmp_path / "log_data/a.json", [make_event(1)])
    write_lines(tmp_path / "song_data/a.json", records)
    lake_star.build_lake(spark, str(tmp_path), str(tmp_path / "lake"))
    joined_df = lake_star.plays_with_songs(spark, str(tmp_path / "lake"))
    assert collect_sorted_rows(joined_df.groupBy("artist_id", "year").count()) == [
        (*v, 4) for v in versions
    ]
    assert not [file for file in joined_df.inputFiles() if "/lake/songs/" in file]


def test_incremental_star_recovers_from_failure_and_loads_late_file(
    spark, folders, tmp_path, monkeypatch
):
    star_dir = str(tmp_path / "star")
    log_dir = tmp_path / "arriving"
    write_lines(log_dir / "b.json", EVENTS[2:])
    assert (
        update_star(spark, star_dir, str(log_dir), catalog_dir=folders[1]).count() == 2
    )

    write_lines(
        log_dir / "late/a.json", [*EVENTS[:2], make_event(0, ts=EVENTS[2]["ts"])]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalStar, "_check_keys", lambda self, plays_df: 1 / 0)
        update_star(spark, star_dir, str(log_dir))

    fact_df = update_star(spark, star_dir, str(log_dir))
    star = IncrementalStar(spark, star_dir)
    expected_songs = [(0, "S1"), (1, "S1"), (2, None), (3, None), (4, "S1")]
    assert collect_sorted_rows(fact_df.select("line_id", "song_id")) == expected_songs
    assert collect_sorted_rows(star.users.read()) == [(10, "Kim", "Ode", "F", "paid")]
    assert collect_sorted_rows(star.time.read().select("hour")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (tmp_path / "star/songplays/batch=0/year=2018/month=12").is_dir()


def test_raw_batches_update_user_level_and_replay_is_idempotent(
    spark, folders, tmp_path, monkeypatch
):
    star_dir = str(tmp_path / "star")
    log_dir = tmp_path / "arriving"
    write_lines(
        log_dir / "30.json", [to_raw_json(EVENTS[0]), "cut {", to_raw_json(EVENTS[1])]
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        update_star(spark, star_dir, str(log_dir), folders[1], raw=True)

    write_lines(log_dir / "31.json", [to_raw_json(EVENTS[2])])
    write_lines(
        log_dir / "29.json",
        [to_raw_json(EVENTS[0] | {"level": "trial", "first_name": "Jo"})],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalStar, "_check_keys", lambda self, plays_df: 1 / 0)
        update_star(spark, star_dir, str(log_dir), raw=True)
    write_lines(log_dir / "31.json", [to_raw_json(EVENTS[2])])
    fact_df = update_star(spark, star_dir, str(log_dir), raw=True)

    star = RawIncrementalStar(spark, star_dir)
    expected_plays = [("29.json", 1), ("30.json", 1), ("30.json", 3), ("31.json", 1)]
    assert collect_sorted_rows(fact_df.select("file_path", "line_no")) == expected_plays
    assert collect_sorted_rows(star.users.read()) == [(10, "Jo", "Ode", "F", "paid")]
    assert collect_sorted_rows(star.rejected_lines()) == [("30.json", 2, "cut {")]
    assert star.time.read().count() == 3


def test_star_variants_cast_quoted_numbers_and_quarantine_truncated_lines(
    spark, warehouse, tmp_path, caplog
):
    # The truncated line is synthetic test data.
    truncated_line = '{"ts": 15'
    quoted_event = make_event(1, ts="1541000001000", length="229.6", status="n/a")
    write_lines(tmp_path / "log_data/a.json", [quoted_event, truncated_line])
    write_lines(tmp_path / "song_data/a.json", [song(1, year="2004")])
    input_dirs = str(tmp_path / "log_data"), str(tmp_path / "song_data")

    def assert_load_result(fact_df, rejected_df) -> None:
        start_time = datetime(2018, 10, 31, 15, 33, 21, tzinfo=UTC)
        assert collect_sorted_rows(fact_df.select("start_time", "song_id")) == [
            (start_time, "S1")
        ]
        assert collect_sorted_rows(rejected_df.select("rejected_line")) == [
            (truncated_line,)
        ]
        assert "1 values" in caplog.text
        caplog.clear()

    assert_load_result(
        warehouse_star.load_tables(warehouse, *input_dirs),
        warehouse.read("staging_events_rejected"),
    )
    assert collect_sorted_rows(warehouse.read("songs").select("year")) == [(2004,)]
    assert_load_result(
        upsert_star.build_star(warehouse, *input_dirs), warehouse.read("rejected_lines")
    )
    lake_dir = str(tmp_path / "lake")
    star_dir = str(tmp_path / "star")
    fact_df = lake_star.build_lake(spark, str(tmp_path), lake_dir)
    assert_load_result(fact_df, spark.read.parquet(f"{lake_dir}/rejected_lines"))
    assert_load_result(
        update_star(spark, star_dir, *input_dirs),
        IncrementalStar(spark, star_dir).rejected_lines(),
    )
