from __future__ import annotations

from pathlib import Path

import pytest

from starloom.months import MonthRange
from starloom.probes import daily, keys, lookups, queries, records, star
from starloom.probes.keys import PROBE_LINES
from tests.awkward_data import make_measurement, make_report_key, write_lines
from tests.support import make_df, collect_sorted_rows

JANUARY = make_report_key("2019-01-31")
FEBRUARY = make_report_key("2019-02-01", "tor")


@pytest.fixture
def store(tmp_path) -> Path:
    # The truncated line is synthetic test data.
    write_lines(
        tmp_path / "store" / JANUARY,
        [make_measurement("a"), '{"id": "cu', make_measurement("b")],
    )
    write_lines(tmp_path / "store" / FEBRUARY, [make_measurement("c")])
    write_lines(
        tmp_path / "store" / make_report_key("2019-02-01", "tor_like"),
        [make_measurement("d")],
    )
    return tmp_path / "store"


def test_builds_manifest_incrementally_by_month(spark, store, tmp_path):
    def write_and_collect_manifest(months: str) -> list[tuple]:
        manifest_dir = str(tmp_path / "manifest")
        return collect_sorted_rows(
            keys.write_store_manifest(
                spark, str(store), manifest_dir, MonthRange.parse(months)
            )
        )

    february_row = (FEBRUARY, "tor", "2019-02")
    january_row = (JANUARY, "http_requests", "2019-01")
    assert write_and_collect_manifest("2019-02") == [february_row]
    for months in ["2019-01", "2018-12..2019-02", "2020-01"]:
        assert write_and_collect_manifest(months) == [january_row, february_row]


def test_star_rerun_overwrites_only_selected_month(spark, store, tmp_path):
    star_dir = str(tmp_path / "star")

    def collect_table(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            star.read_star_table(spark, star_dir, name).select(*columns)
        )

    star.build_star_from_store(spark, str(store), star_dir)
    assert collect_table("tests", "id", "line_no") == [("a", 1), ("b", 3), ("c", 1)]
    assert collect_table("reports", "month", "report_id") == [
        ("2019-01", "R1"),
        ("2019-02", "R1"),
    ]
    assert collect_table("rejected", "object_key", "line") == [(JANUARY, '{"id": "cu')]
    assert len(collect_table("start_times", "start_time")) == 4

    write_lines(store / JANUARY, [make_measurement("fixed")])
    write_lines(store / FEBRUARY, [make_measurement("not reloaded")])
    star.build_star_from_store(spark, str(store), star_dir, MonthRange.parse("2019-01"))
    assert collect_table("tests", "id") == [("c",), ("fixed",)]
    assert collect_table("rejected", "line") == []


def test_index_includes_empty_reports_and_preserves_entries_outside_prefix(
    spark, store, tmp_path
):
    manifest_dir = str(tmp_path / "manifest")
    empty_key = make_report_key("2019-02-02")
    write_lines(store / empty_key, [])
    assert (empty_key, 0) in collect_sorted_rows(
        keys.index_store(spark, str(store), manifest_dir)
    )
    assert collect_sorted_rows(
        keys.index_store(spark, str(store), manifest_dir, empty_key[:16])
    ) == [(empty_key, 0)]
    manifest_keys = collect_sorted_rows(
        spark.read.parquet(manifest_dir).select("object_key")
    )
    assert manifest_keys == [(JANUARY,), (FEBRUARY,), (empty_key,)]


@pytest.mark.parametrize("job", [keys.write_store_manifest, star.build_star_from_store])
def test_wrong_store_path_preserves_existing_partitions(spark, store, tmp_path, job):
    target_dir = str(tmp_path / "target")
    stored_rows = collect_sorted_rows(job(spark, str(store), target_dir))
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "typo"), target_dir)
    assert (
        stored_rows
        and collect_sorted_rows(job(spark, str(store / "jsonl"), target_dir))
        == stored_rows
    )


def test_parses_duplicate_json_keys_and_large_numbers(spark):
    request = (
        '{"url": 10.0, "code": 200, "headers": {"Set-Cookie": "a", "Set-Cookie": "b"}}'
    )
    lines = [
        f'{{"id": 1.50, "test_keys": {{"failure": 1e3, "requests": [{request}, {{"url": "u"}}]}}}}',
        f'{{"d": "x", "d": 2, "wide": {"9" * 43}, "real": 10000000000000000000.0, "text": "{{1"}}',
    ]
    lines_df = make_df(
        spark, [("key", *line) for line in enumerate(lines, 1)], PROBE_LINES.columns
    )
    assert collect_sorted_rows(
        records.explode_requests(lines_df).drop("object_key", "line_no")
    ) == [
        (1, "1.5", "1000.0", "10.0", 200),
        (2, "1.5", "1000.0", "u", None),
    ]
    field_types = dict(
        d="integer", id="number", real="number", test_keys="object", text="text"
    )
    expected = [(*field, 1) for field in (field_types | {"wide": "integer"}).items()]
    assert collect_sorted_rows(records.discover_fields(lines_df)) == expected


def test_deduplication_keeps_earliest_upload_when_it_arrives_late(spark, tmp_path):
    for key in [FEBRUARY, JANUARY]:
        lines = [(key, 1, make_measurement("twice")), (key, 2, make_measurement(key))]
        batch_df = make_df(spark, lines, PROBE_LINES.columns)
        batch_df.write.parquet(PROBE_LINES.path(str(tmp_path)), "append")
        tests_df = queries.probe_daily_stream(
            spark, str(tmp_path), str(tmp_path / "tests")
        )
    expected = [(JANUARY, JANUARY), (FEBRUARY, FEBRUARY), ("twice", JANUARY)]
    assert collect_sorted_rows(tests_df.select("id", "object_key")) == expected


def test_reports_are_streamed_from_a_store(spark, store, tmp_path):
    dirs = str(store), str(tmp_path / "tests")
    assert daily.update_tests_from_store(spark, *dirs).count() == 3

    late_key = make_report_key("2018-12-01")
    write_lines(
        store / late_key, [make_measurement("c", probe_cc="XB"), make_measurement("c")]
    )
    tests_df = daily.update_tests_from_store(spark, *dirs).select(
        "id", "object_key", "probe_cc"
    )
    assert collect_sorted_rows(tests_df) == [
        ("a", JANUARY, "XA"),
        ("b", JANUARY, "XA"),
        ("c", late_key, "XB"),
    ]


def test_rerun_overwrites_indicator_tables(spark, tmp_path):
    for values in [[1], [2, 3]]:
        observations = [
            {"iso_code_3": "XAA", "year": 2019, "value": value} for value in values
        ]
        write_lines(tmp_path / "indicators/A.B.json", observations)
        indicators_df = lookups.load_indicator_files(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
    assert collect_sorted_rows(indicators_df) == [("A.B", "XAA", 2019, 3.0)]


def test_indicator_partition_is_readable_as_standalone_table(
    spark, awkward_dir, tmp_path
):
    indicators_df = queries.indicator_tables_load(spark, awkward_dir, str(tmp_path))
    partition_df = spark.read.parquet(str(tmp_path / "indicator=SP.POP.TOTL"))
    assert collect_sorted_rows(partition_df) == collect_sorted_rows(
        indicators_df.drop("indicator")
    )
