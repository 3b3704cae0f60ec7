from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from starloom.bikes import loads, queries, riders, traffic
from starloom.bikes.tables import BIKE_TRIPS, parse_stations
from starloom.months import MonthRange
from starloom.sources.lookup_files import LOOKUP_LINES
from tests.awkward_data import make_trip, write_lines
from tests.support import (
    get_data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
    override_spark_conf,
)

HEADER = "a,b,c,d,e,f,g,h,i,j,k,l"


def make_trip_line(trip_id: int, day: str, duration: str = "60.00") -> str:
    return f'{trip_id},{day} 23:50:00,{day} 23:51:00,7,{duration},1,"A, B",1,"A, B",Member,,1990'


def test_large_file_is_split_across_tasks(spark, warehouse, tmp_path):
    lines = [HEADER, *[make_trip_line(n, "2018-01-01") for n in range(400)]]
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loads.rebuild_duration_facts(
            warehouse, write_lines(tmp_path / "trips.csv", lines)
        )
    trips_df = warehouse.read("trips")
    assert trips_df.count() == 400 and len(trips_df.inputFiles()) > 2


class TestBackfill:
    @pytest.fixture
    def load(self, spark, tmp_path):
        def run_backfill(months: str) -> list[tuple]:
            paths = str(tmp_path / "in"), str(tmp_path / "table")
            trips_df = loads.backfill_trips(
                spark,
                *paths,
                MonthRange.parse(months),
                folder_template="{year}/{month}",
            )
            return collect_sorted_rows(trips_df.select("month", "trip_id"))

        return run_backfill

    def test_reads_and_overwrites_only_requested_months(self, load, tmp_path):
        write_lines(
            tmp_path / "in/2018/1/t.csv",
            [HEADER, *[make_trip_line(1, "2018-01-31")] * 2],
        )
        write_lines(
            tmp_path / "in/2018/3/t.csv", [HEADER, make_trip_line(3, "2018-03-01")]
        )
        write_lines(
            tmp_path / "in/2018/10/t.csv", [HEADER, "a line that would fail the load"]
        )
        assert load("2018-03") == [(3, 3)]
        assert load("2018-01..2018-03") == load("2018-01") == [(1, 1), (1, 1), (3, 3)]

        write_lines(tmp_path / "in/2018/1/t.csv", [HEADER])
        assert load("2018-01") == load("2018-02") == [(3, 3)]

    def test_invalid_source_path_leaves_table_unchanged(
        self, spark, load, tmp_path, caplog
    ):
        write_lines(
            tmp_path / "in/2018/1/t.csv", [HEADER, make_trip_line(1, "2018-01-31")]
        )
        initial_rows = load("2018-01")
        common_args = (str(tmp_path / "table"), MonthRange.parse("2018-01"))
        with pytest.raises(FileNotFoundError):
            loads.backfill_trips(spark, str(tmp_path / "typo"), *common_args)
        trips_df = loads.backfill_trips(
            spark, str(tmp_path / "in"), *common_args, "{year}-{month}"
        )
        assert (
            collect_sorted_rows(trips_df.select("month", "trip_id"))
            == initial_rows
            == [(1, 1)]
        )
        assert "has no folder 2018-1" in caplog.text

    def test_fails_on_trip_in_wrong_month_directory(self, load, tmp_path):
        write_lines(
            tmp_path / "in/2018/1/t.csv", [HEADER, make_trip_line(1, "2018-02-01")]
        )
        with pytest.raises(Exception, match="another month"):
            load("2018-01..2018-02")


def test_monthly_traffic_rerun_preserves_other_months(spark, tmp_path):
    trips = [make_trip(month, datetime(2018, month, 5), 1, 1) for month in (1, 2)]
    path = str(tmp_path / "traffic")
    traffic.write_monthly_traffic(make_df(spark, trips, BIKE_TRIPS.columns), path)
    duplicated_df = make_df(spark, trips * 2, BIKE_TRIPS.columns)
    report_df = traffic.write_monthly_traffic(
        duplicated_df, path, MonthRange.parse("2018-02")
    )
    counts = collect_sorted_rows(report_df.select("month_start", "num_arrivals"))
    assert counts == [(date(2018, 1, 1), 1), (date(2018, 2, 1), 2)]


def test_rebuild_rider_tables(spark, warehouse, awkward_dir):
    trips_df = BIKE_TRIPS.read(spark, awkward_dir)
    stations_df = parse_stations(LOOKUP_LINES.read(spark, awkward_dir))
    riders.rebuild_rider_tables(warehouse, trips_df, stations_df)

    assert collect_sorted_rows(warehouse.read("older_riders")) == collect_sorted_rows(
        trips_df.filter("trip_id <= 2")
    )
    assert collect_sorted_rows(warehouse.read("younger_riders")) == collect_sorted_rows(
        trips_df.filter("trip_id = 5")
    )
    assert (1, 4) in collect_sorted_rows(warehouse.read("lifetime_rides"))
    assert collect_sorted_rows(warehouse.read("city_station_counts")) == [
        (None, 1),
        ("Port", 1),
    ]


def test_approx_duration_quantiles_are_within_rank_error(spark, awkward_dir):
    sql = "SELECT from_station_id, list_sort(list(tripduration)) FROM bike_trips GROUP BY 1"
    for data_dir in [awkward_dir, get_data_dir("sf0.1")]:
        durations = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
        estimates = collect_sorted_rows(
            queries.approx_trip_duration_quantiles(spark, data_dir)
        )
        assert len(estimates) == len(durations)
        for station_id, count, *values in estimates:
            assert count == len(durations[station_id]) and values == sorted(values)
            for q, value in zip(traffic.QUANTILES.values(), values):
                min_rank = max(math.floor((q - 0.005) * count), 1)
                max_rank = math.ceil((q + 0.005) * count)
                assert value in durations[station_id][min_rank - 1 : max_rank]
