from __future__ import annotations

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from starloom.months import MonthRange
from starloom.orders import bulk_load, reviews, star, star_reports
from starloom.plans.summary import PlanSummary
from starloom.storage.warehouse import Warehouse
from tests.awkward_data import write_lines
from tests.support import collect_sorted_rows


def write_gzip(path: Path, *lines: str) -> str:
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(path)


def test_baseline_and_tuned_layouts_produce_same_reports(
    spark, warehouse, tmp_path, no_broadcast, caplog
):
    null_part_key_line = "2|1|1||1|1|1|1|0|1"
    write_gzip(
        tmp_path / "lineorder_0.gz",
        "1|1|1|1|1|19971231|5|100|0.02|98",
        null_part_key_line,
    )
    write_gzip(tmp_path / "lineorder_1.gz", "3|1|1|9|1|19980101|5|100|0.02|98")
    write_gzip(tmp_path / "part.gz", "1|bolt|B1|STANDARD|1|1")
    write_gzip(tmp_path / "supplier.gz", "1|s|8|0")
    write_gzip(tmp_path / "customer.gz", "1|c|15|0|x")
    write_gzip(tmp_path / "nation.gz", "8|East|0", "15|West|1")
    write_gzip(tmp_path / "region.gz", "0|Isles")
    write_gzip(
        tmp_path / "dates.gz",
        "19971231|1997-12-31|1997|12",
        "19980101|1998-01-01|1998|1",
    )
    baseline = Warehouse(spark, "plain_orders", str(tmp_path / "plain"))
    tuned = warehouse

    assert star.load_star(baseline, tuned, str(tmp_path)).count() == 2
    assert "1 rows were refused" in caplog.text
    for table in star.TABLES:
        assert collect_sorted_rows(baseline.read(table.name)) == collect_sorted_rows(
            tuned.read(table.name)
        )
    december = MonthRange.parse("1997-12")
    for layout in [baseline, tuned]:
        reports = [
            star_reports.sum_small_discounts(layout, 1997),
            star_reports.revenue_by_year_brand(layout, "STANDARD", "Isles"),
            star_reports.revenue_by_nation_pair(layout, december, ["East", "West"]),
            star_reports.discounts_by_date(layout),
        ]
        expected = [
            [(2,)],
            [(1997, "B1", 98)],
            [(1997, "West", "East", 98)],
            [(19971231, 2)],
        ]
        assert list(map(collect_sorted_rows, reports)) == expected

    columns = [f"CAST(id AS int) AS {name}" for name in star.LINEORDER.schema.names]
    unskewed_df = spark.range(500).selectExpr(*columns)
    baseline.reload(star.without_layout(star.LINEORDER), unskewed_df)
    tuned.reload(star.LINEORDER, unskewed_df)
    shuffles = [
        PlanSummary.of(star_reports.discounts_by_date(w)).shuffles
        for w in [baseline, tuned]
    ]
    assert shuffles == [3, 1]
    pushed_filters = PlanSummary.of(
        star_reports.sum_small_discounts(tuned, 1997)
    ).scan_details("PushedFilters")
    assert "GreaterThanOrEqual(lo_orderdate,19970101)" in pushed_filters


def test_split_files_and_single_file_load_same_rows(warehouse, tmp_path):
    lines = ['1;2;"";0.1;1997-01-01 00:00:00.000001;"a;b"', "2;;;;;x"]
    for index, line in enumerate(lines):
        write_gzip(tmp_path / f"part-{index}.gz", line)
    single_file_path = write_gzip(tmp_path / "whole.gz", *lines)

    single_file_rows = collect_sorted_rows(
        bulk_load.load_orders(warehouse, single_file_path)
    )
    split_files_df = bulk_load.load_orders(warehouse, f"{tmp_path}/part")
    assert collect_sorted_rows(split_files_df) == single_file_rows
    strings_df = split_files_df.select("o_orderstatus", "o_orderpriority")
    assert collect_sorted_rows(strings_df) == [(None, "x"), ("", "a;b")]


def test_converts_reviews_to_compressed_parquet(spark, tmp_path):
    lines = [
        "1,b,1995-01-01,5",
        "2,b,1995-12-31,3",
        "3,a,1995-06-01,4",
        "4,c,1996-01-01,5",
    ]
    source_path = write_lines(tmp_path / "reviews.csv", lines)
    reviews_df = reviews.convert_to_columnar(
        spark, source_path, str(tmp_path / "table")
    )

    assert list(map(tuple, reviews.top_rated(reviews_df, 1995).collect())) == [
        ("a", 4.0),
        ("b", 4.0),
    ]
    metadata = pq.read_metadata(next((tmp_path / "table").glob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"
