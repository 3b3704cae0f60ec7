from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import product

import pytest
from starloom.sources.csv_files import CsvFormat
from starloom.sources.listing import list_files
from tests.awkward_data import EDGE_CASE_STRINGS, write_lines
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        *map("".join, product('a"\\, \n\r\0', repeat=3)),
    ]
    timestamp = datetime(2017, 3, 12, 2, 30, 0, 1)
    df = make_df(
        spark,
        [
            (text, 0.1 + 0.2, timestamp, timestamp.replace(tzinfo=UTC), text)
            for text in strings
        ],
        "a string, number double, wall timestamp_ntz, instant timestamp, z string",
    )
    exported_df = CsvFormat(header=header, keep_empty=True).export(
        df, str(tmp_path / "csv")
    )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(df)


def test_reads_csv_with_crlf_and_doubled_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,name\r\n1,"a ""b"""\r\n2,\r\n')
    loaded_df = CsvFormat().read(spark, str(tmp_path), "n int, name string")
    assert collect_sorted_rows(loaded_df) == [(1, 'a "b"'), (2, None)]


def test_csv_read_fails_on_schema_mismatch(spark, tmp_path):
    path = write_lines(tmp_path / "a.csv", ["n", "one"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvFormat().read(spark, path, "n int").collect()


def test_only_gzip_files_under_the_prefix_are_read(spark, tmp_path):
    for n, name in enumerate(["part-0.gz", "part-1.gz", "other.gz"]):
        (tmp_path / name).write_bytes(gzip.compress(b"%d\n" % n))
    write_lines(tmp_path / "part-list.txt", ["9"])
    loaded_df = CsvFormat(header=False).read_gzip(spark, f"{tmp_path}/part", "n int")
    assert collect_sorted_rows(loaded_df) == [(0,), (1,)]


def test_listing_includes_empty_and_hidden_files(spark, tmp_path):
    root = tmp_path / "a b%20"
    sizes = {
        "_top": 0,
        "a/.hidden": 0,
        "a/deep/one.txt": 3,
        "ab/two.txt": 2,
        "b/three": 1,
    }
    for path, size in (sizes | {"a/.one.txt.crc": 4}).items():
        write_lines(root / path, [""] * size)
    (root / "empty").mkdir()

    def collect_listing(*prefixes: str) -> list[tuple]:
        return collect_sorted_rows(list_files(spark, str(root), prefixes))

    assert collect_listing("") == list(sizes.items())
    assert collect_listing("a/deep/o", "ab") == [
        ("a/deep/one.txt", 3),
        ("ab/two.txt", 2),
    ]
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))
