from __future__ import annotations

import gzip
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starloom.storage.keyed import KeyedTable
from starloom.weblogs import expected, queries
from starloom.weblogs.parsing import parse_lines, parse_log_files
from starloom.weblogs.traffic import update_traffic_from_files, with_bigint_bytes
from tests.awkward_data import request, write_lines
from tests.support import get_data_dir, make_df, collect_sorted_rows, run_sql


def test_request_parsing_matches_reference_regex(spark):
    # Fuzz quote and whitespace matching with synthetic request fragments.
    fragments = ["/a", " ", "\t", '"', '" 200 ', "7"]
    rng = random.Random(0)
    tails = sorted(
        {"".join(rng.choices(fragments, k=rng.randint(2, 8))) for _ in range(6000)}
    )
    reference_regex = re.compile(r'(\S+)\s*(\S*)" (\d{3}) (\S+)')

    lines_df = make_df(
        spark,
        [(tail, request(rest=tail)) for tail in tails],
        "tail string, line string",
    )
    assert collect_sorted_rows(
        parse_lines(lines_df).select("tail", "endpoint", "protocol")
    ) == [
        (
            tail,
            *(
                match.group(1, 2)
                if (match := reference_regex.match(tail))
                else (None, None)
            ),
        )
        for tail in tails
    ]


def test_parses_plain_and_gzip_files(spark, tmp_path):
    write_lines(tmp_path / "a.log", ["", request()])
    # The invalid UTF-8 bytes are synthetic test data.
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(request().encode() + b"\n\xff\xfe\n")
    )
    parsed_df = parse_log_files(spark, str(tmp_path)).select(
        "file_path", "line_no", "content_size"
    )
    assert collect_sorted_rows(parsed_df) == [
        ("a.log", 1, None),
        ("a.log", 2, 9),
        ("b.log.gz", 1, 9),
        ("b.log.gz", 2, None),
    ]


def test_restart_after_post_merge_failure_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    paths = str(tmp_path / "logs"), str(tmp_path / "totals")
    write_lines(
        tmp_path / "logs/a.log", [request(), request("07/Jul/2019:10:00:00 +0000")]
    )
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        update_traffic_from_files(spark, *paths)

    write_lines(tmp_path / "logs/late.log", [request("07/Jul/2019:05:29:59 +0530")])
    assert collect_sorted_rows(update_traffic_from_files(spark, *paths)) == [
        (datetime(2019, 7, 6, 23, tzinfo=UTC), 200, 2, 18),
        (datetime(2019, 7, 7, 10, tzinfo=UTC), 200, 1, 9),
    ]


def test_byte_totals_exceeding_bigint_do_not_fail_stream(spark, tmp_path):
    write_lines(
        tmp_path / "logs/a.log", [request(), *[request(rest=f'/" 500 {"9" * 18}')] * 10]
    )
    totals_df = update_traffic_from_files(
        spark, str(tmp_path / "logs"), str(tmp_path / "totals")
    )
    assert collect_sorted_rows(totals_df.drop("hour_start")) == [
        (200, 1, 9),
        (500, 10, 10**19 - 10),
    ]
    with pytest.raises(Exception, match="bytes of status 500 .* do not fit 64 bits"):
        with_bigint_bytes(totals_df).collect()


def test_approx_frequent_endpoints_match_exact_counts_within_tolerance(
    spark, awkward_dir
):
    for data_dir in [awkward_dir, get_data_dir("sf0.1")]:
        endpoints = run_sql(expected.ACCESS_LOG_PARSE, data_dir)["endpoint"]
        exact_counts = Counter(endpoints.drop_null().to_pylist())
        approx_rows = collect_sorted_rows(
            queries.approx_frequent_endpoints(spark, data_dir)
        )

        frequent_endpoints = {
            name
            for name, count in exact_counts.items()
            if count >= 0.005 * exact_counts.total()
        }
        assert frequent_endpoints <= {name for name, _, _ in approx_rows}
        for name, estimate, total in approx_rows:
            assert total == exact_counts.total()
            assert (
                exact_counts[name] >= 0.004 * total
                and abs(estimate - exact_counts[name]) <= 0.001 * total
            )
