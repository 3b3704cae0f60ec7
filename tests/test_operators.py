from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from starloom.operators import user_code
from starloom.operators.components import component_roots
from starloom.operators.keys import find_orphan_keys, find_duplicate_keys
from starloom.operators.merge import KeepFirst, KeepLast, UpdateColumns, update_matching
from starloom.operators.normal_forms import extract_lookup, flatten_list, split_parent
from starloom.operators.olap import Cube
from starloom.operators.ranking import frequent_values, top_with_ties
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (KeepFirst(["id"], ["seen"]), [(1, None, "free", 1)]),
        (KeepLast(["id"], ["seen"]), [(1, "Ray", None, 3)]),
        (UpdateColumns(["id"], ["level"], "seen"), [(1, None, None)]),
    ],
)
def test_merge_rules_do_not_skip_nulls(spark, rule, expected):
    rows = [(1, "Ode", "paid", 2), (1, "Ray", None, 3), (1, None, "free", 1)]
    users_df = make_df(spark, rows, "id int, name string, level string, seen int")
    assert collect_sorted_rows(rule.apply(users_df)) == expected


def test_update_changes_only_matching_rows(spark):
    df = make_df(spark, [(1, "a"), (2, None)], "id int, value string")
    keys_df = make_df(spark, [(1,), (1,), (9,), (None,)], "id int")
    assert collect_sorted_rows(update_matching(df, keys_df, {"value": lit("b")})) == [
        (1, "b"),
        (2, None),
    ]


def test_top_n_includes_ties_at_cutoff(spark):
    scores_df = make_df(spark, list(enumerate([9, 5, 5, 5, 1])), "id int, score int")
    top_df = top_with_ties(scores_df, "score", 2)
    assert collect_sorted_rows(top_df) == [(0, 9, 1), (1, 5, 2), (2, 5, 2), (3, 5, 2)]


def test_frequent_values_in_long_tail_distribution(spark):
    value = "CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
    df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        f"nullif({value}, '1') AS value"
    )
    exact_counts = Counter(value for (value,) in collect_sorted_rows(df) if value)

    frequent_rows = collect_sorted_rows(
        frequent_values(df, "value", share=0.01, error=0.002)
    )
    assert [value for value, _, _ in frequent_rows] == ["edge", "hot"]
    for value, estimate, total in frequent_rows:
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[value]) <= 0.002 * total


def test_subtotals_distinguish_null_dimension_values_from_totals(spark):
    rows = [
        (1, "x", Decimal("1.10")),
        (1, None, Decimal("2.20")),
        (2, "x", Decimal("-0.30")),
    ]
    fact_df = make_df(spark, rows, "month int, place string, revenue decimal(5,2)")
    cube = Cube(fact_df, ["month", "place"], "revenue")

    subtotals = collect_sorted_rows(cube.subtotals())
    assert subtotals == collect_sorted_rows(cube.stacked_subtotals())
    assert (0, 1, None, Decimal("2.20")) in subtotals
    assert (1, 1, None, Decimal("3.30")) in subtotals
    assert (3, None, None, Decimal("3.00")) in subtotals


def test_normalization_is_lossless(spark):
    rows = [
        (1, "Ann", ["a", "b", "a"]),
        (2, "Ann", [None]),
        (3, None, []),
        (4, "Al", None),
    ]
    flat_df = flatten_list(
        make_df(spark, rows, "album int, artist string, song array<string>"), "song"
    )
    albums_df, songs_df = split_parent(flat_df, ["album"], ["artist"])
    albums_df, artists_df = extract_lookup(albums_df, "artist", "artist_id")

    assert collect_sorted_rows(artists_df) == [(1, "Al"), (2, "Ann")]
    assert collect_sorted_rows(albums_df) == [(1, 2), (2, 2), (3, None), (4, 1)]
    rejoined_df = songs_df.join(albums_df, "album").join(
        artists_df, "artist_id", "left"
    )
    assert collect_sorted_rows(
        rejoined_df.select(*flat_df.columns)
    ) == collect_sorted_rows(flat_df)


def test_connected_components_match_expected_roots(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 600)],
        (7, 7),
        (None, 1),
    ]
    roots_df = component_roots(make_df(spark, edges + edges[:5], "a int, b int"))
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 900]
    ]
    assert collect_sorted_rows(roots_df) == expected


def test_key_checks_distinguish_row_versions_by_null_position(spark):
    rows = [(1, "a", None), (2, "", ""), *[(1, None, "a"), (None, "", "")] * 2]
    df = make_df(spark, rows, "id int, x string, y string")
    assert collect_sorted_rows(find_duplicate_keys(df, ["id"])) == [(1, 3, 2)]
    assert collect_sorted_rows(find_orphan_keys(df, df.filter("id = 2"), ["id"])) == [
        (1, 3)
    ]


def test_udf_helpers(spark):
    df = make_df(spark, [(2**62 + 1, "a=b"), (None, None)], "n bigint, pair string")
    user_code.register_udf(spark, "successor", lambda n: n + 1, "bigint")
    result_df = df.select(
        user_code.make_column_udf(str.upper)("pair"),
        user_code.make_map_udf(lambda pair: dict([pair.split("=")]))("pair")["a"],
        expr("successor(n)"),
        user_code.apply_row_udf(lambda row: repr(row["pair"])),
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, None, "None"),
        ("A=B", "b", 2**62 + 2, "'a=b'"),
    ]
