"""Test every predefined query against its DuckDB reference SQL."""

from __future__ import annotations

from importlib import import_module
from unittest.mock import patch

import pytest

from starloom.operators.skew import find_hot_keys
from starloom.plans.summary import PlanSummary
from tests import awkward_data
from tests.support import assert_matches_sql, get_data_dir, queries_with_sql

PACKAGES = [
    "music",
    "rentals",
    "orders",
    "bikes",
    "weblogs",
    "probes",
    "texts",
    "audits",
]
CASES = {
    name: case
    for package in PACKAGES
    for name, case in queries_with_sql(
        import_module(f"starloom.{package}.queries"),
        import_module(f"starloom.{package}.expected"),
    ).items()
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_on_sample_data(spark, name):
    query, sql = CASES[name]
    data_dir = get_data_dir("sf0.01")
    result_df = query(spark, data_dir)

    plan = PlanSummary.of(result_df)
    assert not plan.has_keyless_join
    assert plan.runs_python == (name == "user_function_columns")
    assert_matches_sql(result_df, sql, data_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_on_edge_cases_with_auto_broadcast_disabled(
    spark, awkward_dir, no_broadcast, name
):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "songs_between_home_visits",
        "listen_sessions_stream",
        "revenue_cube",
        "rental_star_build",
        "film_cast_normal_forms",
        "order_discount_revenue",
        "probe_measurement_star",
        "population_tests_fit",
        "country_indicator_panel",
    ],
)
def test_matches_reference_on_empty_tables(spark, tmp_path, name):
    awkward_data.write_tables(tmp_path, dict.fromkeys(awkward_data.TABLES, []))
    query, sql = CASES[name]
    assert_matches_sql(query(spark, str(tmp_path)), sql, str(tmp_path))


@pytest.mark.parametrize(
    "name",
    ["revenue_cube", "rental_star_build", "customer_balance", "home_visit_periods"],
)
def test_does_not_broadcast_without_size_check(spark, no_broadcast, name):
    query, sql = CASES[name]
    data_dir = get_data_dir("sf0.001")
    result_df = query(spark, data_dir)
    assert PlanSummary.of(result_df).broadcasts == 0
    assert_matches_sql(result_df, sql, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "probe_tests_by_network",
        "revenue_film_customer_month",
        "order_revenue_by_year_brand",
    ],
)
def test_skew_profiling_scans_only_stored_fact_tables_at_most_once(
    spark, no_broadcast, name
):
    with patch(
        "starloom.operators.joins.find_hot_keys", wraps=find_hot_keys
    ) as find_hot_keys_spy:
        CASES[name][0](spark, get_data_dir("sf0.001"))
    profiled_dfs = [call.args[0] for call in find_hot_keys_spy.call_args_list]
    files = [path for df in profiled_dfs for path in df.inputFiles()]
    assert len(profiled_dfs) == len(files) == len(set(files))
    assert not any("from_json" in PlanSummary.of(df).text for df in profiled_dfs)


@pytest.mark.parametrize(
    ("name", "pushed", "unread", "most_shuffles"),
    [
        ("plays_by_hour", "EqualTo(page,NextSong)", "user_agent", 1),
        ("order_discount_revenue", "GreaterThanOrEqual(o_orderdate", "l_tax", 1),
        ("revenue_slice", "EqualTo(rating,PG-13)", "title", 1),
        ("revenue_dice", "In(city", "district", 1),
        ("rewards_report", "LessThan(payment_date", "rental_id", 1),
        ("inventory_status", "IsNull(return_date)", "staff_id", 1),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, name, pushed, unread, most_shuffles
):
    plan = PlanSummary.of(CASES[name][0](spark, get_data_dir("sf0.001")))
    assert pushed in plan.scan_details("PushedFilters")
    assert unread not in plan.scan_details("ReadSchema")
    assert plan.shuffles <= most_shuffles


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("access_top_hosts_endpoints", "regexp_replace"),
        ("probe_start_time_dim", "from_json"),
    ],
)
def test_lines_are_parsed_in_single_plan_node(spark, name, parser):
    plan = PlanSummary.of(CASES[name][0](spark, get_data_dir("sf0.001")))
    assert sum(parser in line for line in plan.text.splitlines()) == 1
