"""Data skew tests: operators must stay correct and keep tasks balanced when one key has a third of the rows."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, count_if, desc, lit, spark_partition_id

from starloom.operators.joins import Dimension, join_bucketed, join_star, lookup
from starloom.operators.numbering import add_row_numbers, add_row_numbers_by_file
from starloom.operators.running import running_count
from starloom.operators.skew import find_hot_keys, key_hash, profile_skew
from starloom.plans.summary import PlanSummary
from starloom.storage.lake import repartition_for_write
from starloom.storage.warehouse import Table
from starloom.storage.work import stage
from tests.support import (
    make_df,
    largest_task_share,
    collect_sorted_rows,
    override_spark_conf,
)

ROW_COUNT = 12_000
MAX_TASK_SHARE = 0.25


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: half have a null user, and two thirds have one of two time values."""
    return stage(
        spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
            "id * 1000003 - 500 AS serial",
            "if(id % 2 = 0, NULL, id % 97) AS user",
            "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 700 ELSE pmod(hash(id), 2000) END AS time",
            "pmod(hash(id, 1), 5) = 0 AS counted",
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(key_expr)
    lookup_df = spark.range(ROW_COUNT).selectExpr("id div 2 AS key", "id AS detail")

    joined_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert PlanSummary.of(joined_df).broadcasts == 0
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


def test_star_join_profiles_only_materialized_input_once(spark, events, no_broadcast):
    users_df = spark.range(97).toDF("user")
    times_df = spark.range(2000).toDF("time")
    dimensions = Dimension(users_df, ["user"], "left"), Dimension(
        times_df, ["time"], "left"
    )
    with patch(
        "starloom.operators.joins.find_hot_keys", wraps=find_hot_keys
    ) as find_hot_keys_spy:
        staged_join_df = join_star(events, *dimensions)
        assert find_hot_keys_spy.call_count == 1
        derived_join_df = join_star(events.distinct(), *dimensions)
        assert find_hot_keys_spy.call_count == 1
    assert (
        "_salt" in PlanSummary.of(staged_join_df).text
        and "_salt" not in PlanSummary.of(derived_join_df).text
    )
    assert collect_sorted_rows(staged_join_df) == collect_sorted_rows(derived_join_df)


def test_joined_dimension_is_not_broadcast_based_on_size_estimate(spark):
    keys_df = spark.range(10**4).selectExpr("id % 2 AS id")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = PlanSummary.of(
            lookup(spark.range(10**9), keys_df.join(keys_df, "id"), ["id"])
        )
    assert plan.steps["SortMergeJoin"] == 1


def test_bucketed_join_distributes_hot_key_across_tasks(spark, warehouse, no_broadcast):
    sales, parts = (
        Table(name, f"key bigint, {name} bigint", "key") for name in ("sale", "part")
    )
    warehouse.create([sales, parts])
    warehouse.reload(
        sales, spark.range(ROW_COUNT).selectExpr("if(id % 3 = 0, 7, id) key", "id sale")
    )
    warehouse.reload(
        parts, spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS part")
    )
    bucketed_dfs = warehouse.read("sale"), warehouse.read("part")

    joined_df = join_bucketed(*bucketed_dfs, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert PlanSummary.of(joined_df).shuffles == 2
    assert collect_sorted_rows(joined_df.drop("task")) == collect_sorted_rows(
        bucketed_dfs[0].join(bucketed_dfs[1], "key")
    )
    assert (
        len(
            {
                partition_id
                for key, *_, partition_id in collect_sorted_rows(joined_df)
                if key == 7
            }
        )
        > 4
    )


def test_profile_skew_detects_hot_key_in_large_input(spark):
    df = spark.range(30_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert profile_skew(df, ["key"]).hot_keys == list(
        df.select(key_hash(["key"])).first()
    )


def test_small_table_is_broadcast(spark):
    plan = PlanSummary.of(lookup(spark.range(10**9), spark.range(10), ["id"]))
    assert (plan.broadcasts, plan.shuffles) == (1, 0)


def test_salted_join_matches_keys_of_different_integer_widths(spark, no_broadcast):
    smallint_df = make_df(spark, [(1,)] * 50, "id smallint")
    assert lookup(smallint_df, spark.range(100_000), ["id"]).count() == 50


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_join_key_type_coercion_is_consistent_across_strategies(spark, limit):
    skewed_df = spark.range(50).selectExpr("CAST(2 AS decimal(10, 0)) AS id")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup(
            skewed_df, spark.range(5).selectExpr("id", "id * 10 AS detail"), ["id"]
        )
        assert joined_df.dtypes == [("id", "decimal(20,0)"), ("detail", "bigint")]
        assert collect_sorted_rows(joined_df) == [(2, 20)] * 50


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("split_ties", [False, True])
def test_running_count_matches_window_function(
    events, no_broadcast, backwards, split_ties
):
    order_columns = ["time", "serial"] if split_ties else ["time"]
    window = Window.partitionBy("user").orderBy(
        *map(desc if backwards else asc, order_columns)
    )
    result_df = running_count(
        events,
        "n",
        col("counted"),
        key=["user"],
        time="time",
        row_id="serial",
        backwards=backwards,
        split_ties=split_ties,
    )
    assert PlanSummary.of(result_df).shuffles_of("serial") == 1
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        events.withColumn("n", count_if("counted").over(window))
    )
    assert largest_task_share(result_df) < MAX_TASK_SHARE


def test_running_count_without_hot_keys_shuffles_once(spark):
    df = spark.range(1000).selectExpr("id", "id % 100 AS user", "id AS time")
    result_df = running_count(
        df, "n", lit(True), key=["user"], time="time", row_id="id"
    )
    assert PlanSummary.of(result_df).shuffles == 1
    assert all(
        n == row_id // 100 + 1 for row_id, _, _, n in collect_sorted_rows(result_df)
    )


def test_row_numbers_follow_sort_order(events, no_broadcast):
    numbered_df = add_row_numbers(events.select("serial"), "n", "serial")
    assert [n for _, n in collect_sorted_rows(numbered_df)] == list(
        range(1, ROW_COUNT + 1)
    )
    assert largest_task_share(numbered_df) < MAX_TASK_SHARE


def test_row_numbers_order_strings_by_code_point(spark):
    names_df = make_df(spark, [("𝄞",), ("a",), ("",), ("￮",), ("Z",)], "name string")
    numbered_df = add_row_numbers(names_df, "n", "name", start=0)
    assert collect_sorted_rows(numbered_df) == [
        ("", 0),
        ("Z", 1),
        ("a", 2),
        ("￮", 3),
        ("𝄞", 4),
    ]


def test_row_numbers_by_file_handle_duplicates_without_shuffle(spark):
    duplicates_df = stage(
        spark.range(0, 500, numPartitions=7).select(lit("same").alias("value"))
    )
    numbered_df = add_row_numbers_by_file(duplicates_df, "n")
    assert PlanSummary.of(numbered_df).shuffles == 0
    assert [n for _, n in collect_sorted_rows(numbered_df)] == list(range(1, 501))


def test_repartition_for_write_splits_skewed_partition(events):
    assert (
        largest_task_share(repartition_for_write(events, ["user"], key=["serial"]))
        < MAX_TASK_SHARE
    )
