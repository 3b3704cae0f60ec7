from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from starloom.operators.merge import Accumulate, KeepLast, UpdateColumns
from starloom.plans.summary import PlanSummary
from starloom.session import run_concurrently
from starloom.storage import small_partitions
from starloom.storage.keyed import KeyedTable
from starloom.storage.lake import read_table, replace_partitions, write_table
from starloom.storage.small_partitions import (
    read_small_partitions,
    write_small_partitions,
)
from starloom.storage.warehouse import Table, Warehouse
from starloom.storage.work import staging_scope, stage, staged, new_work_path
from tests.support import make_df, collect_sorted_rows, override_spark_conf

USER = "id int, name string, level string, seen int"


class TestKeyedTable:
    @pytest.fixture
    def users(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), UpdateColumns(["id"], ["level"], "seen")
        )

    def test_out_of_order_batches_match_single_merge(self, spark, users):
        rows = [(seen % 3, f"name {seen}", f"level {seen}", seen) for seen in range(12)]
        for start in [4, 0, 10, 2, 8, 6, 0]:
            users.merge(make_df(spark, rows[start : start + 2], USER))
        assert collect_sorted_rows(users.read()) == collect_sorted_rows(
            users.rule.apply(make_df(spark, rows, USER))
        )

        active_dirs = {Path(file).parent.name for file in users.read().inputFiles()}
        assert active_dirs == {"merges-0-3", "merges-4-5", "merges-6-6"}
        assert active_dirs.isdisjoint(
            Path(path).name for path in users.superseded_folders()
        )

    def test_failed_merge_leaves_table_unchanged(self, spark, users):
        users.merge(make_df(spark, [(1, "Ode", "free", 1)], USER))
        update_df = make_df(spark, [(1, "Ray", "paid", 2)], USER)
        with pytest.raises(Exception, match="stopped"):
            failing_col = raise_error("stopped").cast("string")
            users.merge(update_df.repartition(1).withColumn("level", failing_col))
        assert collect_sorted_rows(users.read()) == [(1, "Ode", "free")]
        users.merge(update_df)
        assert collect_sorted_rows(users.read()) == [(1, "Ode", "paid")]

    def test_merge_rejects_schema_mismatch(self, spark, users):
        users.merge(make_df(spark, [], USER))
        with pytest.raises(ValueError, match="has the columns"):
            users.merge(make_df(spark, [], USER.replace("id int", "id string")))

    def test_batch_replay_is_idempotent(self, spark, tmp_path):
        totals = KeyedTable(spark, str(tmp_path), Accumulate(["id"], {"n": F.sum}))
        for batch_id in [0, 1, 1]:
            totals.merge(make_df(spark, [(1, 5)], "id int, n bigint"), batch_id)
        assert collect_sorted_rows(totals.read()) == [(1, 10)]

    def test_batches_are_applied_exactly_once_across_compaction(self, spark, tmp_path):
        totals = KeyedTable(spark, str(tmp_path), Accumulate(["id"], {"n": F.sum}))
        batch_df = make_df(spark, [(1, 5)], "id int, n bigint")
        totals.merge(batch_df, 0)
        totals.rewrite()
        totals.merge(batch_df, 0)
        totals.merge(batch_df, 1)
        assert collect_sorted_rows(totals.read()) == [(1, 10)]

    def test_lookup_pushes_down_key_filter(self, spark, tmp_path):
        table = KeyedTable(
            spark, str(tmp_path), KeepLast(["id", "name"], ["seen"]), clustered=True
        )
        for seen, name in enumerate("cab"):
            table.merge(
                make_df(spark, [(1, name, "", seen), (2, name, "", seen)], USER)
            )
        result_df = table.lookup(1)
        assert "EqualTo(id,1)" in PlanSummary.of(result_df).scan_details(
            "PushedFilters"
        )
        assert [row.name for row in result_df.collect()] == ["a", "b", "c"]


class TestLake:
    COLUMNS = "month string, n int"

    def test_only_partitions_in_scope_are_replaced_or_emptied(self, spark, tmp_path):
        path = str(tmp_path / "table")
        write_table(
            make_df(spark, [("01", 1), ("02", 2), ("03", 3)], self.COLUMNS),
            path,
            ["month"],
        )
        rerun_df = make_df(spark, [("02", 9)], self.COLUMNS)
        replace_partitions(
            rerun_df, path, ["month"], lambda partition: partition["month"] >= "02"
        )
        assert collect_sorted_rows(read_table(spark, path, self.COLUMNS)) == [
            ("01", 1),
            ("02", 9),
        ]

    def test_write_table_overwrites_all_partitions_even_in_dynamic_mode(
        self, spark, tmp_path
    ):
        path = str(tmp_path / "table")
        with override_spark_conf(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            for month in ["01", "02"]:
                write_table(make_df(spark, [(month, 1)], self.COLUMNS), path, ["month"])
        assert collect_sorted_rows(read_table(spark, path, self.COLUMNS)) == [("02", 1)]


class TestSmallPartitions:
    COLUMNS = "name string, year bigint, n int"
    BY = ("name", "year")

    @pytest.fixture
    def rows(self, spark):
        # Synthetic partition values that need special handling in directory names.
        names = [
            None,
            "",
            "007",
            "../a/b=c",
            "50%25 +x",
            "é:\t*?[{^}]\\'\"#",
            "_a",
            ".",
        ]
        edge_cases = [(name, year, 0) for name in names for year in (None, -1, 2**40)]
        return make_df(
            spark,
            edge_cases + [("common", 1, n // 2) for n in range(100)],
            self.COLUMNS,
        )

    def test_partition_layout_and_rows_match_spark_writer(self, spark, tmp_path, rows):
        actual_path = tmp_path / "our 100% table"
        expected_path = tmp_path / "usual"
        rows.write.partitionBy(*self.BY).parquet(str(expected_path))
        with override_spark_conf(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
        ):
            write_small_partitions(rows, str(actual_path), self.BY, ["n"])

        def read_layout_and_rows(table_path: Path):
            partition_dirs = {
                file.parent.relative_to(table_path)
                for file in table_path.rglob("*.parquet")
            }
            return partition_dirs, collect_sorted_rows(
                read_table(spark, str(table_path), self.COLUMNS)
            )

        assert read_layout_and_rows(actual_path) == read_layout_and_rows(expected_path)
        assert len(list(actual_path.glob("name=common/year=1/*"))) > 1
        assert (actual_path / "_SUCCESS").exists()

    @pytest.mark.parametrize("by", [BY, ("year",), ()])
    def test_read_matches_spark_reader_for_any_partitioning(
        self, spark, tmp_path, rows, by
    ):
        table_path = tmp_path / "table"
        large_df = spark.range(10_000).selectExpr(
            "'large' AS name", "5L AS year", "int(id) AS n"
        )
        rows.union(large_df).coalesce(1).write.parquet(
            str(table_path), partitionBy=list(by)
        )
        large_df.coalesce(1).write.parquet(str(table_path / "_temporary"))
        expected = collect_sorted_rows(read_table(spark, str(table_path), self.COLUMNS))
        assert len(expected) == 10_124
        assert (
            collect_sorted_rows(
                read_small_partitions(spark, str(table_path), self.COLUMNS)
            )
            == expected
        )

    @pytest.mark.parametrize("rerun", [[("new", 1, 1)], []])
    def test_rerun_overwrites_table(self, spark, tmp_path, rows, rerun):
        path = str(tmp_path / "table")
        with override_spark_conf(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            for df in [rows, make_df(spark, rerun, self.COLUMNS)]:
                write_small_partitions(df, path, self.BY, ["n"])
        assert collect_sorted_rows(read_table(spark, path, self.COLUMNS)) == rerun
        assert (
            collect_sorted_rows(read_small_partitions(spark, path, self.COLUMNS))
            == rerun
        )

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path):
        path = str(tmp_path / "table")
        write_small_partitions(
            make_df(spark, [("a", 1, 1)], self.COLUMNS), path, self.BY, ["n"]
        )
        long_name_df = make_df(spark, [("b", 1, 2), ("c" * 999, 1, 3)], self.COLUMNS)
        with pytest.raises(PythonException):
            write_small_partitions(long_name_df, path, self.BY, ["n"])
        assert collect_sorted_rows(read_table(spark, path, self.COLUMNS)) == [
            ("a", 1, 1)
        ]

    def test_falls_back_to_spark_when_arrow_lacks_filesystem_support(
        self, spark, tmp_path, monkeypatch
    ):
        resolve_fs = small_partitions.arrow_file_system
        monkeypatch.setattr(
            small_partitions, "arrow_file_system", lambda _: resolve_fs("unknown://a/b")
        )
        path = str(tmp_path / "table")
        write_small_partitions(
            make_df(spark, [("a", 1, 1)], self.COLUMNS), path, self.BY, ["n"]
        )
        assert collect_sorted_rows(read_table(spark, path, self.COLUMNS)) == [
            ("a", 1, 1)
        ]
        assert collect_sorted_rows(
            read_small_partitions(spark, path, self.COLUMNS)
        ) == [("a", 1, 1)]


class TestWarehouse:
    NUMBERS = Table("numbers", "id bigint")
    RUNS = Table("runs", "id bigint, run string", partition_by="run")

    def test_reset_truncates_only_specified_tables(self, spark, warehouse):
        warehouse.create([self.NUMBERS, self.RUNS])
        warehouse.append(self.NUMBERS, spark.range(2))
        warehouse.append_once(self.RUNS, spark.range(2), "a")
        warehouse.replace("other", spark.range(3))
        warehouse.reset([self.NUMBERS, self.RUNS])
        assert [
            warehouse.read(name).count() for name in ["numbers", "runs", "other"]
        ] == [0, 0, 3]

    def test_rows_persist_across_catalog_namespaces(self, spark, tmp_path):
        for namespace, run in [("first_session", "10:00"), ("second_session", "11:00")]:
            warehouse = Warehouse(spark, namespace, str(tmp_path))
            warehouse.create([self.RUNS])
            warehouse.append_once(self.RUNS, spark.range(1), run)
        assert collect_sorted_rows(warehouse.read("runs")) == [
            (0, "10:00"),
            (0, "11:00"),
        ]

    def test_rejects_path_traversal_in_table_name(self, spark, warehouse):
        with pytest.raises(ValueError, match="not a table name"):
            warehouse.replace("..", spark.range(1))

    def test_bucket_count_is_persisted_with_data(self, spark, tmp_path):
        warehouse = Warehouse(spark, "three_buckets", str(tmp_path), buckets=3)
        warehouse.create([Table("numbers", "id bigint", bucket_by="id")])
        assert Warehouse(spark, "reopened", str(tmp_path)).buckets == 3
        with pytest.raises(ValueError, match="have 3 buckets"):
            Warehouse(spark, "reopened", str(tmp_path), buckets=5)


def test_work_paths_use_shared_storage(spark):
    cluster_session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///work/"})
    assert new_work_path(cluster_session, "x").startswith("hdfs:///work/starloom/x-")
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert new_work_path(spark, "x") != new_work_path(spark, "x")
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_work_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_staged_files_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as (staged_df,):
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        scoped_dfs = [
            stage(outer_df),
            *run_concurrently(spark, lambda: stage(outer_df)),
        ]
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in [outer_df, *scoped_dfs]
    ]
    assert [file.exists() for file in files] == [True, False, False]


def test_default_bucket_count_uses_shuffle_partitions_not_cores(spark, tmp_path):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1234"}):
        assert Warehouse(spark, "wide", str(tmp_path)).buckets == 1234


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
