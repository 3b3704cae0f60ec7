"""Path-based Parquet tables, overwritten in full or by partition."""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from starloom.operators.frames import empty_dataframe
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.files import Folder, ManagedFolder

PartitionPredicate = Callable[[dict[str, str]], bool]


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table, preserving the declared types and positions of its partition columns."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    key: Sequence[str] = (),
    identity: str | None = None,
    compression: str | None = None,
) -> None:
    """Overwrite an entire table. See :func:`repartition_for_write` for ``key``.

    If given, ``identity`` names a new column of unique, non-consecutive IDs. They are generated
    after the last shuffle, so IDs from a retried task cannot collide with those of another task.
    """
    rows = repartition_for_write(rows, partition_by, key)
    if identity:
        rows = rows.select(monotonically_increasing_id().alias(identity), "*")
    _build_overwrite_writer(rows, partition_by, "static").parquet(
        path, compression=compression
    )


def publish_table(
    spark: SparkSession,
    staging_folder: ManagedFolder,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Overwrite an entire table with the staged partitions, then write its ``_SUCCESS`` marker."""
    writer = _build_overwrite_writer(
        empty_dataframe(spark, schema), partition_by, "static"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    table_folder = Folder(spark, path)
    staging_folder.hand_over(table_folder)
    table_folder.publish_text("_SUCCESS")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    predicate: PartitionPredicate,
    key: Sequence[str] = (),
) -> None:
    """Overwrite the partitions matching ``predicate`` with ``rows``, leaving the rest unchanged.

    ``predicate`` receives a partition's values as strings, keyed by column name. All ``rows`` must
    belong to matching partitions. Dynamic partition overwrite only replaces partitions that receive
    rows, so matching partitions with no remaining source rows are truncated afterwards.
    """
    folder = Folder(rows.sparkSession, path)
    files_before = {
        partition: folder.names(partition)
        for partition, values in _list_partitions(folder, partition_by)
        if predicate(values)
    }
    _build_overwrite_writer(
        repartition_for_write(rows, partition_by, key), partition_by, "dynamic"
    ).parquet(path)
    for partition, files in files_before.items():
        if folder.names(partition) == files:
            rows.drop(*partition_by).limit(0).write.parquet(
                f"{path}/{partition}", "overwrite"
            )


def make_month_predicate(
    column: str, months: Container[str] | None
) -> PartitionPredicate:
    """Build a predicate testing if a month or date ``column`` is in ``months`` (all if None)."""
    return lambda partition: months is None or partition[column][:7] in months


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows so that small partitions produce one file and large ones span many tasks.

    Pass a ``key`` if some columns identify the rows within a partition: the table is then evenly
    range-partitioned and its files are sorted. Otherwise adaptive query execution splits by size.
    """
    if not partition_by:
        return rows
    if not key:
        return rows.hint("rebalance", *partition_by)
    sort_columns = [*partition_by, *key]
    repartitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_columns
    )
    return repartitioned.sortWithinPartitions(*sort_columns)


def _build_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    return writer.partitionBy(*partition_by) if partition_by else writer


def _list_partitions(
    folder: Folder, columns: Sequence[str]
) -> list[tuple[str, dict[str, str]]]:
    partitions: list[tuple[str, dict[str, str]]] = [("", {})]
    for column in columns:
        partitions = [
            (f"{parent}{name}/", {**values, column: unquote(name.partition("=")[2])})
            for parent, values in partitions
            for name in folder.names(parent)
            if name.startswith(f"{column}=")
        ]
    return partitions
