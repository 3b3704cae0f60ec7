"""Table definitions registered in a catalog namespace, so SQL users can query them by name."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from starloom.operators.frames import empty_dataframe
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.files import Folder
from starloom.storage.work import new_work_path

_BUCKETS = "_buckets"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and physical layout.

    Joining two tables in the same warehouse on their ``bucket_by`` columns needs no shuffle.
    ``sort_by`` sorts the rows in each file, so filters on those columns can skip row groups.
    An ``identity`` column is populated with unique, non-consecutive IDs on every reload.
    """

    name: str
    columns: str
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None
    identity: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Warehouse:
    """A namespace of Parquet tables stored at ``root/<table>``.

    The tables are external, so their data outlives the session even without a persistent catalog:
    recreating them picks up the existing files. ``buckets`` defaults to
    ``spark.sql.shuffle.partitions``, never to the available core count, and is fixed for ``root``
    once it contains a bucketed table.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, root: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self._folder = Folder(spark, root)
        stored_buckets = (
            int(self._folder.read_text(_BUCKETS))
            if self._folder.exists(_BUCKETS)
            else None
        )
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"the tables in {root} have {stored_buckets} buckets, not {buckets}"
            )
        self.buckets = stored_buckets or buckets or get_shuffle_partitions(spark)

    @classmethod
    def in_work_folder(cls, spark: SparkSession, label: str) -> Warehouse:
        """Return an empty warehouse with a unique namespace and work directory."""
        return cls(spark, f"{label}_{uuid4().hex[:12]}", new_work_path(spark, label))

    def sql_name(self, table_name: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(table_name)}"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(self.sql_name(table_name))

    def create(self, tables: Iterable[Table] = ()) -> None:
        """Create the namespace and tables if they do not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} LOCATION :folder",
            args={"folder": f"{self._folder.uri}/_namespace"},
        )
        for table in tables:
            self._create_table(table)

    def reset(self, tables: Iterable[Table]) -> None:
        """Drop and recreate the tables empty, and the namespace too if it has no other tables."""
        tables = list(tables)
        namespace = _quote_identifier(self.namespace)
        if self.spark.catalog.databaseExists(namespace):
            for table in tables:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table.name)}")
            if (
                self.spark.sql(f"SHOW TABLES IN {namespace}")
                .filter("NOT isTemporary")
                .isEmpty()
            ):
                self.spark.sql(f"DROP NAMESPACE {namespace}")
        for table in tables:
            if self._folder.exists(table.name):
                empty_df = empty_dataframe(self.spark, table.schema)
                empty_df.write.parquet(self._location(table.name), "overwrite")
        self.create(tables)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name and ignoring extra columns."""
        if table.identity:
            raise ValueError(
                f"appending to {table.name} would repeat values of {table.identity}"
            )
        self._laid_out(table, df).write.insertInto(self.sql_name(table.name))

    def reload(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table's contents with ``df``."""
        self._laid_out(table, df).write.insertInto(
            self.sql_name(table.name), overwrite=True
        )

    def append_once(self, table: Table, df: DataFrame, run_id: str) -> None:
        """Write ``df`` to the ``run_id`` partition idempotently; a retry overwrites it."""
        if not (table.partition_by and run_id):
            raise ValueError("appending once needs a partitioned table and a run id")
        insert_df = df.select(
            *[name for name in table.schema.names if name != table.partition_by]
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.sql_name(table.name)}"
            f" PARTITION ({_quote_identifier(table.partition_by)} = :run_id) SELECT * FROM {{rows}}",
            args={"run_id": run_id},
            rows=insert_df,
        )

    def replace(self, table_name: str, df: DataFrame) -> DataFrame:
        """Drop a table, recreate it from ``df``, and return it."""
        self.create()
        df.write.saveAsTable(
            self.sql_name(table_name),
            "parquet",
            "overwrite",
            path=self._location(table_name),
        )
        return self.read(table_name)

    def _laid_out(self, table: Table, df: DataFrame) -> DataFrame:
        if table.bucket_by:
            # Shuffle partitions and buckets use the same hash, so each bucket is one partition.
            # Unlike repartition, rebalance can split a skewed partition across several tasks.
            df = df.hint("rebalance", self.buckets, table.bucket_by)
        elif table.sort_by:
            df = df.sortWithinPartitions(*table.sort_by)
        if table.identity:
            # Generate IDs after the last shuffle so task retries cannot cause collisions.
            df = df.withColumn(table.identity, monotonically_increasing_id())
        return df.select(*table.schema.names)

    def _create_table(self, table: Table) -> None:
        layout_clauses = []
        if table.partition_by:
            layout_clauses.append(
                f"PARTITIONED BY ({_quote_identifier(table.partition_by)})"
            )
        if table.bucket_by:
            if not self._folder.exists(_BUCKETS):
                self._folder.publish_text(_BUCKETS, str(self.buckets))
            sort_columns = ", ".join(
                map(_quote_identifier, table.sort_by or [table.bucket_by])
            )
            layout_clauses.append(
                f"CLUSTERED BY ({_quote_identifier(table.bucket_by)}) SORTED BY ({sort_columns})"
                f" INTO {self.buckets} BUCKETS"
            )
        is_new = not self._folder.exists(table.name)
        if is_new:
            self._folder.create(table.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table.name)} ({table.columns})"
            f" USING parquet {' '.join(layout_clauses)} LOCATION :folder",
            args={"folder": self._location(table.name)},
        )
        if table.partition_by and not is_new:
            self.spark.catalog.recoverPartitions(self.sql_name(table.name))

    def _location(self, table_name: str) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", table_name):
            raise ValueError(f"{table_name!r} is not a table name")
        return f"{self._folder.uri}/{table_name}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
