"""The order star schema, bulk-loaded in a plain layout and in one tuned for its reports.

In the tuned layout the fact table and its largest dimension are co-bucketed by part key, so their
join needs no shuffle. The fact table is also sorted by date, so date filters skip row groups.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, greatest, isnull

from starloom.orders.tables import CUSTOMER, NATION, PART, REGION, SUPPLIER
from starloom.session import run_concurrently
from starloom.sources.csv_files import CsvFormat
from starloom.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

STAR_CSV = CsvFormat(separator="|", header=False, keep_empty=True)

LINEORDER = Table(
    "lineorder",
    """
    lo_orderkey bigint, lo_linenumber int, lo_custkey bigint, lo_partkey bigint, lo_suppkey bigint,
    lo_orderdate int, lo_quantity double, lo_extendedprice double, lo_discount double,
    lo_revenue double
    """,
    bucket_by="lo_partkey",
    sort_by=("lo_orderdate",),
)
TABLES = [
    LINEORDER,
    Table("part", PART.columns, bucket_by="p_partkey", sort_by=("p_partkey",)),
    Table("supplier", SUPPLIER.columns, sort_by=("s_suppkey",)),
    Table("customer", CUSTOMER.columns, sort_by=("c_custkey",)),
    Table("nation", NATION.columns, sort_by=("n_nationkey",)),
    Table("region", REGION.columns, sort_by=("r_regionkey",)),
    Table(
        "dates",
        "d_datekey int, d_date date, d_year int, d_month int",
        sort_by=("d_datekey",),
    ),
]


def load_star(plain: Warehouse, tuned: Warehouse, source_dir: str) -> DataFrame:
    """Rebuild both layouts from gzip files ``<source_dir>/<table>*``; return the tuned fact table.

    Fact rows containing a null are rejected. The files are decompressed and parsed only once: each
    tuned table is loaded from the corresponding plain table.
    """
    plain.reset(map(without_layout, TABLES))
    tuned.reset(TABLES)

    def load_table(table: Table) -> None:
        source_df = STAR_CSV.read_gzip(
            plain.spark, f"{source_dir}/{table.name}", table.columns
        )
        if table is LINEORDER:
            _load_non_null_rows(plain, without_layout(table), source_df)
        else:
            plain.reload(without_layout(table), source_df)
        loaded_df = plain.read(table.name)
        if not table.bucket_by:
            loaded_df = loaded_df.repartitionByRange(*table.sort_by)
        tuned.reload(table, loaded_df)

    run_concurrently(plain.spark, *[partial(load_table, table) for table in TABLES])
    return tuned.read(LINEORDER.name)


def without_layout(table: Table) -> Table:
    """Return a copy of the table definition without bucketing or sorting."""
    return replace(table, bucket_by=None, sort_by=())


def _load_non_null_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    has_null = greatest(*map(isnull, df.columns))
    metrics = Observation()
    warehouse.reload(
        table, df.observe(metrics, count_if(has_null).alias("n")).filter(~has_null)
    )
    if rejected_count := metrics.get["n"]:
        logger.warning(
            "%d rows were refused by %s for a null value", rejected_count, table.name
        )
