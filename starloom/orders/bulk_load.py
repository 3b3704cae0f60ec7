"""Bulk loading of a large table from gzip part files, each decompressed by a separate task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.orders.tables import ORDERS
from starloom.sources.csv_files import CsvFormat
from starloom.storage.warehouse import Table, Warehouse

ORDER_CSV = CsvFormat(separator=";", header=False, keep_empty=True)

STORED_ORDERS = Table("orders", ORDERS.columns)


def load_orders(warehouse: Warehouse, pieces_prefix: str) -> DataFrame:
    """Rebuild the orders table from all gzip files matching a path prefix, and return it.

    The prefix may match a single file, but gzip is not splittable, so more executors will not
    speed that up. Prefer multiple part files.
    """
    df = ORDER_CSV.read_gzip(warehouse.spark, pieces_prefix, ORDERS.columns)
    warehouse.reset([STORED_ORDERS])
    warehouse.reload(STORED_ORDERS, df)
    return warehouse.read(STORED_ORDERS.name)
