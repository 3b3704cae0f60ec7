"""Inventory availability. A copy is rented out while any of its rentals has no return date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from starloom.operators.merge import KeepLast
from starloom.rentals.tables import RentalTables

_LATEST_RENTAL = KeepLast(["inventory_id"], order=["rental_date", "rental_id"])


def copy_status(tables: RentalTables) -> DataFrame:
    """Return each copy with ``in_stock`` and the customer of its latest open rental, if any."""
    open_rentals = _get_open_rentals(tables).drop(
        "return_date", "staff_id", "last_update"
    )
    return tables.inventory.join(
        _LATEST_RENTAL.apply(open_rentals), "inventory_id", "left"
    ).select(
        "inventory_id",
        "film_id",
        "store_id",
        isnull("rental_id").alias("in_stock"),
        col("customer_id").alias("held_by_customer_id"),
    )


def count_stock_by_store(tables: RentalTables) -> DataFrame:
    """Count in-stock and rented-out copies per film and store."""
    rented_out = (
        _get_open_rentals(tables)
        .select("inventory_id")
        .distinct()
        .withColumn("is_out", lit(True))
    )
    return (
        tables.inventory.join(rented_out, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            count_if(isnull("is_out")).alias("copies_in_stock"),
            count("is_out").alias("copies_out"),
        )
    )


def _get_open_rentals(tables: RentalTables) -> DataFrame:
    return tables.rentals.filter(isnull("return_date"))
