"""Join payments to rentals, inventory, films, stores and customers.

Films and stores are joined to inventory first, then the result to rentals and finally to payments,
so each join runs on the smallest table that has its join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, month

from starloom.operators.joins import Dimension, join_star, lookup
from starloom.rentals.tables import RentalTables

# Dimension attributes that reports can group by; ``revenue`` is the measure.
SALE_ATTRIBUTES = [
    "day",
    "month",
    "title",
    "rating",
    "district",
    "city",
    "country",
    "store_country",
]


def join_rentals_to_inventory(
    tables: RentalTables, *dimensions: Dimension
) -> DataFrame:
    """Return each ``rental_id`` with its film and store IDs, joined to any ``dimensions``."""
    inventory = join_star(
        tables.inventory.select("inventory_id", "film_id", "store_id"), *dimensions
    )
    rentals = tables.rentals.select("rental_id", "inventory_id")
    return lookup(rentals, inventory, ["inventory_id"]).drop("inventory_id")


def join_payments_to_inventory(tables: RentalTables) -> DataFrame:
    """Add film and store IDs to payments, dropping any with no rental or inventory match."""
    return lookup(tables.payments, join_rentals_to_inventory(tables), ["rental_id"])


def sales(tables: RentalTables) -> DataFrame:
    """Return one row per payment with its dimension attributes and revenue.

    Payments without a matching customer, rental, inventory item, film or store are dropped.
    """
    customers = tables.customers.select("customer_id", "district", "city", "country")
    stores = tables.stores.select("store_id", col("country").alias("store_country"))
    rentals = join_rentals_to_inventory(
        tables,
        Dimension(tables.films.select("film_id", "title", "rating"), ["film_id"]),
        Dimension(stores, ["store_id"]),
    )
    joined = join_star(
        tables.payments,
        Dimension(customers, ["customer_id"]),
        Dimension(rentals, ["rental_id"]),
    )
    with_date_parts = joined.withColumns(
        {"day": dayofmonth("payment_date"), "month": month("payment_date")}
    )
    return with_date_parts.select(*SALE_ATTRIBUTES, col("amount").alias("revenue"))
