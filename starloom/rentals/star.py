"""Sales star schema: one fact row per sale, with date, customer, movie and store dimensions."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnull,
    lit,
    month,
    quarter,
    weekofyear,
    when,
    year,
)

from starloom.functions.brace_lists import format_brace_list
from starloom.functions.numbers import MONEY_TYPE
from starloom.functions.times import WeekdayNumbering, date_key
from starloom.operators.joins import Dimension, join_star, lookup
from starloom.operators.numbering import add_row_numbers_by_file
from starloom.rentals.sales import SALE_ATTRIBUTES
from starloom.rentals.tables import ADDRESS_COLUMNS, RentalTables
from starloom.session import run_concurrently
from starloom.storage.warehouse import Warehouse
from starloom.storage.work import staged

logger = logging.getLogger(__name__)


class StarLoadResult(NamedTuple):
    """The stored fact table and rejected payments; ``missing`` names the unresolved reference."""

    sales: DataFrame
    refused: DataFrame


def build_date_dimension(payments: DataFrame) -> DataFrame:
    """Return one row per payment date. ``week`` is the ISO week and ``year`` the calendar year."""
    date_col = col("date")
    dates = payments.select(col("payment_date").cast("date").alias("date")).distinct()
    return dates.select(
        date_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        weekofyear(date_col).alias("week"),
        (WeekdayNumbering.MONDAY_1.of(date_col) >= 6).alias("is_weekend"),
    )


def build_customer_dimension(customers: DataFrame, load_date: date) -> DataFrame:
    """Return one row per customer, with their address."""
    return customers.select(
        col("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        "email",
        *ADDRESS_COLUMNS,
        "phone",
        "active",
        "create_date",
        *_validity_columns(load_date),
    )


def build_movie_dimension(films: DataFrame) -> DataFrame:
    """Return one row per film, with both languages and a brace-delimited list of features."""
    return films.select(
        col("film_id").alias("movie_key"),
        "film_id",
        "title",
        "description",
        "release_year",
        col("film_language").alias("language"),
        "original_language",
        "rental_duration",
        "length",
        "rating",
        format_brace_list(col("special_features")).alias("special_features"),
    )


def build_store_dimension(stores: DataFrame, load_date: date) -> DataFrame:
    """Return one row per store, with its address and its manager's name."""
    return stores.select(
        col("store_id").alias("store_key"),
        "store_id",
        *ADDRESS_COLUMNS,
        col("manager.first_name").alias("manager_first_name"),
        col("manager.last_name").alias("manager_last_name"),
        *_validity_columns(load_date),
    )


def resolve_payment_references(tables: RentalTables) -> DataFrame:
    """Add film and store IDs to each payment; ``missing`` names its first unresolved reference."""

    def build_existence_lookup(df: DataFrame, name: str) -> Dimension:
        flagged = df.select(f"{name}_id", lit(True).alias(f"has_{name}"))
        return Dimension(flagged, [f"{name}_id"], "left")

    inventory = join_star(
        tables.inventory.select("inventory_id", "film_id", "store_id"),
        build_existence_lookup(tables.films, "film"),
        build_existence_lookup(tables.stores, "store"),
    )
    rentals = tables.rentals.select("rental_id", "inventory_id")
    payments = tables.payments
    joined = join_star(
        payments,
        build_existence_lookup(tables.customers, "customer"),
        Dimension(
            lookup(rentals, inventory, ["inventory_id"], "left"), ["rental_id"], "left"
        ),
    )
    missing_reference = (
        when(isnull("has_customer"), "customer")
        .when(isnull("inventory_id"), "rental")
        .when(isnull("film_id"), "copy")
        .when(isnull("has_film"), "film")
        .when(isnull("has_store"), "store")
    )
    return joined.select(
        *payments.columns, "film_id", "store_id", missing_reference.alias("missing")
    )


def build_star(
    warehouse: Warehouse, tables: RentalTables, load_date: date
) -> StarLoadResult:
    """Overwrite the fact table, the four dimension tables and ``refused_payments``."""
    warehouse.create()
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_fact_table(warehouse, tables),
        lambda: warehouse.replace("dim_date", build_date_dimension(tables.payments)),
        lambda: warehouse.replace(
            "dim_customer", build_customer_dimension(tables.customers, load_date)
        ),
        lambda: warehouse.replace("dim_movie", build_movie_dimension(tables.films)),
        lambda: warehouse.replace(
            "dim_store", build_store_dimension(tables.stores, load_date)
        ),
    )
    return StarLoadResult(
        warehouse.read("fact_sales"), warehouse.read("refused_payments")
    )


def read_sales_from_star(warehouse: Warehouse) -> DataFrame:
    """Read the same rows as :func:`starloom.rentals.sales.sales` from a stored star schema."""
    read_dimension = partial(_read_dimension, warehouse)
    joined = join_star(
        warehouse.read("fact_sales"),
        read_dimension("date", "day", "month"),
        read_dimension("store", col("country").alias("store_country")),
        read_dimension("movie", "title", "rating"),
        read_dimension("customer", "district", "city", "country"),
    )
    return joined.select(*SALE_ATTRIBUTES, col("sales_amount").alias("revenue"))


def read_sales_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Read each stored sale with its date, customer address, film and store details."""
    read_dimension = partial(_read_dimension, warehouse)

    def prefix_columns(prefix: str, *names: str) -> list[Column]:
        return [col(name).alias(f"{prefix}_{name}") for name in names]

    manager_columns = "manager_first_name", "manager_last_name"
    dimensions = [
        read_dimension("date", "date"),
        read_dimension(
            "customer",
            *prefix_columns("customer", "address", "district", "city", "country"),
        ),
        read_dimension("movie", "title", "language", "original_language"),
        read_dimension(
            "store",
            *prefix_columns("store", "address", "city", "country"),
            *manager_columns,
        ),
    ]
    columns = [name for dimension in dimensions for name in dimension.table.columns]
    sales = join_star(warehouse.read("fact_sales"), *dimensions)
    return sales.select(*columns, "sales_amount").drop("date_key")


def _read_dimension(
    warehouse: Warehouse, name: str, *columns: str | Column
) -> Dimension:
    join_key = f"{name}_key"
    return Dimension(
        warehouse.read(f"dim_{name}").select(join_key, *columns), [join_key]
    )


def _overwrite_fact_table(warehouse: Warehouse, tables: RentalTables) -> None:
    resolved = resolve_payment_references(tables).withColumn(
        "is_sale", isnull("missing")
    )
    with staged(resolved, split_by="is_sale") as (payments,):

        def write_sales() -> None:
            fact = add_row_numbers_by_file(
                payments.filter("is_sale"), "sales_key"
            ).select(
                "sales_key",
                date_key(col("payment_date")).alias("date_key"),
                col("customer_id").alias("customer_key"),
                col("film_id").alias("movie_key"),
                col("store_id").alias("store_key"),
                col("amount").cast(MONEY_TYPE).alias("sales_amount"),
            )
            warehouse.replace("fact_sales", fact)

        def write_rejected_payments() -> None:
            rejected = payments.filter("NOT is_sale").drop(
                "is_sale", "film_id", "store_id"
            )
            if rejected_count := warehouse.replace(
                "refused_payments", rejected
            ).count():
                logger.warning(
                    "%d payments have a missing link; see refused_payments",
                    rejected_count,
                )

        run_concurrently(warehouse.spark, write_sales, write_rejected_payments)


def _validity_columns(load_date: date) -> list[Column]:
    """Return start and end date columns, both set to ``load_date`` as no history is kept."""
    return [lit(load_date).alias("start_date"), lit(load_date).alias("end_date")]
