"""Revenue reports. Payments are aggregated by ID before dimension attributes are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, explode, lit, month

from starloom.functions.numbers import money_sum
from starloom.functions.text import distinct_non_null, full_name
from starloom.operators.joins import Dimension, join_star
from starloom.operators.olap import Cube
from starloom.rentals.sales import join_payments_to_inventory
from starloom.rentals.tables import RentalTables
from starloom.storage.warehouse import Warehouse

_TITLE_REPORT_COLUMNS = ["title", "month", "city"]


def get_top_titles(tables: RentalTables, k: int) -> DataFrame:
    """Return the top ``k`` films by revenue, breaking ties by lowest ``film_id``."""
    films = _aggregate_revenue_by(tables, "film_id").join(tables.films, "film_id")
    film_revenue = films.select("film_id", "title", "revenue")
    return film_revenue.orderBy(desc("revenue"), "film_id").limit(k)


def get_top_cities(tables: RentalTables, k: int) -> DataFrame:
    """Return the top ``k`` customer city names by revenue, breaking ties alphabetically."""
    customer_totals = tables.payments.groupBy("customer_id").agg(
        F.sum("amount").alias("revenue")
    )
    return Cube(
        customer_totals.join(tables.customers, "customer_id"), ["city"], "revenue"
    ).top(k)


def aggregate_by_category(tables: RentalTables) -> DataFrame:
    """Aggregate revenue by category. A film's revenue counts in full for each of its categories."""
    films = _aggregate_revenue_by(tables, "film_id").join(tables.films, "film_id")
    category = explode(distinct_non_null(col("categories"))).alias("category")
    return (
        films.select(category, "revenue")
        .groupBy("category")
        .agg(money_sum("revenue").alias("total_sales"))
    )


def aggregate_by_store(tables: RentalTables) -> DataFrame:
    """Aggregate revenue by the store that owns the rented copy, with its location and manager."""
    stores = _aggregate_revenue_by(tables, "store_id").join(tables.stores, "store_id")
    return stores.select(
        "store_id",
        concat("city", lit(","), "country").alias("store"),
        full_name(col("manager.first_name"), col("manager.last_name")).alias("manager"),
        col("revenue").alias("total_sales"),
    )


def aggregate_by_month(payments: DataFrame) -> DataFrame:
    """Return revenue and payment count by month across all years, highest revenue first."""
    return (
        payments.groupBy(month("payment_date").alias("month"))
        .agg(money_sum("amount").alias("revenue"), count("*").alias("payments"))
        .orderBy(desc("revenue"), "month")
    )


def aggregate_by_film_customer_month(tables: RentalTables) -> DataFrame:
    """Aggregate revenue by film, paying customer and month.

    Grouping by ID keeps films or customers with the same name separate.
    """
    totals = (
        join_payments_to_inventory(tables)
        .groupBy("film_id", "customer_id", month("payment_date").alias("month"))
        .agg(money_sum("amount").alias("revenue"))
    )
    return join_star(
        totals,
        Dimension(tables.films.select("film_id", "title"), ["film_id"]),
        Dimension(tables.customers.select("customer_id", "city"), ["customer_id"]),
    ).select("film_id", "title", "customer_id", "city", "month", "revenue")


def aggregate_by_title_month_city(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by title, month and city, sorted by those columns.

    Films or cities with the same name are grouped together.
    """
    return (
        Cube(sales, _TITLE_REPORT_COLUMNS, "revenue")
        .cells()
        .orderBy(*_TITLE_REPORT_COLUMNS)
    )


def denormalize_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite and return the denormalized ``sales_by_title`` table.

    :func:`aggregate_by_title_month_city` can query it without a join.
    """
    return warehouse.replace(
        "sales_by_title", sales.select(*_TITLE_REPORT_COLUMNS, "revenue")
    )


def _aggregate_revenue_by(tables: RentalTables, key: str) -> DataFrame:
    return (
        join_payments_to_inventory(tables)
        .groupBy(key)
        .agg(money_sum("amount").alias("revenue"))
    )
