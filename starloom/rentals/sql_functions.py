"""Register the rental reports as temporary views and SQL functions in the current session.

The functions are written in SQL, so Spark plans them as joins rather than calling them per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from starloom.rentals import accounts, casts, revenue
from starloom.rentals.stock import copy_status
from starloom.rentals.tables import RentalTables


def register_report_views(tables: RentalTables) -> None:
    """Register a temporary view for each standard list and sales report."""
    views = {
        "customer_list": accounts.customer_list(tables.customers),
        "staff_list": accounts.staff_list(tables.stores),
        "film_list": casts.build_cast_lists(tables.films),
        "actor_info": casts.build_filmographies(tables.films),
        "sales_by_category": revenue.aggregate_by_category(tables),
        "sales_by_store": revenue.aggregate_by_store(tables),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)


def register_balance_function(
    spark: SparkSession, tables: RentalTables, as_of: datetime
) -> None:
    """Register the ``balances`` view at ``as_of`` and its ``customer_balance(customer)`` lookup."""
    accounts.balances(tables, as_of).createOrReplaceTempView("balances")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION customer_balance(customer BIGINT) RETURNS DECIMAL(18,2)
        RETURN SELECT max(balance) FROM balances WHERE customer_id = customer
    """)


def register_stock_functions(spark: SparkSession, tables: RentalTables) -> None:
    """Register the ``copy_status`` view and four SQL functions that query it.

    ``film_in_stock(film, store)`` and ``film_not_in_stock(film, store)`` are table functions that
    return inventory IDs. ``inventory_in_stock(copy)`` and ``inventory_held_by_customer(copy)`` are
    scalar functions.
    """
    copy_status(tables).createOrReplaceTempView("copy_status")
    for name, predicate in [
        ("film_in_stock", "in_stock"),
        ("film_not_in_stock", "NOT in_stock"),
    ]:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(film BIGINT, store BIGINT)
            RETURNS TABLE (inventory_id BIGINT)
            RETURN SELECT inventory_id FROM copy_status
                   WHERE film_id = film AND store_id = store AND {predicate}
        """)
    for name, column, data_type in [
        ("inventory_in_stock", "in_stock", "BOOLEAN"),
        ("inventory_held_by_customer", "held_by_customer_id", "BIGINT"),
    ]:
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(copy BIGINT) RETURNS {data_type}
            RETURN SELECT max({column}) FROM copy_status WHERE inventory_id = copy
        """)


def register_calendar_functions(spark: SparkSession) -> None:
    """Register ``last_day_of_month``, which returns the last date of a timestamp's month."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION last_day_of_month(moment TIMESTAMP_NTZ) RETURNS DATE
        RETURN last_day(CAST(moment AS DATE))
    """)
