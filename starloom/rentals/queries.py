"""Predefined queries over a data directory containing the six ``film_*`` tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from starloom.months import MonthRange
from starloom.operators.olap import Cube
from starloom.operators.ranking import most_frequent
from starloom.rentals import accounts, casts, revenue, star, stock
from starloom.rentals.files import partition_payments
from starloom.rentals.sales import sales
from starloom.rentals.search import FilmSearchIndex
from starloom.rentals.sql_functions import (
    register_calendar_functions,
    register_stock_functions,
)
from starloom.rentals.tables import (
    CUSTOMERS,
    FILMS,
    PAYMENTS,
    RENTALS,
    STORES,
    RentalTables,
)
from starloom.session import is_local
from starloom.storage.warehouse import Warehouse
from starloom.storage.work import stage, new_work_path


def rental_star_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Build the star schema and return the sales fact. ``load_date`` defaults to today (UTC)."""
    warehouse = warehouse or Warehouse.in_work_folder(spark, "rental_star")
    load_date = load_date or datetime.now(UTC).date()
    return star.build_star(
        warehouse, RentalTables.in_folder(spark, data_dir), load_date
    ).sales


def rental_refused_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments excluded from the fact table.

    The ``missing`` column names each payment's first unresolved reference.
    """
    payments = star.resolve_payment_references(RentalTables.in_folder(spark, data_dir))
    return payments.dropna(subset="missing").drop("film_id", "store_id")


def rental_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return star.build_date_dimension(PAYMENTS.read(spark, data_dir))


def rental_dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movie dimension, with each film's special features serialized as a string."""
    return star.build_movie_dimension(FILMS.read(spark, data_dir))


def rental_dim_customer(
    spark: SparkSession, data_dir: str, load_date: date = date(2017, 7, 15)
) -> DataFrame:
    """Build the customer dimension for the given load date."""
    return star.build_customer_dimension(CUSTOMERS.read(spark, data_dir), load_date)


def revenue_cuboid_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` revenue cells by day of month, film rating and customer city."""
    return _build_day_rating_city_cube(spark, data_dir).top(k, desc("city"))


def revenue_slice(
    spark: SparkSession, data_dir: str, rating: str = "PG-13", k: int = 20
) -> DataFrame:
    """Slice the revenue cube on one film rating and return the top ``k`` cells."""
    return (
        _build_day_rating_city_cube(spark, data_dir)
        .slice("rating", rating)
        .top(k, desc("city"))
    )


def revenue_dice(
    spark: SparkSession,
    data_dir: str,
    ratings: Sequence[str] = ("PG", "PG-13"),
    cities: Sequence[str] = ("Quillhaven", "Ostrevane"),
    days: Sequence[int] = (1, 15, 30),
) -> DataFrame:
    """Return all revenue cube cells for the given ratings, cities and days of the month."""
    return (
        _build_day_rating_city_cube(spark, data_dir)
        .dice(rating=ratings, city=cities, day=days)
        .cells()
    )


def revenue_roll_up(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Roll up the revenue cube from city to country and return the top ``k`` cells."""
    by_country = _build_day_rating_city_cube(spark, data_dir).change_level(
        "city", "country"
    )
    return by_country.top(k, asc("country"))


def revenue_drill_down(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` revenue cells, grouped by customer district instead of city."""
    by_district = _build_day_rating_city_cube(spark, data_dir).change_level(
        "city", "district"
    )
    return by_district.top(k, asc("district"))


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue overall, by month, by customer country and by both."""
    cube = Cube(
        sales(RentalTables.in_folder(spark, data_dir)), ["month", "country"], "revenue"
    )
    return cube.grouping_sets([[], ["month"], ["country"], ["month", "country"]])


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and store country, with all subtotals."""
    return _revenue_by_month_and_store_country(
        sales(RentalTables.in_folder(spark, data_dir))
    )


def revenue_cube_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and aggregate its revenue by month and store country with subtotals."""
    warehouse = Warehouse.in_work_folder(spark, "rental_star")
    rental_star_build(spark, data_dir, warehouse)
    return _revenue_by_month_and_store_country(star.read_sales_from_star(warehouse))


def revenue_title_city_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a denormalized sales table and aggregate its revenue by title, month and city."""
    warehouse = warehouse or Warehouse.in_work_folder(spark, "rental_reports")
    report_table = revenue.denormalize_sales(
        warehouse, sales(RentalTables.in_folder(spark, data_dir))
    )
    return revenue.aggregate_by_title_month_city(report_table)


def revenue_film_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by film, paying customer and month, including title and city."""
    return revenue.aggregate_by_film_customer_month(
        RentalTables.in_folder(spark, data_dir)
    )


def top_grossing_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` films by revenue."""
    return revenue.get_top_titles(RentalTables.in_folder(spark, data_dir), k)


def top_grossing_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customer cities by revenue, combining cities with the same name."""
    return revenue.get_top_cities(RentalTables.in_folder(spark, data_dir), k)


def top_customer_districts(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` districts by number of customer addresses."""
    return most_frequent(CUSTOMERS.read(spark, data_dir), "district", "addresses", k)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per film category."""
    return revenue.aggregate_by_category(RentalTables.in_folder(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store, with its location and manager."""
    return revenue.aggregate_by_store(RentalTables.in_folder(spark, data_dir))


def payment_range_partitions(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = MonthRange.parse("2017-01..2017-06"),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return payments partitioned by month, quarantining rows outside ``months``."""
    output_dir = output_dir or new_work_path(spark, "payments")
    return partition_payments(PAYMENTS.read(spark, data_dir), months, output_dir).stored


def rental_contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and staff with their full name, address and store."""
    customers = accounts.customer_list(CUSTOMERS.read(spark, data_dir))
    return customers.unionByName(accounts.staff_list(STORES.read(spark, data_dir)))


def customer_balance(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2017, 6, 1)
) -> DataFrame:
    """Return each customer's outstanding balance as of the given timestamp."""
    return accounts.balances(RentalTables.in_folder(spark, data_dir), as_of)


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2017, 7, 15),
    min_purchases: int = 3,
    min_amount: Decimal = Decimal("15.00"),
) -> DataFrame:
    """Return reward-eligible customers. Also registers the ``last_day_of_month`` SQL function."""
    register_calendar_functions(spark)
    tables = RentalTables.in_folder(spark, data_dir)
    return accounts.find_reward_customers(
        tables, report_date, min_purchases, min_amount
    )


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's stock status and, if it is rented out, the customer who has it."""
    return stock.copy_status(RentalTables.in_folder(spark, data_dir))


def film_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-stock and rented copies per film and store. Also registers stock SQL functions."""
    tables = RentalTables.in_folder(spark, data_dir)
    register_stock_functions(spark, tables)
    return stock.count_stock_by_store(tables)


def film_copies_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock copies per film and store using the ``film_in_stock`` SQL table function."""
    tables = RentalTables.in_folder(spark, data_dir)
    register_stock_functions(spark, tables)
    # AQE can split a skewed film's partition in this join only if the pairs are materialized.
    film_store_pairs = stage(
        tables.inventory.select("film_id", "store_id").distinct(), "stocked"
    )
    sql = "SELECT * FROM {stocked} AS s, LATERAL film_in_stock(s.film_id, s.store_id)"
    return spark.sql(sql, stocked=film_store_pairs)


def film_cast_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and category, with the cast concatenated into a string."""
    return casts.build_cast_lists(FILMS.read(spark, data_dir))


def actor_film_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's films, grouped by category and concatenated into a string."""
    return casts.build_filmographies(FILMS.read(spark, data_dir))


def film_cast_normal_forms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write films and casts in third normal form and return the rejoined tables."""
    warehouse = warehouse or Warehouse.in_work_folder(spark, "film_casts")
    casts.normalize_casts(warehouse, FILMS.read(spark, data_dir))
    return casts.denormalize_casts(warehouse)


def film_fulltext_search(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("fate", "harbor"),
    index_dir: str | None = None,
) -> DataFrame:
    """Return films whose combined title and description contain every query word."""
    index = FilmSearchIndex(spark, index_dir or new_work_path(spark, "film_search"))
    index.index_terms(FILMS.read(spark, data_dir))
    return index.find(words)


def film_fulltext_stemmed(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("fate", "harbor"),
    index_dir: str | None = None,
) -> DataFrame:
    """Return films matching every query word by stem, so "harbor" also matches "harbors"."""
    index = FilmSearchIndex(spark, index_dir or new_work_path(spark, "film_search"))
    index.index_terms(FILMS.read(spark, data_dir))
    index.index_stems()
    return index.find_stemmed(words)


def _build_day_rating_city_cube(spark: SparkSession, data_dir: str) -> Cube:
    all_sales = sales(RentalTables.in_folder(spark, data_dir))
    return Cube(all_sales, ["day", "rating", "city"], "revenue")


def _revenue_by_month_and_store_country(all_sales: DataFrame) -> DataFrame:
    cube = Cube(all_sales, ["month", "store_country"], "revenue")
    return cube.subtotals().withColumnRenamed("store_country", "country")
