"""Denormalize a fully normalized rental database into the six tables that the rental jobs read."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from starloom.operators.joins import Dimension, JoinType, join_star, lookup
from starloom.rentals.star import build_star, read_sales_with_dimensions
from starloom.rentals.tables import (
    ADDRESS_COLUMNS,
    CUSTOMERS,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    STORES,
    RentalTables,
)
from starloom.storage.warehouse import Warehouse

Source = Callable[[str], DataFrame]


def denormalize_tables(source: Source, with_lists: bool = True) -> RentalTables:
    """Build the rental tables from ``source``, a table reader such as ``spark.table``.

    Source tables are read by name, and only when a job needs them: ``payment``, ``rental``,
    ``inventory``, ``film``, ``language``, ``category``, ``film_category``, ``actor``,
    ``film_actor``, ``customer``, ``store``, ``staff``, ``address``, ``city`` and ``country``.
    If ``with_lists`` is false, film categories and actors are null and their four source tables
    are not required.
    """
    loaders = {
        PAYMENTS: lambda: source("payment"),
        RENTALS: lambda: source("rental"),
        INVENTORY: lambda: source("inventory"),
        FILMS: lambda: _films(source, with_lists),
        CUSTOMERS: lambda: _with_address(source, "customer"),
        STORES: lambda: _denormalize_stores(source),
    }
    return RentalTables(lambda table: table.conform(loaders[table]()))


def build_star_from_normalized(
    warehouse: Warehouse, source_dir: str, load_date: date
) -> DataFrame:
    """Rebuild the star schema from normalized tables and return sales joined to their dimensions.

    The tables listed in :func:`denormalize_tables` are read from ``<source_dir>/<table>.parquet``.
    """

    def read_source_table(table_name: str) -> DataFrame:
        return warehouse.spark.read.parquet(f"{source_dir}/{table_name}.parquet")

    build_star(
        warehouse,
        denormalize_tables(cache(read_source_table), with_lists=False),
        load_date,
    )
    return read_sales_with_dimensions(warehouse)


def _with_address(
    source: Source, table_name: str, how: JoinType = "inner"
) -> DataFrame:
    countries = source("country").select("country_id", "country")
    cities = lookup(source("city"), countries, ["country_id"]).select(
        "city_id", "city", "country"
    )
    addresses = lookup(source("address"), cities, ["city_id"])
    address_details = addresses.select("address_id", *ADDRESS_COLUMNS, "phone")
    return lookup(source(table_name), address_details, ["address_id"], how)


def _denormalize_stores(source: Source) -> DataFrame:
    manager_struct = struct(*STORES.schema["manager"].dataType.names).alias("manager")
    managers = _with_address(source, "staff", "left").select(
        col("staff_id").alias("manager_staff_id"), manager_struct
    )
    return lookup(
        _with_address(source, "store"), managers, ["manager_staff_id"], "left"
    )


def _films(source: Source, with_lists: bool) -> DataFrame:
    def read_languages(join_key: str, alias: str) -> DataFrame:
        return source("language").select("language_id", "name").toDF(join_key, alias)

    def build_array_dimension(
        table_name: str, element: Column, alias: str
    ) -> Dimension:
        bridge = lookup(
            source(f"film_{table_name}"), source(table_name), [f"{table_name}_id"]
        )
        arrays = bridge.groupBy("film_id").agg(
            sort_array(collect_list(element)).alias(alias)
        )
        return Dimension(arrays, ["film_id"], "left")

    original_key = "original_language_id"
    films = join_star(
        source("film"),
        Dimension(read_languages("language_id", "film_language"), ["language_id"]),
        Dimension(
            read_languages(original_key, "original_language"), [original_key], "left"
        ),
    )
    if not with_lists:
        return films.withColumns({"categories": lit(None), "actors": lit(None)})
    return join_star(
        films,
        build_array_dimension("category", col("name"), "categories"),
        build_array_dimension(
            "actor", struct("actor_id", "first_name", "last_name"), "actors"
        ),
    )
