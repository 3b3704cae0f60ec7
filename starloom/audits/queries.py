"""Predefined audits over a data directory containing the music, rental and bike tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from starloom.bikes.tables import BIKE_TRIPS
from starloom.music.tables import LISTEN_LOG, SONG_CATALOG
from starloom.operators.frames import union_all
from starloom.operators.keys import find_orphan_keys, find_duplicate_keys
from starloom.operators.profiles import profile_columns, get_time_range
from starloom.rentals.tables import (
    CUSTOMERS,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    STORES,
)

# Valid source values for subscription level, film rating and release year.
LEVELS = ["free", "paid"]
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
RELEASE_YEARS = (1901, 2155)

DECLARED_KEYS = {
    SONG_CATALOG: ["song_id"],
    BIKE_TRIPS: ["trip_id"],
    PAYMENTS: ["payment_id"],
    LISTEN_LOG: ["session_id", "item_in_session"],
}
FOREIGN_KEYS = [
    (PAYMENTS, "rental_id", RENTALS),
    (PAYMENTS, "customer_id", CUSTOMERS),
    (RENTALS, "customer_id", CUSTOMERS),
    (RENTALS, "inventory_id", INVENTORY),
    (INVENTORY, "film_id", FILMS),
    (INVENTORY, "store_id", STORES),
]
TIME_COLUMNS = {
    PAYMENTS: "payment_date",
    RENTALS: "rental_date",
    INVENTORY: "last_update",
    FILMS: "last_update",
    CUSTOMERS: "last_update",
    STORES: "last_update",
}

# Columns that describe how a row was ingested and are not part of its payload.
_INGESTION_METADATA_COLUMNS = ["record_id", "line_id", "file_path"]


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate values of each declared key; ``versions`` is 1 for exact duplicate rows."""
    return union_all(
        find_duplicate_keys(
            table.read(spark, data_dir).drop(*_INGESTION_METADATA_COLUMNS), key
        ).select(
            lit(table.name).alias("table_name"),
            concat_ws(":", *key).alias("key_value"),
            "row_count",
            "versions",
        )
        for table, key in DECLARED_KEYS.items()
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values in the rental tables that have no matching parent row."""
    return union_all(
        find_orphan_keys(
            child.read(spark, data_dir), parent.read(spark, data_dir), [column]
        ).select(
            lit(f"{child.name}.{column}").alias("reference"),
            col(column).alias("missing_id"),
            "child_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def event_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event log column: counts, mean, standard deviation, min and max."""
    return profile_columns(
        LISTEN_LOG.read(spark, data_dir).drop(*_INGESTION_METADATA_COLUMNS)
    )


def rental_source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each rental table."""
    return union_all(
        get_time_range(table.read(spark, data_dir), time_col).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, time_col in TIME_COLUMNS.items()
    )
