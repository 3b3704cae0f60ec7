"""Rider, bike and city tables derived from the loaded trips and stations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starloom.operators.frames import union_all
from starloom.session import run_concurrently
from starloom.storage.warehouse import Warehouse

LAST_OLDER_YEAR = 1945
FIRST_YOUNGER_YEAR = 2001


def cohort_rules() -> dict[str, Column]:
    """Return the filter condition for each cohort. A birth year of 0 means unknown."""
    year = col("birthyear")
    return {
        "older": year.between(1, LAST_OLDER_YEAR),
        "younger": year >= FIRST_YOUNGER_YEAR,
    }


def lifetime_rides(trips: DataFrame) -> DataFrame:
    """Count trips per bike."""
    return trips.groupBy("bikeid").agg(count("bikeid").alias("rides"))


def count_stations_per_city(stations: DataFrame) -> DataFrame:
    """Count stations per city. Stations with a null city form a single group."""
    return stations.groupBy("city").agg(count("*").alias("stations"))


def rebuild_rider_tables(
    warehouse: Warehouse, trips: DataFrame, stations: DataFrame
) -> None:
    """Overwrite ``older_riders``, ``younger_riders``, ``lifetime_rides`` and the station counts."""
    tables = {
        **{
            f"{cohort}_riders": trips.filter(rule)
            for cohort, rule in cohort_rules().items()
        },
        "lifetime_rides": lifetime_rides(trips),
        "city_station_counts": count_stations_per_city(stations),
    }
    warehouse.create()
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.replace, *table) for table in tables.items()],
    )


def cohort_summary(warehouse: Warehouse) -> DataFrame:
    """Count stored trips per cohort and birth year, flagging the earliest and latest years."""
    trip_counts = (
        union_all(
            warehouse.read(f"{cohort}_riders").select(
                lit(cohort).alias("cohort"), "birthyear"
            )
            for cohort in cohort_rules()
        )
        .groupBy("cohort", "birthyear")
        .agg(count("*").alias("trips"))
    )
    window = Window.partitionBy("cohort")
    extreme_year = when(
        col("cohort") == "older", F.min("birthyear").over(window)
    ).otherwise(F.max("birthyear").over(window))
    return trip_counts.withColumn("is_extreme", col("birthyear") == extreme_year)
