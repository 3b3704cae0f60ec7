"""Predefined queries over a data directory containing ``bike_trips`` and ``lookup_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.bikes import riders, traffic
from starloom.bikes.tables import BIKE_TRIPS, parse_stations
from starloom.months import MonthRange
from starloom.sources.lookup_files import LOOKUP_LINES
from starloom.storage.warehouse import Warehouse
from starloom.storage.work import new_work_path


def bike_monthly_traffic(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    months: MonthRange | None = None,
) -> DataFrame:
    """Write and return monthly station traffic. Pass ``months`` to recompute only those months."""
    table_dir = table_dir or new_work_path(spark, "monthly_traffic")
    return traffic.write_monthly_traffic(
        BIKE_TRIPS.read(spark, data_dir), table_dir, months
    )


def bike_rider_cohorts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the rider tables and count trips per birth year for the older and younger cohorts."""
    warehouse = warehouse or Warehouse.in_work_folder(spark, "riders")
    stations = parse_stations(LOOKUP_LINES.read(spark, data_dir))
    riders.rebuild_rider_tables(warehouse, BIKE_TRIPS.read(spark, data_dir), stations)
    return riders.cohort_summary(warehouse)


def bike_lifetime_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of rides per bike."""
    return riders.lifetime_rides(BIKE_TRIPS.read(spark, data_dir))


def bike_ridden_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward and reverse trip counts for each observed origin-destination pair."""
    return traffic.build_origin_destination_matrix(BIKE_TRIPS.read(spark, data_dir))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 trip duration per departure station."""
    return traffic.estimate_duration_quantiles(BIKE_TRIPS.read(spark, data_dir))
