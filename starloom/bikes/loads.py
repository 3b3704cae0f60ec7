"""Ingestion jobs for the bike-share CSV files: full loads with their reports, and the backfill.

Large trip files are split across tasks. Set ``multiline`` only if values may contain line breaks,
because it makes files unsplittable, so each is read by a single task.
"""

from __future__ import annotations

import logging
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    nullif,
    raise_error,
    when,
    year,
)

from starloom.bikes.tables import STATIONS, TRIPS
from starloom.bikes.traffic import station_traffic
from starloom.functions.times import format_month
from starloom.months import MonthRange
from starloom.operators.checks import require_rows
from starloom.session import run_concurrently
from starloom.sources.csv_files import CsvFormat
from starloom.steps import calculate_facts, load_csv_checked
from starloom.storage.files import Folder
from starloom.storage.lake import read_table, replace_partitions
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_trips_csv_format(multiline: bool) -> CsvFormat:
    """Return the CSV format for trip files."""
    return CsvFormat(keep_empty=True, multiline=multiline)


def rebuild_station_traffic(
    warehouse: Warehouse, trips_csv: str, stations_csv: str, multiline: bool = False
) -> DataFrame:
    """Reload and validate trips and stations, then overwrite and return ``station_traffic``."""
    warehouse.create([TRIPS, STATIONS])
    trips, _ = run_concurrently(
        warehouse.spark,
        lambda: load_csv_checked(
            warehouse, TRIPS, trips_csv, get_trips_csv_format(multiline)
        ),
        lambda: load_csv_checked(warehouse, STATIONS, stations_csv),
    )
    return warehouse.replace("station_traffic", station_traffic(trips))


def rebuild_duration_facts(
    warehouse: Warehouse, trips_csv: str, multiline: bool = False
) -> DataFrame:
    """Reload and validate trips, then rebuild and return max, min and mean duration per bike."""
    load_csv_checked(warehouse, TRIPS, trips_csv, get_trips_csv_format(multiline))
    return calculate_facts(
        warehouse, TRIPS.name, "trip_facts", "tripduration", "bikeid"
    )


def backfill_trips(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    months: MonthRange,
    folder_template: str = "year={year}/month={month}",
    multiline: bool = False,
) -> DataFrame:
    """Overwrite monthly trip partitions from their source folders and return the full table.

    All months load in one parallel job, and an interrupted run is safe to retry. The load fails if
    a trip is not in the folder of its start month, because reruns would drop or duplicate it. It
    also fails if ``source_dir`` is missing. A month with no folder is logged and left unchanged.
    """
    source = Folder(spark, source_dir).require()
    expected = {
        str(m): folder_template.format(year=m.year, month=m.month) for m in months
    }
    folders = {
        month: folder for month, folder in expected.items() if source.exists(folder)
    }
    if missing := [
        folder for month, folder in expected.items() if month not in folders
    ]:
        logger.warning("%s has no folder %s", source_dir, ", ".join(missing))
    paths = [f"{source_dir}/{folder}" for folder in folders.values()]
    trips = (
        get_trips_csv_format(multiline)
        .read(spark, paths, TRIPS.columns)
        .withColumns(
            {
                "usertype": nullif("usertype", lit("")),
                "gender": nullif("gender", lit("")),
                "year": year(_validated_start_time(folders)),
                "month": F.month("start_time"),
            }
        )
    )

    def should_replace(partition: dict[str, str]) -> bool:
        return f"{partition['year']:0>4}-{partition['month']:0>2}" in folders

    replace_partitions(trips, table_dir, ["year", "month"], should_replace)
    all_trips = read_table(spark, table_dir, trips.schema)
    require_rows(TRIPS.name, all_trips)
    return all_trips


def _validated_start_time(folders: dict[str, str]) -> Column:
    entries = chain.from_iterable(
        (month, f"/{folder}/") for month, folder in folders.items()
    )
    folder_by_month = create_map(*map(lit, entries)).cast("map<string, string>")
    expected_folder = folder_by_month[format_month(col("start_time"))]
    path = col("_metadata.file_path")
    mismatch_error = raise_error(
        concat(lit("a trip of another month is filed in "), path)
    )
    return when(path.contains(expected_folder), col("start_time")).otherwise(
        mismatch_error
    )
