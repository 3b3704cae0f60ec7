"""Trip and station schemas. The source allows duplicate ``trip_id`` values, and all are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.sources.lookup_files import parse_csv_records
from starloom.sources.tables import InputTable
from starloom.storage.warehouse import Table

BIKE_TRIPS = InputTable(
    "bike_trips",
    """
    trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid bigint,
    tripduration decimal(16,2), from_station_id bigint, from_station_name string,
    to_station_id bigint, to_station_name string, usertype string, gender string, birthyear int
    """,
)
STATIONS_FILE = "csv/stations.csv"

TRIPS = Table("trips", BIKE_TRIPS.columns)
STATIONS = Table(
    "stations",
    """
    id bigint, name string, city string, latitude decimal(9,6), longitude decimal(9,6),
    dpcapacity int, online_date timestamp_ntz
    """,
)


def parse_stations(lookup_lines: DataFrame) -> DataFrame:
    """Parse station records from the raw lines of the stations CSV file."""
    return parse_csv_records(lookup_lines, STATIONS_FILE, STATIONS.columns).drop(
        "line_no"
    )
