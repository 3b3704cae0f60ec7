"""Station and origin-destination traffic. Trips are pre-aggregated map-side before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    stack,
    when,
)

from starloom.functions.times import month_start
from starloom.months import MonthRange
from starloom.storage.lake import make_month_predicate, read_table, replace_partitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def station_traffic(trips: DataFrame, *period_cols: str) -> DataFrame:
    """Count departures and arrivals by station and ``period_cols``, keeping groups that have both.

    A renamed station gets one row per ``from_station_name``, each with the station's full counts.
    """
    departure = [lit(True), col("from_station_id"), col("from_station_name")]
    arrival = [lit(False), col("to_station_id"), lit(None)]
    event_cols = ["departs", "station_id", "station_name"]
    events = trips.select(
        *period_cols, stack(lit(2), *departure, *arrival).alias(*event_cols)
    )
    counts = events.groupBy(*period_cols, *event_cols).count()

    station_window = Window.partitionBy(*period_cols, "station_id")
    is_departure = col("departs")
    totals = counts.withColumns(
        {
            "num_departures": F.sum(when(is_departure, col("count"))).over(
                station_window
            ),
            "num_arrivals": F.sum(when(~is_departure, col("count"))).over(
                station_window
            ),
        }
    )
    return totals.filter(is_departure & col("num_arrivals").isNotNull()).drop(
        "departs", "count"
    )


def write_monthly_traffic(
    trips: DataFrame, table_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Overwrite the traffic partitions for ``months`` (default: all) and return the full report.

    A trip's departure and arrival are both attributed to the month of its ``end_time``.
    """
    if months:
        trips = trips.filter(months.covers(col("end_time")))
    trips_with_month = trips.withColumn("month_start", month_start(col("end_time")))
    report = station_traffic(trips_with_month, "month_start")
    replace_partitions(
        report, table_dir, ["month_start"], make_month_predicate("month_start", months)
    )
    return read_table(trips.sparkSession, table_dir, report.schema)


def build_origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Build a sparse origin-destination matrix with forward and reverse trip counts per pair.

    ``return_trips`` is 0 when there are no reverse trips, so the difference is the net bike flow.
    """
    pair_cols = ["from_station_id", "to_station_id"]
    counts = trips.groupBy(*pair_cols).agg(count("*").alias("trips"))
    pair_sum = F.sum("trips").over(
        Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    )
    is_round_trip = col("from_station_id") == col("to_station_id")
    return_trips = when(is_round_trip, col("trips")).otherwise(pair_sum - col("trips"))
    return counts.withColumn("return_trips", return_trips)


def estimate_duration_quantiles(
    trips: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Count trips and estimate duration quantiles per departure station using mergeable sketches.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``.
    """
    sketch = percentile_approx(
        "tripduration", list(QUANTILES.values()), round(1 / rank_error)
    )
    stats = trips.groupBy("from_station_id").agg(
        count("*").alias("trips"), sketch.alias("q")
    )
    quantile_cols = [
        col("q")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return stats.select("from_station_id", "trips", *quantile_cols)
