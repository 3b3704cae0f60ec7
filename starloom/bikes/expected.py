"""DuckDB reference queries that the tests use as the expected result of each bike query."""

BIKE_MONTHLY_TRAFFIC = """
    WITH trips AS (SELECT *, date_trunc('month', end_time)::DATE AS month_start FROM bike_trips)
    SELECT month_start, station_id, station_name, num_departures, num_arrivals
    FROM (SELECT DISTINCT month_start, from_station_id AS station_id,
                          from_station_name AS station_name FROM trips)
    JOIN (SELECT month_start, from_station_id AS station_id, count(*) AS num_departures
          FROM trips GROUP BY ALL) USING (month_start, station_id)
    JOIN (SELECT month_start, to_station_id AS station_id, count(*) AS num_arrivals
          FROM trips GROUP BY ALL) USING (month_start, station_id)
"""

BIKE_RIDER_COHORTS = """
    SELECT if(birthyear > 2000, 'younger', 'older') AS cohort, birthyear, count(*) AS trips,
           birthyear = if(birthyear > 2000, max(birthyear) OVER (), min(birthyear) OVER ())
               AS is_extreme
    FROM bike_trips WHERE birthyear BETWEEN 1 AND 1945 OR birthyear > 2000 GROUP BY birthyear
"""

BIKE_LIFETIME_RIDES = "SELECT bikeid, count(*) AS rides FROM bike_trips GROUP BY bikeid"

BIKE_RIDDEN_PAIRS = """
    SELECT from_station_id, to_station_id, count(*) AS trips,
           (SELECT count(*) FROM bike_trips b
            WHERE b.from_station_id = t.to_station_id AND b.to_station_id = t.from_station_id
           ) AS return_trips
    FROM bike_trips t GROUP BY from_station_id, to_station_id
"""
