"""DuckDB reference queries that the tests use as the expected result of each audit."""

_UNION = " UNION ALL "

_VIOLATION_RULES = [
    ("null_ts", "listen_log", "ts IS NULL"),
    ("null_user_id", "listen_log", "user_id IS NULL"),
    ("bad_level", "listen_log", "level NOT IN ('free', 'paid')"),
    ("long_gender", "listen_log", "length(gender) > 1"),
    ("long_song", "listen_log", "length(song) > 256"),
    ("null_song_id", "song_catalog", "song_id IS NULL"),
    ("null_artist_id", "song_catalog", "artist_id IS NULL"),
    ("long_artist_name", "song_catalog", "length(artist_name) > 512"),
    ("bad_rating", "film_titles", "rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')"),
    ("bad_release_year", "film_titles", "release_year NOT BETWEEN 1901 AND 2155"),
]
_VIOLATION_COUNTS_SQL = _UNION.join(
    f"SELECT '{name}', count(*), 0 FROM {table} WHERE {predicate}"
    for name, table, predicate in _VIOLATION_RULES
)

STAGING_QUALITY_CHECKS = f"""
    SELECT *, observed = expected AS passed FROM (
        SELECT 'log_has_rows' AS check_name, sign(count(*))::BIGINT AS observed,
               1::BIGINT AS expected FROM listen_log
        UNION ALL SELECT 'catalog_has_rows', sign(count(*)), 1 FROM song_catalog
        UNION ALL {_VIOLATION_COUNTS_SQL}
    )
"""

DUPLICATE_KEY_REPORT = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, ({key})::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS versions
    FROM (SELECT {columns} FROM {table}) t WHERE key_value IS NOT NULL
    GROUP BY key_value HAVING row_count > 1
    """
    for table, key, columns in [
        ("song_catalog", "song_id", "* EXCLUDE (record_id)"),
        ("bike_trips", "trip_id", "*"),
        ("film_payments", "payment_id", "*"),
        (
            "listen_log",
            "session_id || ':' || item_in_session",
            "* EXCLUDE (line_id, file_path)",
        ),
    ]
)

ORPHAN_KEY_REPORT = _UNION.join(
    f"""
    SELECT '{child}.{column}' AS reference, {column} AS missing_id, count(*) AS child_rows
    FROM {child} WHERE {column} NOT IN (SELECT {column} FROM {parent}) GROUP BY {column}
    """
    for child, column, parent in [
        ("film_payments", "rental_id", "film_rentals"),
        ("film_payments", "customer_id", "film_customers"),
        ("film_rentals", "customer_id", "film_customers"),
        ("film_rentals", "inventory_id", "film_inventory"),
        ("film_inventory", "film_id", "film_titles"),
        ("film_inventory", "store_id", "film_stores"),
    ]
)

_NUMERIC_FIELDS = "item_in_session length registration session_id status ts".split()
_TEXT_FIELDS = """
    artist auth first_name gender last_name level location method page song user_agent user_id
""".split()

EVENT_COLUMN_SUMMARY = _UNION.join(f"""
    SELECT '{name}' AS column_name, count({name}) AS filled, count(*) - filled AS nulls,
           avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_number, max(x) AS max_number,
           min(s) AS min_text, max(s) AS max_text
    FROM (SELECT {name}, {name if name in _NUMERIC_FIELDS else "NULL"}::DOUBLE AS x,
                 {name if name in _TEXT_FIELDS else "NULL"}::VARCHAR AS s FROM listen_log)
    """ for name in _NUMERIC_FIELDS + _TEXT_FIELDS)

RENTAL_SOURCE_OVERVIEW = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, min({time_col}) AS earliest,
           max({time_col}) AS latest FROM {table}
    """
    for table, time_col in [
        ("film_payments", "payment_date"),
        ("film_rentals", "rental_date"),
        ("film_inventory", "last_update"),
        ("film_titles", "last_update"),
        ("film_customers", "last_update"),
        ("film_stores", "last_update"),
    ]
)
