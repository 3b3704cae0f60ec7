"""DuckDB reference queries that tests use to verify the results of the music queries."""

NUMERIC_USER = (
    "CASE WHEN regexp_full_match(user_id, '[0-9]{1,18}') THEN user_id::BIGINT END"
)
START_TIME = "epoch_ms(ts) AT TIME ZONE 'UTC'"

FIRST_MATCHES = """
    WITH songs AS (
        FROM song_catalog WHERE song_id IS NOT NULL
        QUALIFY record_id = min(record_id) OVER (PARTITION BY song_id)
    ), artists AS (
        FROM song_catalog WHERE artist_id IS NOT NULL
        QUALIFY record_id = min(record_id) OVER (PARTITION BY artist_id)
    ), named AS (
        SELECT s.record_id, s.song_id, s.artist_id, s.title, s.duration, a.artist_name
        FROM songs s JOIN artists a ON s.artist_id = a.artist_id
    )
    SELECT l.*, song_id, artist_id
    FROM listen_log l LEFT JOIN named ON song = title AND artist = artist_name AND length = duration
    WHERE page = 'NextSong' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY record_id) = 1
"""

PLAYS_PER_SONG = (
    f"SELECT song_id, count(*) AS plays FROM ({FIRST_MATCHES}) GROUP BY song_id"
)

DIM_TIME_OF_PLAYS = """
    SELECT t AT TIME ZONE 'UTC' AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
           week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year,
           (isodow(t) - 1)::INT AS weekday_mon0, dayofweek(t)::INT AS weekday_sun0,
           (dayofweek(t) + 1)::INT AS weekday_sun1
    FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong')
    WHERE t IS NOT NULL
"""

LAKE_SONGS = """
    SELECT DISTINCT song_id, title, artist_id, artist_name, year, duration FROM song_catalog
"""

# The three lake queries omit ``songplay_id`` because its values are arbitrary.
LAKE_PLAYS = f"""
    SELECT {START_TIME} AS start_time, user_id, level, song_id, artist_id, session_id, location,
           user_agent, year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month
    FROM listen_log JOIN ({LAKE_SONGS})
      ON song = title AND artist = artist_name AND length = duration
    WHERE page = 'NextSong'
"""

LAKE_PLAYS_WITH_SONGS = f"""
    SELECT start_time, s.* FROM ({LAKE_PLAYS}) p JOIN ({LAKE_SONGS}) s ON p.song_id = s.song_id
"""

LAKE_PLAYS_WITH_USERS = f"""
    WITH listeners AS (
        SELECT *, count(*) OVER (PARTITION BY user_id, level) AS versions
        FROM (SELECT DISTINCT user_id, level, first_name, last_name, gender
              FROM listen_log WHERE page = 'NextSong')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id, level
            ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST
        )
    )
    SELECT start_time, location, u.*
    FROM ({LAKE_PLAYS}) p JOIN listeners u
      ON p.user_id IS NOT DISTINCT FROM u.user_id AND p.level IS NOT DISTINCT FROM u.level
"""

_PLAYS_WITH_ARTIST = (
    f"SELECT * REPLACE ({NUMERIC_USER} AS user_id) FROM listen_log WHERE artist <> ''"
)

SESSION_ITEM_TABLE = f"""
    SELECT session_id, item_in_session, artist AS artist_name, song AS song_title,
           length AS song_length
    FROM ({_PLAYS_WITH_ARTIST}) WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY session_id, item_in_session)
"""

SESSION_PLAYLIST_TABLE = f"""
    SELECT user_id, session_id, item_in_session, artist AS artist_name, song AS song_title,
           first_name, last_name
    FROM ({_PLAYS_WITH_ARTIST})
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, session_id, item_in_session)
"""

SONG_LISTENERS_TABLE = f"""
    SELECT song AS song_title, user_id, first_name, last_name
    FROM ({_PLAYS_WITH_ARTIST}) WHERE song <> '' AND user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY song, user_id)
"""

SONG_TITLE_COUNTS = """
    SELECT song AS title, count(*) AS plays, lower(song) AS lower_title,
           (sum(count(*)) OVER (PARTITION BY lower(song)))::BIGINT AS plays_any_case
    FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song
"""

PLAYS_BY_HOUR = """
    SELECT hour(epoch_ms(ts))::INT AS hour, count(*) AS plays, avg(length) AS average_length
    FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

TOP_ARTISTS = """
    SELECT artist, count(*) AS plays, (rank() OVER (ORDER BY count(*) DESC))::INT AS place
    FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL
    GROUP BY artist QUALIFY place <= 20
"""

USER_LISTENING_TOTALS = """
    SELECT user_id, count(*) AS plays, sum(length) AS total_length
    FROM listen_log WHERE page = 'NextSong' GROUP BY user_id
"""

PAGES_ANONYMOUS_NEVER_SAW = """
    SELECT page FROM listen_log WHERE page IS NOT NULL
    EXCEPT SELECT page FROM listen_log WHERE user_id = ''
"""

_SEGMENTS = """
    SELECT {by}, count(DISTINCT user_id) AS users, count(*) AS events,
           avg(length) AS average_length, max(hour(epoch_ms(ts)))::INT AS latest_hour
    FROM listen_log WHERE user_id <> '' GROUP BY {by}
"""
LISTENER_SEGMENTS = _SEGMENTS.format(by="level, gender")
LISTENERS_BY_GENDER = _SEGMENTS.format(by="gender")

DOWNGRADE_PHASES = """
    SELECT line_id, user_id, ts, page, level,
           (page IS NOT DISTINCT FROM 'Submit Downgrade')::INT AS downgraded,
           count(*) FILTER (page = 'Submit Downgrade')
               OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS phase
    FROM listen_log WHERE session_id IS NOT NULL AND user_id <> ''
"""

RUNNING_PLAY_COUNT = """
    SELECT line_id, user_id, ts, page,
           count(*) FILTER (page = 'NextSong')
               OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST) AS plays_so_far
    FROM listen_log WHERE user_id <> ''
"""

HOME_VISIT_PERIODS = """
    SELECT line_id, user_id, ts, page,
           count(*) FILTER (page = 'Home')
               OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, line_id DESC) AS period
    FROM listen_log WHERE page IN ('NextSong', 'Home')
"""

SONGS_BETWEEN_HOME_VISITS = """
    WITH events AS (
        SELECT user_id, page, count(*) FILTER (page = 'Home')
                   OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS period
        FROM listen_log
    )
    SELECT count(*) AS periods, coalesce(sum(n), 0)::BIGINT AS plays, avg(n) AS average_plays
    FROM (SELECT count(*) AS n FROM events WHERE page = 'NextSong' GROUP BY user_id, period)
"""

LISTEN_SESSIONS_STREAM = f"""
    SELECT user_id, session_id, min({START_TIME}) AS started, max({START_TIME}) AS ended,
           count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
           first(level ORDER BY ts DESC, line_id DESC) AS last_level
    FROM listen_log WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
    GROUP BY user_id, session_id
"""

ARTIST_IDENTITY_GROUPS = """
    WITH RECURSIVE aliases AS (
        SELECT DISTINCT artist_id, nullif(artist_name, '') AS name
        FROM song_catalog WHERE artist_id IS NOT NULL
    ), reachable AS (
        SELECT artist_id, artist_id AS other FROM aliases
        UNION
        SELECT r.artist_id, b.artist_id
        FROM reachable r JOIN aliases a ON r.other = a.artist_id JOIN aliases b ON a.name = b.name
    )
    SELECT artist_id, min(other) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY artist_id
"""

USER_FUNCTION_COLUMNS = """
    SELECT line_id, 'X_' || artist || '_X' AS marked_artist, hour(epoch_ms(ts))::INT AS hour,
           if(contains(location, ', '), regexp_extract(location, '(?s)^(.*), ', 1), location)
               AS place,
           if(contains(location, ', '), regexp_extract(location, '(?s)^.*, (.*)', 1), NULL) AS area,
           lower(song) AS lower_song
    FROM listen_log
"""


def build_raw_records_sql(
    table: str, texts: str, whole_numbers: str, doubles: str = ""
) -> str:
    """Build SQL that parses raw JSON lines into ``is_object`` and text, integer and double fields."""

    def last_value(name: str) -> str:
        return f"vals[len(names) + 1 - list_position(list_reverse(names), '{name}')] ->> '$'"

    def numeric_value(name: str) -> str:
        pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
        return f"if(regexp_full_match({last_value(name)}, '{pattern}'), {last_value(name)}, NULL)"

    columns = [f"({last_value(name)}) AS {name}" for name in texts.split()]
    columns += [f"{numeric_value(name)}::DOUBLE AS {name}" for name in doubles.split()]
    cast_failure_flags = []
    for name in whole_numbers.split():
        decimal_expr = f"try_cast({numeric_value(name)} AS DECIMAL(38, 18))"
        columns.append(f"try_cast(trunc({decimal_expr}) AS BIGINT) AS {name}")
        cast_failure_flags.append(
            f"(({last_value(name)}) IS NOT NULL AND {name} IS NULL)::INT"
        )
    return f"""(
        SELECT file_path, line_no, line, j IS NOT NULL AS is_object, {", ".join(columns)},
               {" + ".join(cast_failure_flags)} AS misfits
        FROM (
            SELECT *, if(json_type(try_cast(line AS JSON)) = 'OBJECT', line, NULL)::JSON AS j,
                   json_keys(j) AS names, j -> '$.*' AS vals
            FROM {table}
        )
    )"""


JSON_TABLE_STAGING = """
    SELECT file_path, line_no, num_songs, artist_id, artist_name, artist_latitude, artist_longitude,
           artist_location, song_id, title, duration, year, if(is_object, misfits, NULL) AS misfits,
           if(is_object, NULL, line) AS rejected_line
    FROM """ + build_raw_records_sql(
    "raw_song_lines",
    texts="artist_id artist_name artist_location song_id title",
    whole_numbers="num_songs artist_latitude artist_longitude duration year",
)
