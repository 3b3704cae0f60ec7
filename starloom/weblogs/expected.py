"""DuckDB reference SQL that the tests use to verify each web log query's results."""

# Patterns for a Common Log Format line and for a well-formed timestamp with its UTC offset.
_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
)
_TIME_AND_OFFSET = r"\d\d/\w{3}/\d{4}(:\d\d){3} .((0\d|1[0-7])[0-5]\d|1800)"

ACCESS_LOG_PARSE = rf"""
    WITH matched AS (
        SELECT file_path, line_no, regexp_matches(line, '{_PATTERN}') AS is_valid,
               if(is_valid, regexp_extract(line, '{_PATTERN}',
                   ['host', 'identd', 'who', 'stamp', 'method', 'path', 'protocol', 'code', 'size']
               ), NULL) AS g
        FROM access_lines
    )
    SELECT file_path, line_no, is_valid, g.host, g.identd AS client_identd, g.who AS user_id,
           g.stamp AS date_time, g.method, g.path AS endpoint, g.protocol,
           g.code::INT AS response_code,
           CASE WHEN g.size = '-' THEN 0
                WHEN regexp_full_match(g.size, '\d{{1,18}}') THEN try_cast(g.size AS BIGINT)
           END AS content_size,
           if(regexp_full_match(g.stamp, '{_TIME_AND_OFFSET}'),
              try_strptime(g.stamp[:20], '%d/%b/%Y:%H:%M:%S'), NULL) AS local_time,
           (local_time - to_minutes(if(g.stamp[-5] = '-', -1, 1)
                * (60 * g.stamp[-4:-3]::INT + g.stamp[-2:]::INT))) AT TIME ZONE 'UTC' AS utc_time
    FROM matched
"""

_REQUESTS = f"(FROM ({ACCESS_LOG_PARSE}) WHERE is_valid)"

ACCESS_TOP_HOSTS_ENDPOINTS = f"""
    (SELECT 'host' AS kind, host AS name, count(*) AS requests FROM {_REQUESTS}
     GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL
    (SELECT 'endpoint', endpoint, count(*) FROM {_REQUESTS}
     GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
"""

ACCESS_LARGEST_RESPONSES = f"""
    SELECT file_path, line_no, endpoint, content_size FROM {_REQUESTS}
    WHERE content_size IS NOT NULL ORDER BY content_size DESC, file_path, line_no LIMIT 10
"""

ACCESS_TRAFFIC_STREAM = f"""
    SELECT date_trunc('hour', utc_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           response_code, count(*) AS requests,
           try_cast(coalesce(sum(content_size), 0) AS BIGINT) AS total_bytes
    FROM {_REQUESTS} WHERE utc_time IS NOT NULL GROUP BY ALL
"""
