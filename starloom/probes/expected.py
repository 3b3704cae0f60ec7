"""DuckDB SQL that states what each measurement query returns. The tests compare the two."""

from starloom.probes.keys import TEST_TYPES
from starloom.probes.lake import INDICATORS


def _json_objects_sql(table: str) -> str:
    valid = "if(json_valid(line), line, NULL)::JSON"
    return f"(SELECT *, if(json_type({valid}) = 'OBJECT', {valid}, NULL) AS j FROM {table})"


def _time(text: str) -> str:
    return rf"""if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
                   try_strptime({text}, '%Y-%m-%d %H:%M:%S'), NULL)"""


def _csv_records_sql(file_path: str, names: list[str], key: str) -> str:
    fields = ", ".join(
        f"""nullif(if(f[{i}][1] = '"', replace(f[{i}][2:-2], '""', '"'), f[{i}]), '') AS {name}"""
        for i, name in enumerate(names, 1)
    )
    return f"""(
        SELECT {fields}
        FROM (SELECT line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
              FROM lookup_lines WHERE file_path = '{file_path}' AND line_no > 1)
        QUALIFY line_no = min(line_no) OVER (PARTITION BY {key})
    )"""


_REPORT_KEY_PATTERN = (
    r"^jsonl/\d{4}-\d\d-\d\d/[^-/]+-[^-/]+-[^-/]+-([^-/]+)-[^-/]+\.json$"
)
_REPORT_LINES = f"""(
    SELECT *, regexp_extract(object_key, '{_REPORT_KEY_PATTERN}', 1) AS test_type,
           object_key[7:13] AS month
    FROM probe_lines
    WHERE test_type IN
        ('http_requests', 'meek_fronted_requests_test', 'psiphon', 'tor', 'vanilla_tor')
)"""
_TESTS = f"""(
    SELECT object_key, line_no, test_type, month, j ->> 'id' AS id,
           {_time("(j ->> 'measurement_start_time')")} AS measured,
           {_time("(j ->> 'test_start_time')")} AS started,
           j ->> 'probe_cc' AS probe_cc, j ->> 'probe_asn' AS probe_asn,
           j ->> 'report_id' AS report_id
    FROM {_json_objects_sql(_REPORT_LINES)} WHERE measured IS NOT NULL AND started IS NOT NULL
)"""
_COUNTRY_FIELDS = ["country", "alpha_2", "alpha_3"]

PROBE_KEY_MANIFEST = (
    f"SELECT DISTINCT object_key, test_type, month FROM {_REPORT_LINES}"
)

PROBE_KEY_COUNTS_BY_DATE = """
    SELECT d::DATE AS upload_date, count(DISTINCT object_key) AS key_count
    FROM generate_series(DATE '2013-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS dates(d)
    LEFT JOIN probe_lines ON object_key[:17] = strftime(d, 'jsonl/%Y-%m-%d/')
    WHERE day(d) IN (5, 15, 25) GROUP BY d
"""

PROBE_MONTHLY_VOLUME = f"""
    SELECT test_type, month, count(DISTINCT object_key) AS objects, count(*) AS lines
    FROM {_REPORT_LINES} GROUP BY ALL
"""

PROBE_MEASUREMENT_STAR = f"""
    SELECT object_key, line_no, test_type, month, id,
           measured AT TIME ZONE 'UTC' AS measurement_start_time,
           started AT TIME ZONE 'UTC' AS test_start_time, probe_cc, probe_asn, report_id
    FROM {_TESTS}
"""

PROBE_START_TIME_DIM = f"""
    SELECT DISTINCT test_type, upload_month, t AT TIME ZONE 'UTC' AS start_time,
           hour(t)::INT AS hour, day(t)::INT AS day, (dayofweek(t) + 1)::INT AS weekday,
           week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year
    FROM (SELECT test_type, month AS upload_month, unnest([measured, started]) AS t FROM {_TESTS})
"""

PROBE_DAILY_STREAM = f"""
    SELECT id, object_key, test_type, measured AT TIME ZONE 'UTC' AS measurement_start_time,
           probe_cc, probe_asn, report_id
    FROM {_TESTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_key, line_no) = 1
"""

PROBE_NESTED_REQUESTS = f"""
    SELECT object_key, line_no, position, j ->> 'id' AS id,
           j ->> '$.test_keys.failure' AS failure, request ->> 'url' AS url,
           if(json_type(request, '$.code') IN ('BIGINT', 'UBIGINT'),
              try_cast(request ->> 'code' AS BIGINT), NULL) AS code
    FROM (
        SELECT *, unnest(requests) AS request, generate_subscripts(requests, 1)::INT AS position
        FROM (SELECT *, j -> '$.test_keys.requests[*]' AS requests FROM {_json_objects_sql("probe_lines")})
    )
"""

PROBE_SCHEMA_CHECK = f"""
    SELECT object_key, line_no, 'line' AS field, 'not_object' AS problem
    FROM {_json_objects_sql("probe_lines")} WHERE j IS NULL
    UNION ALL
    SELECT object_key, line_no, field,
           CASE WHEN (j ->> field) IS NULL THEN 'missing'
                WHEN json_type(j -> field) <> 'VARCHAR' THEN 'wrong_type'
                WHEN field LIKE '%time' AND {_time("(j ->> field)")} IS NULL THEN 'bad_time'
           END AS problem
    FROM (
        SELECT *, unnest(['id', 'measurement_start_time', 'test_start_time', 'probe_cc',
                          'probe_asn', 'report_id', 'report_filename']) AS field
        FROM {_json_objects_sql("probe_lines")} WHERE j IS NOT NULL
    ) WHERE problem IS NOT NULL
"""

PROBE_SCHEMA_DISCOVERY = f"""
    SELECT field,
           CASE WHEN bool_and(sort IN ('BIGINT', 'UBIGINT')) THEN 'integer'
                WHEN bool_and(sort IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
                WHEN min(sort) = max(sort) AND min(sort) <> 'VARCHAR' THEN lower(min(sort))
                ELSE 'text' END AS kind,
           count(sort) AS filled_lines
    FROM (
        SELECT field, nullif(json_type(j, '/' || field), 'NULL') AS sort
        FROM (SELECT j, unnest(json_keys(j)) AS field FROM {_json_objects_sql("probe_lines")})
    ) GROUP BY field
"""

INDICATOR_TABLES_LOAD = f"""
    SELECT file_path[12:-6] AS indicator, j ->> 'iso_code_3' AS iso_code_3,
           try_cast(j ->> 'year' AS INT) AS year,
           if(json_type(j -> 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              (j ->> 'value')::DOUBLE, NULL) AS value
    FROM {_json_objects_sql("lookup_lines")}
    WHERE regexp_full_match(file_path, 'indicators/[^/]+[.]json') AND iso_code_3 <> ''
      AND json_type(j -> 'iso_code_3') = 'VARCHAR'
      AND json_type(j -> 'year') IN ('BIGINT', 'UBIGINT')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY indicator, iso_code_3, year)
"""

PROBE_TESTS_BY_NETWORK = f"""
    WITH countries AS {_csv_records_sql("csv/country_codes.csv", _COUNTRY_FIELDS, "alpha_2")},
         networks AS {_csv_records_sql("csv/asn.csv", ["asn", "network", "home"], "asn")}
    SELECT test_type, probe_cc, probe_asn, c.country, network, h.country AS network_country,
           count(*) AS tests
    FROM {_TESTS} JOIN countries c ON probe_cc = c.alpha_2
    LEFT JOIN networks ON probe_asn = asn LEFT JOIN countries h ON home = h.alpha_2 GROUP BY ALL
"""

_COUNTRY_STATS = f"""
    WITH countries AS {_csv_records_sql("csv/country_codes.csv", _COUNTRY_FIELDS, "alpha_3")},
    people AS (
        SELECT iso_code_3 AS alpha_3, year, value AS population FROM ({INDICATOR_TABLES_LOAD})
        WHERE indicator = 'SP.POP.TOTL' AND value IS NOT NULL
    ), counts AS (
        SELECT probe_cc AS alpha_2, year(measured)::INT AS year, count(*) AS n FROM {_TESTS}
        WHERE test_type = 'http_requests' GROUP BY ALL
    ), years AS (SELECT range::INT AS year FROM range(2014, 2020))
"""

TESTS_VS_POPULATION = f"""
    {_COUNTRY_STATS}
    SELECT alpha_3 AS iso_code_3, year, country, population, coalesce(n, 0) AS tests
    FROM (
        FROM years, (SELECT countries.* FROM countries JOIN people USING (alpha_3)
                     WHERE people.year = 2019 ORDER BY population DESC, alpha_3 LIMIT 10)
    ) LEFT JOIN people USING (alpha_3, year) LEFT JOIN counts USING (alpha_2, year)
"""

POPULATION_TESTS_FIT = f"""
    {_COUNTRY_STATS}
    SELECT year, count(x) AS countries,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM years LEFT JOIN (
        SELECT year, population AS x, coalesce(n, 0) AS y
        FROM countries JOIN people USING (alpha_3) LEFT JOIN counts USING (alpha_2, year)
    ) USING (year) GROUP BY year
"""

_PANEL_COLUMNS = [
    *[f"count(*) FILTER (kind = '{name}') AS {name}" for name in TEST_TYPES],
    *[
        f"max(value) FILTER (kind = '{c}') AS {c.lower().replace('.', '_')}"
        for c in INDICATORS
    ],
]

COUNTRY_INDICATOR_PANEL = f"""
    WITH countries AS {_csv_records_sql("csv/country_codes.csv", _COUNTRY_FIELDS, "alpha_3")}
    SELECT iso_code_3, year, country, {", ".join(_PANEL_COLUMNS)}
    FROM (
        SELECT indicator AS kind, iso_code_3, year, value FROM ({INDICATOR_TABLES_LOAD})
        UNION ALL
        SELECT test_type, alpha_3, year(measured)::INT, NULL
        FROM {_TESTS} JOIN countries ON probe_cc = alpha_2
    ) JOIN countries ON iso_code_3 = alpha_3 GROUP BY ALL
"""
