"""Small test tables of edge-case rows. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starloom.bikes.tables import BIKE_TRIPS
from starloom.music.tables import (
    CAMEL_CASE_FIELDS,
    LISTEN_LOG,
    RAW_LOG_LINES,
    RAW_SONG_LINES,
    SONG_CATALOG,
)
from starloom.orders.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    REGION,
    SUPPLIER,
)
from starloom.probes.keys import PROBE_LINES
from starloom.rentals.tables import (
    CUSTOMERS,
    FILMS,
    INVENTORY,
    PAYMENTS,
    RENTALS,
    STORES,
)
from starloom.sources.lookup_files import LOOKUP_LINES
from starloom.sources.tables import InputTable
from starloom.texts.queries import DOCUMENTS
from starloom.weblogs.parsing import ACCESS_LINES
from tests.support import make_arrow_table

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "  padded  ",
        "\ttab\t",
        "a,b;c|d",
        '"',
        '""',
        '"quoted"',
        'mid"dle',
        '",',
    ],
    *[
        "\\",
        "end\\",
        '\\"',
        "\\N",
        "NULL",
        "null",
        "NaN",
        "#hash",
        "{x}",
        "'",
        "nul\0byte",
    ],
    *[
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        "\r",
        "last\r\n",
        "é",
        "é",
        "𝄞",
        "￮",
    ],
]
NEW_YEARS_EVE_MS = 1_546_214_400_000
HOUR_MS = 3_600_000


def make_event(line_id: int, **overrides: object) -> dict:
    return {
        "line_id": line_id,
        "file_path": f"log_data/2018/12/2018-12-{28 + line_id % 3}-events-00.json",
        "page": "NextSong",
        "artist": "Ann",
        "song": "Tide",
        "length": 229.6,
        "ts": NEW_YEARS_EVE_MS + line_id % 100 * HOUR_MS + 123,
        "user_id": "10",
        "first_name": "Kim",
        "last_name": "Ode",
        "gender": "F",
        "level": "free",
        "location": "Port, Old, QZ",
        "session_id": 182,
        "item_in_session": line_id % 5,
        "status": 200,
        "registration": 1.5e12,
    } | overrides


def song(record_id: int, **overrides: object) -> dict:
    return {
        "record_id": record_id,
        "song_id": "S1",
        "title": "Tide",
        "duration": 229.6,
        "year": 2001,
        "artist_id": "A1",
        "artist_name": "Ann",
    } | overrides


def to_raw_json(record: dict) -> str:
    """Serialize a record as a raw source JSON line, with camelCase keys and no ingestion metadata."""
    payload = {
        k: v
        for k, v in record.items()
        if k not in ("line_id", "record_id", "file_path")
    }
    return json.dumps(
        {CAMEL_CASE_FIELDS.get(name, name): value for name, value in payload.items()}
    )


def _make_malformed_lines(line: str) -> list[str]:
    return ["", "null", "junk", line[:-9], line * 2, f"[{line}]", f"{line},{line}"]


def film(film_id: int, **overrides: object) -> dict:
    return {
        "film_id": film_id,
        "title": "SALT",
        "film_language": "Norn",
        "rental_duration": 3,
        "rental_rate": Decimal("2.99"),
        "replacement_cost": Decimal("9.99"),
        "rating": "PG-13",
        "last_update": datetime(2016, 1, film_id),
    } | overrides


def make_trip(
    trip_id: int,
    start: datetime,
    origin_id: int,
    destination_id: int,
    **overrides: object,
) -> dict:
    return {
        "trip_id": trip_id,
        "start_time": start,
        "end_time": start + timedelta(minutes=20),
        "bikeid": trip_id % 2,
        "tripduration": Decimal(trip_id * 1001) / 100,
        "from_station_id": origin_id,
        "from_station_name": f"Dock {origin_id}",
        "to_station_id": destination_id,
        "to_station_name": f"Dock {destination_id}",
    } | overrides


def make_report_key(
    day: str, test_type: str = "http_requests", token: str = "R1"
) -> str:
    return f"jsonl/{day}/20190101T000000Z-XA-AS1-{test_type}-{token}.json"


def make_measurement(test_id: object, **overrides: object) -> str:
    fields = {
        "id": test_id,
        "measurement_start_time": "2019-03-10 02:30:00",
        "test_start_time": "2018-12-31 23:59:59",
        "probe_cc": "XA",
        "probe_asn": "AS1",
        "report_id": "R1",
        "report_filename": "r1.json",
    }
    return json.dumps(fields | overrides)


def request(
    timestamp: str = "06/Jul/2019:19:57:32 -0400", rest: str = '/a HTTP/1.1" 200 9'
) -> str:
    return f'pc.example - - [{timestamp}] "GET {rest}'


def make_numbered_lines(files: Mapping[str, list[str]]) -> list[tuple[str, int, str]]:
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_actor(
    actor_id: int | None, first_name: str | None, last_name: str | None
) -> dict:
    return {"actor_id": actor_id, "first_name": first_name, "last_name": last_name}


def _place(city: str, country: str, **extra_fields: object) -> dict:
    return dict(
        address="1 Way",
        district="",
        city=city,
        country=country,
        phone="",
        **extra_fields,
    )


def _make_customer(
    customer_id: int, city: str, country: str, **extra_fields: object
) -> dict:
    profile = {"first_name": "Kim", "last_name": "Ode", "create_date": date(2016, 1, 1)}
    account = {
        "customer_id": customer_id,
        "store_id": 1,
        "activebool": customer_id == 1,
    }
    return _place(city, country, **profile, **account, **extra_fields)


_EDGE_CASE_EVENTS = [
    *[
        {},
        {"ts": NEW_YEARS_EVE_MS},
        {"ts": NEW_YEARS_EVE_MS},
        {"ts": NEW_YEARS_EVE_MS + 999},
        {"ts": -1},
    ],
    *[{"ts": None}, {"session_id": None}, {"item_in_session": None}, {"page": None}],
    *[
        {"length": 229.1},
        {"length": None},
        {"song": "tide"},
        {"artist": None},
        {"artist": "Anne"},
    ],
    *[
        {"song": "Void", "length": -0.4},
        {"song": "Void", "length": -0.0},
        {"song": "Blank"},
    ],
    *[
        {"user_id": user_id}
        for user_id in ["", None, " ", "010", "+7", "7\n", "9" * 18, "9" * 19, "٣"]
    ],
    *[
        {"page": page, "ts": ts, "artist": None, "song": None, "length": None}
        for page in ["Home", "Submit Downgrade"]
        for ts in [NEW_YEARS_EVE_MS, NEW_YEARS_EVE_MS + 9 * HOUR_MS, None]
    ],
    *[{"page": "Home", "user_id": ""}, {"page": "Help", "user_id": None}],
    *[
        {"song": text, "artist": text, "location": text, "user_id": "11"}
        for text in EDGE_CASE_STRINGS
    ],
    *[
        {"user_agent": text, "user_id": text, "page": "About"}
        for text in EDGE_CASE_STRINGS
    ],
    *[{"level": "paid", "last_name": "Ray"}, {"level": None, "gender": "unknown"}],
]
_EDGE_CASE_SONGS = [
    *[
        {},
        {},
        {"year": 0},
        {"song_id": "S0"},
        {"song_id": None},
        {"artist_name": "Anne"},
    ],
    {"song_id": "S2", "duration": 229.1, "artist_id": None, "year": None},
    {"song_id": "S3", "title": "Void", "duration": 0.0, "artist_latitude": -3.7},
    {"song_id": "S4", "title": "Blank", "artist_id": "", "artist_location": ""},
    {
        "song_id": "S5",
        "artist_id": "A/2=%",
        "artist_name": "Anne",
        "artist_longitude": -0.2,
    },
    {"song_id": "S6", "artist_id": "007", "artist_name": ""},
    {"song_id": "S7", "artist_id": "A4", "artist_name": ""},
    {"song_id": "S8", "artist_id": "A5", "artist_name": "x" * 513},
]
_EDGE_CASE_NUMBERS = [
    "7",
    "-3.7",
    7.0,
    1e3,
    "1E2",
    -0.2,
    "",
    " 7",
    "07",
    "n/a",
    False,
    [1],
    2**63,
    1e30,
]
_APRIL = datetime(2017, 4, 1)
_SHIP_TIME = datetime(1995, 12, 31, 23)
_ONE_MICROSECOND = timedelta(microseconds=1)
_SAMPLE_ACTOR = _make_actor(1, "ZEL", "VAN ORM")

TABLES: dict[InputTable, list] = {
    LISTEN_LOG: [
        make_event(7 * i - 20, **overrides)
        for i, overrides in enumerate(_EDGE_CASE_EVENTS)
    ],
    SONG_CATALOG: [
        song(i, **overrides) for i, overrides in enumerate(_EDGE_CASE_SONGS)
    ],
    RAW_LOG_LINES: make_numbered_lines(
        {
            **{
                f"raw/{n}.json": [
                    to_raw_json(make_event(n, level=f"l{n}")),
                    to_raw_json(make_event(n)),
                ]
                for n in range(6)
            },
            "raw/Z.json": [
                to_raw_json(make_event(7, user_id=n, session_id=n, length=n))
                for n in _EDGE_CASE_NUMBERS
            ],
            "raw/a.json": [
                *_make_malformed_lines(to_raw_json(make_event(8))),
                to_raw_json(make_event(9, ts="1541000001000", level=None)),
            ],
            "raw/é.json": [
                to_raw_json(make_event(9, user_id=7))[:-1]
                + ', "level": 5, "x": {"a": 1, "a": 2}}'
            ],
            "raw/𝄞.json": [
                to_raw_json(make_event(1, ts="n/a")),
                to_raw_json(make_event(2, page="Home")),
                "{}",
            ],
        }
    ),
    RAW_SONG_LINES: make_numbered_lines(
        {
            "raw/A/a.json": [
                to_raw_json(song(1, year=n, artist_latitude=n))
                for n in _EDGE_CASE_NUMBERS
            ],
            "raw/A/b.json": [
                to_raw_json(song(2, title=text, song_id=2**70))
                for text in EDGE_CASE_STRINGS
            ],
            "raw/c.json": [
                *_make_malformed_lines(to_raw_json(song(3))),
                ' {"year": 1, "YEAR": 2, "year": null} ',
            ],
        }
    ),
    PAYMENTS: [
        (i // 2, customer_id, 1, rental_id, Decimal(amount), paid_at)
        for i, (customer_id, rental_id, amount, paid_at) in enumerate(
            [
                *[(1, 1, "4.00", _APRIL)] * 3,
                (1, 2, "3.01", datetime(2017, 5, 1) - _ONE_MICROSECOND),
                *[(2, 1, "3.75", datetime(2017, 4, 15))] * 4,
                (2, 2, "-1.00", datetime(2016, 4, 15)),
                (1, 3, "0.00", datetime(2017, 6, 1)),
                (1, 3, "999.99", datetime(2017, 7, 1)),
                (1, 3, "1.00", datetime(2017, 3, 12, 2, 30)),
                *[
                    (1, rental_id, "1.00", datetime(2017, 1, 1))
                    for rental_id in [4, 5, 6, 2**40]
                ],
                (99, 1, "1.00", datetime(2017, 1, 1) - _ONE_MICROSECOND),
            ]
        )
    ],
    RENTALS: [
        (1, _APRIL, 1, 2, _APRIL + timedelta(days=4) - _ONE_MICROSECOND, 1, _APRIL),
        (2, _APRIL, 2, 1, _APRIL + timedelta(days=90), 1, datetime(2017, 3, 12, 2, 30)),
        (3, datetime(2017, 6, 1), 1, 1, None, 1, datetime(2017, 11, 5, 1, 30)),
        (4, _APRIL, 3, 1, None, 1, _APRIL),
        (5, _APRIL, 4, 98, _APRIL - timedelta(days=1), 1, _APRIL),
        (6, _APRIL, 77, 97, None, 1, _APRIL),
        (2**62, datetime(2017, 6, 1), 1, 2, None, 1, _APRIL),
    ],
    INVENTORY: [
        (inventory_id, film_id, store_id, _APRIL)
        for inventory_id, film_id, store_id in [
            (1, 1, 1),
            (2, 2, 2),
            (3, 88, 1),
            (4, 1, 66),
            (5, 1, 1),
        ]
    ],
    FILMS: [
        film(
            1,
            description="Fate's half-lit HARBOR",
            special_features=[*EDGE_CASE_STRINGS, None],
            categories=["Sea", "Sea", None, "Art"],
            actors=[
                _SAMPLE_ACTOR,
                _SAMPLE_ACTOR,
                None,
                _make_actor(2, None, "é"),
                _make_actor(None, "élan", ""),
            ],
        ),
        film(
            2,
            rating=None,
            release_year=1900,
            categories=["Sea"],
            actors=[_SAMPLE_ACTOR],
        ),
        film(
            3,
            title="FATE",
            description="harbors",
            actors=[_make_actor(3, "A", "B")],
            categories=[],
        ),
        film(
            4,
            title="",
            film_language="Élan",
            rating="pg",
            special_features=[],
            actors=[],
        ),
        film(
            5,
            title="harbor\r\n",
            description="fate",
            film_language="",
            special_features=[""],
        ),
    ],
    CUSTOMERS: [
        _make_customer(1, "Quillhaven", "North", active=1, last_update=_APRIL),
        _make_customer(2, "Quillhaven", "South", active=0),
        _make_customer(3, "Ostrevane", "South"),
    ],
    STORES: [
        _place("Quillhaven", country, store_id=i, manager_staff_id=i, manager=manager)
        for i, (country, manager) in enumerate(
            [
                ("East", {"first_name": "Al", "last_name": "Bo"}),
                ("West", None),
                ("West", {}),
            ],
            1,
        )
    ],
    BIKE_TRIPS: [
        *[
            make_trip(
                1, datetime(2018, 1, 31, 23, 40), 1, 2, birthyear=1945, usertype=""
            )
        ]
        * 2,
        make_trip(2, datetime(2018, 2, 1), 2, 1, birthyear=1900, gender=""),
        make_trip(
            3,
            datetime(2018, 4, 1, 0, 0, 0, 1),
            1,
            1,
            birthyear=0,
            end_time=datetime(2018, 3, 2),
        ),
        make_trip(4, datetime(2018, 4, 2), 3, 4, birthyear=2000),
        make_trip(5, datetime(2018, 10, 2), 3, 4, birthyear=2001),
        *[
            make_trip(6, datetime(2018, 4, 3), 2, 2, from_station_name=text)
            for text in EDGE_CASE_STRINGS
        ],
    ],
    ACCESS_LINES: make_numbered_lines(
        {
            "access/a.log": [
                "",
                "cut",
                f" {request()}",
                request()[:50],
                f"{request()} and\nmore",
            ],
            "access/b.log": [
                *[
                    request(rest=f'/b" 404 {size}')
                    for size in ["-", "x", "+5", "9" * 18, "1" * 19]
                ],
                *[
                    request(rest=rest)
                    for rest in ['/a b c" 200 1', '/"q"  HTTP/1.0" 200 10']
                ],
                *[
                    request(rest=rest)
                    for rest in ['/é " 200 1', '/a" 200" 301 2', "/" * 5000]
                ],
            ],
            "access/c.log": [
                request(timestamp)
                for timestamp in [
                    "01/aUG/2019:00:10:00 +0530",
                    "10/Mar/2019:02:30:00 -0330",
                    "31/Jun/2019:00:00:00 +0000",
                    "01/Jly/2019:00:00:00 +0000",
                    "1/Jul/2019:00:00:00 +0000",
                    "01/Jul/2019:25:00:00 +0000",
                    "01/Jul/2019:00:00:00 +0099",
                ]
            ],
        }
    ),
    PROBE_LINES: make_numbered_lines(
        {
            make_report_key("2019-03-15"): [
                make_measurement(
                    "a", attempt=1, ratio=1, mixed=1, flag=True, nothing=None
                ),
                make_measurement(
                    5, probe_asn=None, report_id=True, ratio=1.0, mixed="1", options=[]
                ),
                make_measurement(None, probe_cc="xa", ID="upper"),
                make_measurement("b", measurement_start_time="2019-02-30 00:00:00"),
                make_measurement("c", test_start_time="2019-03-10T02:30:00"),
                make_measurement("d", test_start_time=1552185000),
                make_measurement("e", probe_cc="XB", probe_asn="AS2", test_keys="text"),
                make_measurement("f", test_keys={"requests": {"url": "no list"}}),
                make_measurement(
                    'g"\n',
                    test_keys={
                        "failure": False,
                        "requests": [
                            {"url": "é\\", "code": 200},
                            None,
                            7,
                            {"url": 1, "code": "2"},
                        ],
                    },
                ),
                make_measurement("h", test_keys={"requests": [{"code": 1.5}]}),
                *["", "null", "{}", "[]", f"[{make_measurement('i')}]", "{'id': 'j'}"],
                *[
                    make_measurement("k")[:-9],
                    make_measurement("l") + " x",
                    make_measurement("m") * 2,
                ],
            ],
            make_report_key("2019-02-05", "vanilla_tor"): [
                make_measurement("a"),
                make_measurement("a"),
            ],
            make_report_key("2019-13-45", "tor"): [make_measurement("n")],
            make_report_key("2019-03-15", "tor_like"): [make_measurement("o")],
            make_report_key("2019-03-15", token="x-y"): [make_measurement("p")],
            make_report_key("2019-03-15") + "\n": [make_measurement("q")],
            "notes/tor.txt": ["{}"],
        }
    ),
    LOOKUP_LINES: make_numbered_lines(
        {
            "csv/country_codes.csv": [
                "name,alpha-2,alpha-3,country-code",
                *[
                    '"Isles, ""The""",XA,XAA,1',
                    "Again,XA,XAA,2",
                    " B\\ ,XB,XBB,",
                    "C,,XCC,",
                ],
            ],
            "csv/asn.csv": [
                "ASN,Name,Country",
                "AS1,One,XB",
                "AS1,Later,XA",
                "AS2,,ZZ",
                ",No,XA",
            ],
            "csv/stations.csv": [
                "id,name,city,latitude,longitude,dpcapacity,online_date",
                *['1,"A, B",Port,1.5,-2.25,10,2015-03-20 15:21:56', "2,C,,,,,"],
            ],
            "indicators/SP.POP.TOTL.json": [
                *[
                    json.dumps({"iso_code_3": code, "year": year, "value": value})
                    for code, year, value in [
                        *[("XAA", 2019, 1), ("XAA", 2019, 50), ("XBB", 2019, 20.5)],
                        *[
                            ("XCC", 2019, 7),
                            ("AAA", 2019, 99),
                            ("", 2019, 1),
                            (5, 2019, 1),
                        ],
                        *[
                            ("XAA", 2018, 5),
                            ("XBB", 2018, 6),
                            ("XAA", 2017, 5),
                            ("XBB", 2017, 5),
                        ],
                        *[("XAA", 2016, "5"), ("XAA", "2015", 5), ("XAA", 2014.5, 5)],
                    ]
                ],
                '{"iso_code_3": "XAA", "year": 2019, "value": 3',
            ],
        }
    ),
    DOCUMENTS: list(
        enumerate(
            [*EDGE_CASE_STRINGS, None, " Ships sail\vfar, far  seas; Émile's Bus\f"]
        )
    ),
    REGION: [(0, "AMERICA"), (1, None)],
    NATION: [(8, "NATION_8", 0), (15, "NATION_15", 1)],
    SUPPLIER: [(1, "s", 8, 1.0), (2, None, 15, None), (3, "", None, 0.0)],
    CUSTOMER: [(1, "c", 15, 1.0, "x"), (2, None, None, None, None)],
    PART: [
        (i, text, text or None, "STANDARD", 1, 1.0)
        for i, text in enumerate([*EDGE_CASE_STRINGS, None])
    ],
    ORDERS: [
        (0, 1, "F", 0.1 + 0.2, datetime(1998, 1, 1) - _ONE_MICROSECOND, None),
        (1, 2, None, None, None, ""),
        (2, None, "", 1e300, datetime(1997, 1, 1), "x"),
        *[
            (i, 1, text, -1.5, datetime(1998, 1, 1), text)
            for i, text in enumerate(EDGE_CASE_STRINGS, 3)
        ],
    ],
    LINEITEM: [
        (
            order_key,
            part_key,
            1 + part_key % 3,
            1,
            quantity,
            price,
            0.03,
            0.0,
            "N",
            "O",
            _SHIP_TIME,
        )
        for part_key in range(len(EDGE_CASE_STRINGS) + 2)
        for order_key, quantity, price in [
            (0, part_key - 7.5, 10.0),
            (part_key % 5, 24.0, None),
            (99, None, 1.0),
        ]
    ],
}


def write_tables(data_dir: Path, tables: Mapping[InputTable, list]) -> None:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(rows, table.columns), table.path(str(data_dir)))


def write_lines(path: Path, lines: list[str | dict]) -> str:
    """Write lines to a text file, serializing dicts as JSON, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = [
        json.dumps(line) if isinstance(line, dict) else line for line in lines
    ]
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")
    return str(path)
