from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, format_string, timestamp_millis

from starloom.functions import json_values, numbers, text, times
from starloom.functions.brace_lists import format_brace_list, parse_brace_list
from starloom.functions.stemming import english_stem
from starloom.months import Month, MonthRange
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, column_fn, values, value_type="string"):
    df = make_df(spark, list(enumerate(values)), f"i int, value {value_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("i", column_fn(col("value"))))
    ]


def assert_cases(spark, column_fn, cases, value_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, value_type))) == cases


def test_digits_to_long_accepts_only_ascii_digits(spark):
    invalid = ["", " 7", "7\n", "+7", "-7", "7.0", "٣", "9" * 19, None]
    assert_cases(
        spark,
        numbers.digits_to_long,
        {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid),
    )


def test_integer_part_truncates_toward_zero(spark):
    assert_cases(
        spark,
        numbers.integer_part,
        {229.6: 229, -3.7: -3, -0.2: 0, None: None},
        "double",
    )


def test_time_attributes_are_in_utc(spark):
    def extract_attributes(epoch_ms):
        attributes = times.time_attributes(
            timestamp_millis(epoch_ms), times.WeekdayNumbering.SUNDAY_1
        )
        return array(*attributes.values())

    cases = {1_546_214_400_000: [0, 31, 1, 12, 2018, 2], -1: [23, 31, 1, 12, 1969, 4]}
    assert_cases(spark, extract_attributes, cases, "bigint")


def test_weekday_numbering_schemes(spark):
    cases = {date(2018, 12, 30): [6, 7, 0, 1], date(2018, 12, 31): [0, 1, 1, 2]}
    assert_cases(
        spark,
        lambda day: array(*[scheme.of(day) for scheme in times.WeekdayNumbering]),
        cases,
        "date",
    )


def test_timestamp_ntz_round_trips_through_microseconds(spark):
    timestamps = [datetime(2017, 3, 12, 2, 30, 0, 1), datetime.max, None]

    def round_trip(timestamp):
        return times.timestamp_ntz_from_micros(times.timestamp_ntz_to_micros(timestamp))

    assert evaluate(spark, round_trip, timestamps, "timestamp_ntz") == timestamps


def test_parse_utc_timestamp_requires_valid_value_and_exact_format(spark):
    out_of_range = ["2019-02-29 00:00:00", "2019-01-01 24:00:00", "2019-01-01 23:59:60"]
    malformed = [
        "2019-1-01 00:00:00",
        "2019-01-01T00:00:00",
        "2019-01-01 00:00:00\n",
        "",
    ]
    valid = {"2020-02-29 02:30:00": datetime(2020, 2, 29, 2, 30, tzinfo=UTC)}
    assert_cases(
        spark,
        times.parse_utc_timestamp,
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_capitalize_lowercases_subsequent_words(spark):
    assert_cases(
        spark,
        text.capitalize,
        {"VAN ORM": "Van orm", "élan": "Élan", "": "", None: None},
    )


def test_group_concat_skips_nulls(spark):
    df = make_df(
        spark, [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)], "k int, v string"
    )
    aggregated_df = df.groupBy("k").agg(
        *[text.group_concat(col("v"), distinct) for distinct in (False, True)]
    )
    assert collect_sorted_rows(aggregated_df) == [
        (1, "a, b, b", "a, b"),
        (2, None, None),
    ]


def test_brace_lists_round_trip(spark):
    arrays = [[*EDGE_CASE_STRINGS, None], [], None, [""], ['\\"' * 20_000]]
    round_tripped = evaluate(
        spark,
        lambda items: parse_brace_list(format_brace_list(items)),
        arrays,
        "array<string>",
    )
    assert round_tripped == arrays


def test_parse_brace_list_handles_whitespace_quotes_and_nulls(spark):
    cases = {'{ a b , "c, d" ,null,"NULL"}': ["a b", "c, d", None, "NULL"], "{ }": []}
    assert_cases(spark, parse_brace_list, cases)


def test_parse_object_requires_exactly_one_json_object(spark):
    # Synthetic examples of malformed lines.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '[{"a":1}]',
        "null",
        "",
    ]
    cases = {' {"a":1} ': "1", '{"a":1,"a":true}': "true"} | dict.fromkeys(malformed)
    assert_cases(
        spark, lambda line: json_values.parse_object(line, "a string")["a"], cases
    )


def test_json_type_detection(spark):
    cases = {"1": "integer", "1" * 25: "integer", "1.0": "number", "1e2": "number"}
    cases |= {
        '"1"': "string",
        "true": "boolean",
        "{}": "object",
        "[]": "array",
        "null": None,
    }

    def get_json_type(value):
        entries = json_values.parse_prefixed_entries(
            format_string('{"field": %s}', value)
        )
        return json_values.json_type(entries[0]["value"])

    assert_cases(spark, get_json_type, cases)


def test_english_stems(spark):
    pairs = """
        harbors:harbor fateful:fate caresses:caress ponies:poni ties:tie gas:gas gaps:gap
        kiwis:kiwi bus:bus agreed:agre feed:feed hoping:hope hopping:hop luxuriating:luxuri
        sing:sing cry:cri by:by say:say saying:say yes:yes relational:relat conditional:condit
        generously:generous communication:communic consistently:consist consolatory:consolatori
        conspiracy:conspiraci constable:constabl knightly:knight knives:knive knitting:knit
        controlled:control adoption:adopt replacement:replac hopefulness:hope analogies:analog
        formative:format electricity:electr skies:sky dying:die news:news exceeds:exceed 40:40
    """
    assert_cases(spark, english_stem, dict(pair.split(":") for pair in pairs.split()))


def test_month_ranges():
    months = MonthRange.parse("2018-11..2019-01")
    assert list(map(str, months)) == ["2018-11", "2018-12", "2019-01"]
    assert "2018-12" in months and Month(2019, 2) not in months
    assert Month(2017, 2) - 3 == Month(2016, 11)
    with pytest.raises(ValueError, match="before it starts"):
        MonthRange.parse("2019-01..2018-12")
