"""Date and time helpers that are independent of the session and system time zones.

A ``timestamp`` is an absolute instant and a ``timestamp_ntz`` is a local time. Spark's ``hour`` and
``to_date`` interpret a ``timestamp`` in the session time zone, so epoch arithmetic is used instead.
"""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    substring,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1)


class WeekdayNumbering(Enum):
    """Weekday numbering conventions, defined by the first day (Monday is 0) and its number."""

    MONDAY_0 = (0, 0)
    MONDAY_1 = (0, 1)
    SUNDAY_0 = (6, 0)
    SUNDAY_1 = (6, 1)

    def of(self, date_col: Column) -> Column:
        """Return the weekday number of a date under this convention."""
        first_day, first_number = self.value
        return pmod(weekday(date_col) - first_day, 7) + first_number


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return timestamp_ntz_lit(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def timestamp_ntz_to_micros(time: Column) -> Column:
    """Convert to epoch microseconds; the inverse of :func:`timestamp_ntz_from_micros`."""
    return ((time - timestamp_ntz_lit(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days between two ``timestamp_ntz`` values, rounded down."""
    return floor((end - start).cast("decimal(19,6)").cast("double") / _SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(ts), _SECONDS_PER_DAY) / 3600).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(ts) / 3600) * 3600)


def truncate_to_seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def format_utc_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss`` in UTC, with fractional seconds if nonzero."""
    return timestamp_ntz_from_micros(unix_micros(ts)).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``YYYY-MM-DD hh:mm:ss`` format. Return null if invalid."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def parse_log_timestamp(text: Column) -> Column:
    """The instant written like ``06/Jul/2019:19:57:32 -0400``; null unless it is a real time."""
    well_formed = text.rlike(
        r"\A\d\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"
    )
    return try_to_timestamp(when(well_formed, text), lit("dd/MMM/yyyy:HH:mm:ss Z"))


def timestamp_ntz_at_offset(ts: Column, offset: Column) -> Column:
    """Convert a timestamp to the local ``timestamp_ntz`` at a UTC offset such as ``-0400``."""
    hhmm = offset.try_cast("bigint")
    offset_minutes = (hhmm / 100).cast("bigint") * 60 + hhmm % 100
    return timestamp_ntz_from_micros(unix_micros(ts) + offset_minutes * 60_000_000)


def date_key(date_col: Column) -> Column:
    """Return the integer YYYYMMDD date key for a date or ``timestamp_ntz``."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: Column) -> Column:
    """Return the first day of the month for a date or ``timestamp_ntz``."""
    return trunc(date_col.cast("date"), "month")


def format_month(date_col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``YYYY-MM``."""
    return substring(date_col.cast("date").cast("string"), 1, 7)


def time_attributes(
    ts: Column, weekday_numbering: WeekdayNumbering
) -> dict[str, Column]:
    """Return time dimension columns in UTC, using the ISO week but the calendar year."""
    date_col = utc_date(ts)
    return {
        "hour": utc_hour(ts),
        "day": dayofmonth(date_col),
        "week": weekofyear(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "weekday": weekday_numbering.of(date_col),
    }
