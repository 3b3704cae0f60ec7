"""Calendar months, the unit of work for scheduled loads and reruns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column

from starloom.functions.times import timestamp_ntz_lit


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``YYYY-MM``."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> Month:
        return cls.of(datetime.strptime(text, "%Y-%m"))

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing the given date or datetime."""
        return cls(day.year, day.month)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def __add__(self, months: int) -> Month:
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    def __sub__(self, months: int) -> Month:
        return self + -months

    @property
    def start(self) -> datetime:
        """Midnight on the first day of the month."""
        return datetime(self.year, self.month, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends in {self.last}, before it starts in {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """Parse a range such as ``2018-01..2018-06``, or ``2018-01`` for a single month."""
        first, _, last = text.partition("..")
        return cls(Month.parse(first), Month.parse(last or first))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __iter__(self) -> Iterator[Month]:
        month = self.first
        while month <= self.last:
            yield month
            month += 1

    def __contains__(self, month: Month | str) -> bool:
        return str(self.first) <= str(month) <= str(self.last)

    def covers(self, time: Column) -> Column:
        """Return a range filter on a ``timestamp_ntz`` column that supports predicate pushdown."""
        return (time >= timestamp_ntz_lit(self.first.start)) & (
            time < timestamp_ntz_lit((self.last + 1).start)
        )
