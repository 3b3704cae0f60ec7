"""Helpers for parsing numbers from raw strings and summing monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MONEY_TYPE = "decimal(18,2)"


def digits_to_long(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input.

    A plain cast would also accept signs and surrounding whitespace.
    """
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def integer_part(number: Column) -> Column:
    """Truncate a number toward zero, so 229.6 becomes 229 and -3.7 becomes -3."""
    return number.try_cast("bigint")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a decimal amount column."""
    return F.sum(amount).cast(MONEY_TYPE)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
