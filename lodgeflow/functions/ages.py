"""Age and rounding expressions, all JVM-side integer arithmetic.

A student's age on a day is the number of completed years up to midnight
starting that day, counting time of day and leap days: both instants are
written as the integer yyyyMMddHHmmss, subtracted, and divided by 10^10
truncating toward zero. A birthday later in the year than the day (or later
in that day than midnight) has not completed its year yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2021, 12, 18)
_YEAR_DIGITS = 10**10


def as_of_literal(as_of: dt.date | str | Column | None) -> Column:
    """The day ages are measured on, as a DATE (today when None)."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def instant_number(ts: Column) -> Column:
    """A timestamp written as the integer yyyyMMddHHmmss."""
    return (
        F.year(ts).cast("long") * 10**10
        + F.month(ts).cast("long") * 10**8
        + F.dayofmonth(ts).cast("long") * 10**6
        + F.hour(ts).cast("long") * 10**4
        + F.minute(ts).cast("long") * 100
        + F.second(ts).cast("long")
    )


def day_number(day: Column) -> Column:
    """A date written as the integer yyyyMMdd000000 (the midnight starting it)."""
    return (
        F.year(day).cast("long") * 10**10
        + F.month(day).cast("long") * 10**8
        + F.dayofmonth(day).cast("long") * 10**6
    )


def truncating_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncating toward zero, exact for 64-bit operands.

    ``n - n % d`` is an exact multiple of ``d`` (Java remainder keeps the sign
    of ``n``), so the quotient is an integer that double division returns
    exactly for the magnitudes involved here.
    """
    n = numerator.cast("long")
    return ((n - n % F.lit(denominator)) / F.lit(denominator)).cast("long")


def age_years(birthday: Column, as_of: Column) -> Column:
    """Completed years between ``birthday`` and the midnight starting ``as_of``."""
    return truncating_div(day_number(as_of) - instant_number(birthday), _YEAR_DIGITS)


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, halves up (20.5 gives 21)."""
    return F.floor(value + F.lit(0.5)).cast("long")
