"""Lenient conversions matching what a MySQL 8 server accepts in its default strict mode.

The strict loader refuses anything but canonical text. A MySQL server in
strict mode (``STRICT_TRANS_TABLES``, ``NO_ZERO_DATE``, ``NO_ZERO_IN_DATE``)
accepts more, and converts it:

* INT: surrounding spaces, a sign, leading zeros, and decimal or exponent
  forms, rounded to the nearest integer (halves away from zero); the result
  must fit 32 bits.
* ENUM('M','F'): case-insensitive, trailing spaces ignored, and the 1-based
  member index ('1' is M, '2' is F).
* DATETIME: any punctuation as date or time delimiter, ``T`` or spaces
  between date and time, one- or two-digit month, day, hour, minute and
  second, compact ``YYYYMMDD[HHMMSS]`` and ``YYMMDD[HHMMSS]`` forms,
  two-digit years (00-69 are 2000-2069, 70-99 are 1970-1999), fractions of
  a second rounded to the nearest second; the date must exist.
* VARCHAR(n): longer text is accepted only when the excess is spaces, which
  are cut off.

Empty text fails everywhere but in names, as on the server.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.parse import Parsed, _failed

# Decimal or exponent number text, after trimming.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date and optional time with any punctuation delimiters.
DELIMITED_DATETIME = (
    r"^([0-9]{2}|[0-9]{4})[[:punct:]]([0-9]{1,2})[[:punct:]]([0-9]{1,2})"
    r"(?:(?:T|\s+)([0-9]{1,2})[[:punct:]]([0-9]{1,2})(?:[[:punct:]]([0-9]{1,2})(?:\.([0-9]{1,6}))?)?)?\z"
)
# Compact forms: YYYYMMDD or YYMMDD, optionally followed by HHMMSS and a fraction.
COMPACT_DATETIME = r"^([0-9]{8}|[0-9]{6})(?:T?([0-9]{6})(?:\.([0-9]{1,6}))?)?\z"

# Java regular expressions name POSIX classes \p{Punct}.
_DELIMITED = DELIMITED_DATETIME.replace("[[:punct:]]", r"\p{Punct}")


def lenient_int32(text: Column) -> Parsed:
    t = F.trim(text)
    exact = F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
    rounded = F.when(
        t.rlike(NUMBER_TEXT),
        F.round(t.try_cast("decimal(38,10)"), 0).try_cast("int"),
    )
    value = F.coalesce(exact, rounded)
    return Parsed(value, _failed(text, value))


def lenient_sex(text: Column) -> Parsed:
    t = F.upper(F.rtrim(text))
    value = F.when(t.isin("M", "F"), t).when(t == "1", F.lit("M")).when(t == "2", F.lit("F"))
    return Parsed(value, _failed(text, value))


def _two_digit_year(year_text: Column) -> Column:
    y = year_text.try_cast("int")
    return F.when(F.length(year_text) == 2, F.when(y < 70, y + 2000).otherwise(y + 1900)).otherwise(y)


def lenient_datetime(text: Column) -> Parsed:
    t = F.trim(text)

    def delimited(i: int) -> Column:
        return F.regexp_extract(t, _DELIMITED, i)

    def compact(i: int) -> Column:
        return F.regexp_extract(t, COMPACT_DATETIME, i)

    is_delimited = t.rlike(_DELIMITED)
    is_compact = t.rlike(COMPACT_DATETIME)
    date_digits = compact(1)
    year_text = F.when(is_delimited, delimited(1)).otherwise(
        F.when(F.length(date_digits) == 8, F.substring(date_digits, 1, 4)).otherwise(F.substring(date_digits, 1, 2))
    )
    month = F.when(is_delimited, delimited(2)).otherwise(F.substring(date_digits, -4, 2)).try_cast("int")
    day = F.when(is_delimited, delimited(3)).otherwise(F.substring(date_digits, -2, 2)).try_cast("int")
    time_digits = compact(2)

    def part(delimited_index: int, compact_offset: int) -> Column:
        piece = F.when(is_delimited, delimited(delimited_index)).otherwise(F.substring(time_digits, compact_offset, 2))
        return F.when(piece == "", F.lit(0)).otherwise(piece.try_cast("int"))

    hour, minute, second = part(4, 1), part(5, 3), part(6, 5)
    fraction = F.when(is_delimited, delimited(7)).otherwise(compact(3))
    year = _two_digit_year(year_text)
    in_range = (year >= 1000) & (hour < 24) & (minute < 60) & (second < 60)
    base = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    rounded = F.when(F.substring(fraction, 1, 1) >= F.lit("5"), base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    value = F.when((is_delimited | is_compact) & in_range, rounded)
    return Parsed(value, _failed(text, value))


def lenient_varchar(text: Column, max_length: int) -> Parsed:
    """Text up to ``max_length``; longer text only when the excess is spaces, which are cut."""
    fits = F.length(text) <= max_length
    only_spaces = F.length(F.rtrim(text)) <= max_length
    value = F.when(fits, text).when(only_spaces, F.substring(text, 1, max_length))
    return Parsed(value, _failed(text, value))
