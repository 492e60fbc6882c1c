"""Text-to-type conversions for feed values that arrive as text.

Every conversion returns a pair of columns: the converted value (NULL when
the text is NULL or fails) and a flag that is true only when non-NULL text
fails. Empty text fails, but for room names that are only converted. All checks are regular expressions and
built-in casts, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.schema import ROOM_NAME_MAX, SEXES, STUDENT_NAME_MAX

# Decimal integer text: optional sign, digits only (leading zeros allowed), no spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# YYYY-MM-DD, optionally followed by T or one space and HH:MM:SS with an
# optional fraction of 1 to 6 digits.
BIRTHDAY_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?\z"


class Parsed(NamedTuple):
    value: Column
    invalid: Column


def _failed(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def parse_int32(text: Column) -> Parsed:
    """Decimal integer text within the 32-bit range."""
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    return Parsed(value, _failed(text, value))


def parse_birthday(text: Column) -> Parsed:
    """ISO-style birth instant, rounded to the nearest second with halves up.

    The pattern pins every field to a fixed offset, so after one match the
    fields are plain substrings.
    """
    matched = text.rlike(BIRTHDAY_TEXT)
    has_time = F.length(text) > 10

    def field(start: int, length: int, default: int | None = None) -> Column:
        piece = F.substring(text, start, length).try_cast("int")
        return piece if default is None else F.when(has_time, piece).otherwise(F.lit(default))

    year, month, day = field(1, 4), field(6, 2), field(9, 2)
    hour, minute, second = field(12, 2, 0), field(15, 2, 0), field(18, 2, 0)
    in_range = (year >= 1) & (hour < 24) & (minute < 60) & (second < 60)
    base = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # a fraction starts at offset 21; its first digit decides the rounding
    round_up = F.substring(text, 21, 1) >= F.lit("5")
    rounded = F.when(round_up, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)
    value = F.when(matched & in_range, rounded)
    return Parsed(value, _failed(text, value))


def parse_sex(text: Column) -> Parsed:
    """M or F in either case, upper-cased."""
    upper = F.upper(text)
    value = F.when(upper.isin(*SEXES), upper)
    return Parsed(value, _failed(text, value))


def parse_name(text: Column, max_length: int) -> Parsed:
    """Names are kept as given; overlong names are flagged but kept, empty ones dropped."""
    value = F.when(text != "", text)
    invalid = (text == "") | (F.length(text) > max_length)
    return Parsed(value, F.coalesce(invalid, F.lit(False)))


def parse_room_name(text: Column) -> Parsed:
    """The name as given, flagged when too long."""
    return Parsed(text, F.coalesce(F.length(text) > ROOM_NAME_MAX, F.lit(False)))


def parse_stored_room_name(text: Column) -> Parsed:
    """A name for the stored rooms, which refuse empty ones."""
    return parse_name(text, ROOM_NAME_MAX)


def parse_student_name(text: Column) -> Parsed:
    return parse_name(text, STUDENT_NAME_MAX)


def invalid_list(flags: list[tuple[str, Column]]) -> Column:
    """The names of the failing fields, in the given order (empty when none).

    Built by concatenating one-element arrays, which stays inside generated
    code (a higher-order ``filter`` would not).
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(flag, F.array(F.lit(name))).otherwise(empty) for name, flag in flags])
