"""Text conversions: canonical (strict) forms and the loose forms a MySQL server accepts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import parse as P
from lodgeflow.functions import parse_mysql as M
from lodgeflow.functions.text import fold_name


def _convert(spark, fn, values):
    frame = spark.createDataFrame([(v,) for v in values], "t string")
    parsed = fn(F.col("t"))
    return [(r.v, r.bad) for r in frame.select(parsed.value.alias("v"), parsed.invalid.alias("bad")).collect()]


def test_strict_int(spark):
    got = _convert(spark, P.parse_int32, ["7", "+7", "-0", "007", "2147483647", "2147483648", " 7", "7.0", "", "abc", None])
    assert got == [
        (7, False), (7, False), (0, False), (7, False), (2147483647, False),
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, False),
    ]


def test_strict_birthday(spark):
    values = [
        "2001-12-18T00:00:00", "2001-12-18 10:20:30", "2001-12-18", "2001-12-17T23:59:59.6",
        "2001-12-17T23:59:59.4999", "2004-02-29T00:00:00", "2004-02-30T00:00:00", "31/12/2001",
        "2001-12-18T24:00:00", "2001-12-18T00:00:60", "2001-12-18T00:00:00.1234567", "", None,
    ]
    got = _convert(spark, P.parse_birthday, values)
    assert got == [
        (dt.datetime(2001, 12, 18), False),
        (dt.datetime(2001, 12, 18, 10, 20, 30), False),
        (dt.datetime(2001, 12, 18), False),
        (dt.datetime(2001, 12, 18), False),
        (dt.datetime(2001, 12, 17, 23, 59, 59), False),
        (dt.datetime(2004, 2, 29), False),
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, True), (None, False),
    ]


def test_strict_sex_and_names(spark):
    assert _convert(spark, P.parse_sex, ["M", "f", "X", "", " M", None]) == [
        ("M", False), ("F", False), (None, True), (None, True), (None, True), (None, False)
    ]
    long_name = "x" * 11
    assert _convert(spark, P.parse_room_name, ["Room 1", long_name, "", None]) == [
        ("Room 1", False), (long_name, True), ("", False), (None, False)
    ]
    assert _convert(spark, P.parse_stored_room_name, ["", None]) == [(None, True), (None, False)]


def test_lenient_int(spark):
    got = _convert(spark, M.lenient_int32, [" 7 ", "7.5", "-7.5", "1e3", "12abc", "", "3000000000"])
    assert got == [(7, False), (8, False), (-8, False), (1000, False), (None, True), (None, True), (None, True)]


def test_lenient_sex(spark):
    assert _convert(spark, M.lenient_sex, ["m", "F  ", "1", "2", "0", "X"]) == [
        ("M", False), ("F", False), ("M", False), ("F", False), (None, True), (None, True)
    ]


def test_lenient_datetime(spark):
    values = ["2001/12/18 10.20.30", "01-1-5", "20011218", "011218103000", "99-12-31", "2001-12-17T23:59:59.5", "2004-02-30", "31/12/2001"]
    got = _convert(spark, M.lenient_datetime, values)
    assert got == [
        (dt.datetime(2001, 12, 18, 10, 20, 30), False),
        (dt.datetime(2001, 1, 5), False),
        (dt.datetime(2001, 12, 18), False),
        (dt.datetime(2001, 12, 18, 10, 30), False),
        (dt.datetime(1999, 12, 31), False),
        (dt.datetime(2001, 12, 18), False),
        (None, True),
        (None, True),
    ]


def test_lenient_varchar(spark):
    assert _convert(spark, lambda c: M.lenient_varchar(c, 4), ["abcd", "abcd  ", "abcde", ""]) == [
        ("abcd", False), ("abcd", False), (None, True), ("", False)
    ]


@pytest.mark.parametrize(
    "a,b,same",
    [("Den 4K2Q9A", "dén 4k2q9a", True), ("Straße", "STRASSE", True), ("Hub 1", "Hub  1", False), ("й", "и", True), ("ø", "o", False)],
)
def test_fold_name(a, b, same):
    assert (fold_name(a) == fold_name(b)) is same
