"""Text that formats and parsers treat specially. All values are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import parse, parse_mysql
from lodgeflow.sinks.documents import xml_escape
from lodgeflow.sources.json_files import parse_array


@pytest.mark.parametrize(
    "convert,text",
    [
        (parse.parse_int32, "7\n"),
        (parse.parse_birthday, "2001-12-18\n"),
        (parse_mysql.lenient_datetime, "2001-12-18x"),
    ],
)
def test_a_trailing_character_is_not_ignored(spark, convert, text):
    value, invalid = convert(F.col("t"))
    assert tuple(spark.createDataFrame([(text,)], "t string").select(value, invalid).first()) == (None, True)


@pytest.mark.parametrize("text,want", [("2012-12-31 11:30", "2012-12-31 11:30:00"), ("20011218T103000", "2001-12-18 10:30:00")])
def test_loose_datetimes(spark, text, want):
    value = parse_mysql.lenient_datetime(F.col("t")).value
    assert str(spark.createDataFrame([(text,)], "t string").select(value).first()[0]) == want


def test_line_breaks_stay_within_an_xml_row(spark):
    frame = spark.createDataFrame([("a\nb\r<&>",)], "t string")
    assert frame.select(xml_escape(F.col("t"))).first()[0] == "a&#10;b&#13;&lt;&amp;&gt;"


def test_half_a_surrogate_pair_is_replaced():
    problem, elements = parse_array('[{"id": 1, "name": "\\ud83d", "extra": ["\\udc00"]}]')
    assert problem is None
    str(elements).encode()
