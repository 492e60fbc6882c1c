"""Stored table layouts, their limits and the report catalogue.

A room has an id and a short unique name; a student belongs to exactly one
room. The limits below are the declared column sizes of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column limits of the stored tables.
ROOM_NAME_MAX = 10
STUDENT_NAME_MAX = 100
SEXES = ("M", "F")
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

ROOMS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("birthday", T.TimestampNTZType(), False),
        T.StructField("sex", T.StringType(), False),
        T.StructField("room", T.IntegerType(), False),
    ]
)

ROOM_FIELDS = ("id", "name")
STUDENT_FIELDS = ("id", "name", "birthday", "sex", "room")

# Report names in bundle order, with their output columns in order.
REPORTS = {
    "by_students": ("room_id", "room_name", "number_of_students"),
    "by_minimal_average_age": ("room_id", "room_name", "average_age"),
    "by_age_difference": ("room_id", "room_name", "age_difference"),
    "that_have_both_sex_students": (
        "room_id",
        "room_name",
        "number_of_students",
        "female_students_number",
        "male_students_number",
    ),
}
REPORT_NAMES = tuple(REPORTS)

# Union of all report columns, in the order of the long bundle table.
BUNDLE_COLUMNS = (
    ("room_id", T.IntegerType()),
    ("room_name", T.StringType()),
    ("number_of_students", T.LongType()),
    ("average_age", T.LongType()),
    ("age_difference", T.LongType()),
    ("female_students_number", T.StringType()),
    ("male_students_number", T.StringType()),
)

OUTPUT_FORMATS = ("json", "xml")
