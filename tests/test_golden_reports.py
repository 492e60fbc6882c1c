"""Reports and exports on small hand-made rooms and students with known answers."""

from __future__ import annotations

import datetime as dt
import glob
import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.ages import age_years
from lodgeflow.plans import reports as R
from lodgeflow.sinks import documents as D

AS_OF = dt.date(2021, 12, 18)

# Invented students: each row exercises one edge of ages, rounding, ties or counts.
STUDENTS = [
    (1, "Ann", "2001-12-18T00:00:00", "F", 1),  # birthday is the day itself: 20
    (2, "Bob", "2000-12-18T00:00:00", "M", 1),  # room 1 mean 20.5 rounds to 21
    (3, "Cy", "2001-12-18T00:00:01", "M", 2),  # one second later: 19
    (4, "Dee", "2001-12-19T00:00:00", "F", 3),  # birthday tomorrow: 19
    (5, "Eve", "1971-01-01T00:00:00", "F", 3),  # room 3 mean 34.5, one sex only
    (6, "Fay", "2000-02-29T00:00:00", "F", 4),  # leap day
    (7, "Gus", "1999-06-01T00:00:00", "M", 4),
    (8, "Hal", "2000-06-01T00:00:00", "M", 4),
    (9, "Ida", "2011-05-05T00:00:00", "F", 5),  # lowest mean
    (10, "Jo", "1981-05-05T00:00:00", "M", 6),
    (11, "Kit", "1961-05-05T00:00:00", "F", 6),  # sixth place
    (12, "Lee", "1951-05-05T00:00:00", "M", 7),  # cut by the limit of six
]


@pytest.fixture(scope="module")
def tables(spark):
    rooms = spark.createDataFrame([(i, f"Room #{i}") for i in range(1, 9)], "id int, name string")
    students = spark.createDataFrame(STUDENTS, "id int, name string, birthday string, sex string, room int").withColumn(
        "birthday", F.col("birthday").cast("timestamp_ntz")
    )
    return rooms, students


def _pairs(frame, value):
    return [(r.room_id, r[value]) for r in frame.collect()]


def test_by_students(tables):
    got = sorted(_pairs(R.by_students(*tables), "number_of_students"))
    assert got == [(1, 2), (2, 1), (3, 2), (4, 3), (5, 1), (6, 2), (7, 1), (8, 0)]


def test_by_minimal_average_age(tables):
    got = _pairs(R.by_minimal_average_age(*tables, as_of=AS_OF), "average_age")
    assert got == [(5, 10), (2, 19), (1, 21), (4, 21), (3, 35), (6, 50)]


def test_by_age_difference(tables):
    got = _pairs(R.by_age_difference(*tables, as_of=AS_OF), "age_difference")
    assert got == [(3, 31), (6, 20), (1, 1), (4, 1), (2, 0)]


def test_that_have_both_sex_students(tables):
    got = [tuple(r)[0:1] + tuple(r)[2:] for r in R.that_have_both_sex_students(*tables).collect()]
    assert got == [(1, 2, "1", "1"), (4, 3, "1", "2"), (6, 2, "1", "1")]


@pytest.mark.parametrize(
    "birthday,as_of,age",
    [
        ("2000-06-15T00:00:00", "2021-06-15", 21),
        ("2000-06-15T00:00:01", "2021-06-15", 20),
        ("2000-02-29T00:00:00", "2021-02-28", 20),
        ("2000-02-29T00:00:01", "2021-03-01", 21),
        ("2000-02-29T00:00:00", "2024-02-29", 24),
        ("2021-12-01T00:00:00", "2021-06-15", 0),
        ("2023-01-01T00:00:00", "2021-06-15", -1),
    ],
)
def test_age_edges(spark, birthday, as_of, age):
    frame = spark.createDataFrame([(birthday, as_of)], "b string, d string")
    got = frame.select(age_years(F.col("b").cast("timestamp_ntz"), F.col("d").cast("date"))).first()[0]
    assert got == age


def test_thousands_in_counts(spark):
    rooms = spark.createDataFrame([(1, "Big")], "id int, name string")
    students = spark.range(1235).select(
        F.col("id").cast("int").alias("id"),
        F.lit("S").alias("name"),
        F.lit("2000-01-01 00:00:00").cast("timestamp_ntz").alias("birthday"),
        F.when(F.col("id") == 0, "M").otherwise("F").alias("sex"),
        F.lit(1).alias("room"),
    )
    row = R.that_have_both_sex_students(rooms, students).first()
    assert (row.number_of_students, row.female_students_number, row.male_students_number) == (1235, "1,234", "1")


def _document_text(path):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))


@pytest.fixture(scope="module")
def small_frames(spark, tables):
    rooms, students = tables
    rooms = rooms.where(F.col("id").isin(2, 8))
    students = students.where(F.col("id") == 3)
    return R.report_frames(rooms, students, AS_OF)


def test_json_document_layout(spark, small_frames, tmp_path):
    path = str(tmp_path / "result.json")
    D.write_json_document(small_frames, path)
    assert json.loads(_document_text(path)) == [
        {"by_students": [
            {"room_id": 2, "room_name": "Room #2", "number_of_students": 1},
            {"room_id": 8, "room_name": "Room #8", "number_of_students": 0},
        ]},
        {"by_minimal_average_age": [{"room_id": 2, "room_name": "Room #2", "average_age": 19}]},
        {"by_age_difference": [
            {"room_id": 2, "room_name": "Room #2", "age_difference": 0},
            {"room_id": 8, "room_name": "Room #8", "age_difference": None},
        ]},
        {"that_have_both_sex_students": []},
    ]
    back = {(r.report, r.room_id, r.position) for r in D.read_json_document(spark, path).collect()}
    assert back == {
        ("by_students", 2, 0), ("by_students", 8, 1), ("by_minimal_average_age", 2, 0),
        ("by_age_difference", 2, 0), ("by_age_difference", 8, 1), ("that_have_both_sex_students", None, None),
    }


def test_xml_document_layout(spark, small_frames, tmp_path):
    path = str(tmp_path / "result.xml")
    D.write_xml_document(small_frames, path)
    root = ET.fromstring(_document_text(path))
    assert root.tag == "Result"
    sorts = root.findall("sort")
    assert [s.find("sort_type_value").text for s in sorts] == list(R.REPORT_NAMES)
    diff = sorts[2].find("sort_type_value").findall("data")
    assert [[(c.tag, c.text) for c in d] for d in diff] == [
        [("room_id", "2"), ("room_name", "Room #2"), ("age_difference", "0")],
        [("room_id", "8"), ("room_name", "Room #8"), ("age_difference", "None")],
    ]
    assert list(sorts[3].find("sort_type_value")) == []
    back = {(r.report, r.room_id, r.position) for r in D.read_xml_document(spark, path).collect()}
    assert ("that_have_both_sex_students", None, None) in back and ("by_age_difference", 8, 1) in back


def test_documents_escape_names(spark, tmp_path):
    rooms = spark.createDataFrame([(1, 'R<é>&"')], "id int, name string")
    students = spark.createDataFrame([], "id int, name string, birthday timestamp_ntz, sex string, room int")
    frames = R.report_frames(rooms, students, AS_OF)
    D.write_json_document(frames, str(tmp_path / "j"))
    D.write_xml_document(frames, str(tmp_path / "x"))
    assert json.loads(_document_text(str(tmp_path / "j")))[0]["by_students"][0]["room_name"] == 'R<é>&"'
    root = ET.fromstring(_document_text(str(tmp_path / "x")))
    assert root.find("sort/sort_type_value/data/room_name").text == 'R<é>&"'


def test_unsupported_format_writes_nothing(spark, small_frames, tmp_path):
    for bad in ("JSON", " json", "csv", None):
        with pytest.raises(D.UnsupportedFormat):
            D.write_document(small_frames, bad, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_json_datasets_keep_nulls_and_empty_reports(spark, small_frames, tmp_path):
    path = str(tmp_path / "json")
    D.write_json_datasets(small_frames, path)
    lines = [json.loads(l) for p in sorted(glob.glob(f"{path}/by_age_difference/part-*")) for l in open(p) if l.strip()]
    assert {"room_id": 8, "room_name": "Room #8", "age_difference": None} in lines
    assert glob.glob(f"{path}/that_have_both_sex_students/_SUCCESS")
    back = D.read_json_datasets(spark, path)
    assert back.where("report = 'that_have_both_sex_students'").count() == 0
    assert back.where("report = 'by_age_difference' AND room_id = 8 AND age_difference IS NULL").count() == 1


def test_xml_datasets_write_none_for_null(spark, small_frames, tmp_path):
    path = str(tmp_path / "xml")
    D.write_xml_datasets(small_frames, path)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/by_age_difference/part-*")))
    rows = [[(c.tag, c.text) for c in d] for d in ET.fromstring(text).findall("data")]
    assert [("room_id", "8"), ("room_name", "Room #8"), ("age_difference", "None")] in rows
    back = {(r.report, r.room_id, r.age_difference) for r in D.read_xml_datasets(spark, path).collect()}
    assert ("by_age_difference", "8", "None") in back and ("by_age_difference", "2", "0") in back


@pytest.mark.parametrize("kind", ["json", "xml"])
def test_document_in_several_files(spark, small_frames, tmp_path, kind):
    one, several = str(tmp_path / "one"), str(tmp_path / "several")
    D.write_document(small_frames, kind, one)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        D.write_document(small_frames, kind, several)
    finally:
        spark.conf.set(setting, "true")
    assert len(glob.glob(f"{several}/part-*")) > 1
    assert _document_text(several) == _document_text(one)
    assert set(D.read_document(spark, kind, several).collect()) == set(D.read_document(spark, kind, one).collect())


def test_bundle_reads_students_once(spark):
    # what is left to run after the summary was written touches no student
    rooms = spark.createDataFrame([(1, "a")], "id int, name string")
    students = spark.createDataFrame([(1, "x", dt.datetime(2000, 1, 1), "F", 1)], "id int, name string, birthday timestamp_ntz, sex string, room int")
    plan = R.report_bundle(rooms, students)._jdf.queryExecution().optimizedPlan().toString()
    assert "birthday" not in plan
