"""What the load, stream and export jobs return, against reports and rejects worked out row by row."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd
import pytest

from data_folders import data_dir
from lodgeflow.jobs import loads, streams, uploads
from sequential_model import coerce_student, distinct_by_seq, sequential_load, sequential_stream, sequential_upload
from test_followups import records

COLUMNS = ("room_id", "room_name", "number_of_students", "average_age", "age_difference", "female_students_number", "male_students_number")
FEEDS = ("kept_rooms", "kept_students", "room_records", "student_records")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    return [records(folder, name) for name in FEEDS]


@pytest.fixture(scope="module")
def loaded(tables):
    return sequential_load(*tables)


def plain_reports(rooms, students):
    """The four reports on 18 December 2021, as lists of rows."""
    day = dt.datetime(2021, 12, 18)
    ages, sexes = defaultdict(list), defaultdict(list)
    for s in students:
        born = pd.Timestamp(s["birthday"]).to_pydatetime()
        ages[int(s["room"])].append(day.year - born.year - (born.replace(year=2000) > day.replace(year=2000)))
        sexes[int(s["room"])].append(s["sex"])
    by_id = sorted(rooms.items())
    means = sorted(((2 * sum(a) + len(a)) // (2 * len(a)), i) for i, a in ages.items())
    spreads = sorted((min(ages[i]) - max(ages[i]) if ages[i] else 1, i) for i in rooms)
    mixed = [(i, name) for i, name in by_id if {*sexes[i]} == {"F", "M"}]
    row = lambda i, **values: {"room_id": i, "room_name": rooms[i], **values}
    return {
        "by_students": [row(i, number_of_students=len(ages[i])) for i in rooms],
        "by_minimal_average_age": [row(i, average_age=mean) for mean, i in means[:6]],
        "by_age_difference": [row(i, age_difference=None if minus > 0 else -minus) for minus, i in spreads[:5]],
        "that_have_both_sex_students": [
            row(
                i,
                number_of_students=len(ages[i]),
                female_students_number=f"{sexes[i].count('F'):,}",
                male_students_number=f"{sexes[i].count('M'):,}",
            )
            for i, _ in mixed
        ],
    }


def long_rows(reports):
    return {(name, *(row.get(c) for c in COLUMNS)) for name, rows in reports.items() for row in rows}


def test_reports_after_the_load(spark, folder, loaded):
    rooms, students, _, _ = loaded
    want = long_rows(plain_reports({i: name for i, (name, _) in rooms.items()}, students.values()))
    found = loads.feed_report_bundle(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_reports_after_the_streams(spark, folder, tables):
    rooms, students, _ = sequential_stream(*tables)
    found = streams.stream_report_bundle(spark, folder).collect()
    assert {tuple(r) for r in found} == long_rows(plain_reports(rooms, students.values()))


@pytest.mark.parametrize("output_format", ["json", "xml"])
def test_exported_reports_after_the_uploads(spark, folder, tables, output_format):
    rooms, students, _, _ = sequential_upload(*tables[:2], records(folder, "upload_files"))
    job = {"json": uploads.load_and_export_json, "xml": uploads.load_and_export_xml}[output_format]
    found = defaultdict(dict)
    for report, room_id, position, text in job(spark, folder).collect():
        row = json.loads(text) if output_format == "json" else {child.tag: child.text for child in ET.fromstring(text)}
        assert int(row["room_id"]) == room_id and position not in found[report]
        found[report][position] = row
    want = plain_reports(rooms, students.values())
    assert set(found) == set(want)
    for report, rows in want.items():
        got = [row for _, row in sorted(found[report].items())]
        if output_format == "xml":
            rows = [{c: str(value) for c, value in row.items()} for row in rows]
        if report == "by_students":
            got, rows = (sorted(x, key=lambda row: int(row["room_id"])) for x in (got, rows))
        assert got == rows
        assert all(list(a) == list(b) for a, b in zip(got, rows))


def test_students_without_a_room_in_time(spark, folder, tables, loaded):
    rooms, _, rejects, _ = loaded
    never, later = set(), set()
    for s in map(coerce_student, distinct_by_seq(tables[3])):
        key = s["seq"], s["batch_id"], s["room"]
        if s["room"] is not None and s["room"] not in rooms:
            never.add(key)
        if rejects.get(("students", s["seq"])) == "unknown_room" and (rooms.get(s["room"], (None, None))[1] or -1) > s["batch_id"]:
            later.add((*key, rooms[s["room"]][1]))
    assert never and later
    assert sorted(tuple(r) for r in loads.orphan_students(spark, folder).collect()) == sorted(never)
    assert sorted(tuple(r) for r in loads.early_students(spark, folder).collect()) == sorted(later)


def test_removals_after_the_load(spark, folder, loaded):
    rooms, students, _, _ = loaded
    gone = {r["room_id"] for r in records(folder, "room_removals")} & set(rooms)
    want = [("rooms", i, i) for i in gone] + [("students", i, int(s["room"])) for i, s in students.items() if int(s["room"]) in gone]
    assert sorted(tuple(r) for r in loads.cascade_after_load(spark, folder).collect()) == sorted(want)


def test_loose_forms_load_as_on_a_lenient_server(spark, tmp_path):
    """Made-up records in forms that only the lenient load takes; one run holds a value that neither takes."""
    start = dt.datetime(2021, 9, 1)
    feed = "seq long, batch_id long, received_at timestamp, id string, name string"
    born = dt.datetime(2000, 1, 1)
    rows = {
        "kept_rooms": ([(1, "Hall")], "id long, name string"),
        "kept_students": ([(5, "Eve", born, "F", 1)], "id long, name string, birthday timestamp_ntz, sex string, room int"),
        "room_records": ([(1, 1, start, " 7.4 ", "Loft         ", None), (2, 1, start, "8", "LÖFT      ", None)], f"{feed}, extra string"),
        "student_records": (
            [
                (1, 1, start, "1e1", "Ann", "2001/2/3 4.5.6", "1", "7", None),
                (2, 1, start, "11", "Bob", "010203", "m ", "0.6", None),
                (3, 1, start, " 5", "Cy", "2001-02-03", "F", "1", None),
                (4, 1, start, "12", "Dee", "2001-02-03", "F", "8", None),
                (5, 2, start, "13", "Fay", "2001-02-03", "F", "1", None),
                (6, 2, start, "14", "Gus", "2001-02-30", "M", "1", None),
            ],
            f"{feed}, birthday string, sex string, room string, extra string",
        ),
    }
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(tuple(r) for r in loads.mysql_compatible_load(spark, str(tmp_path)).collect()) == [
        (5, "Eve", born, "F", 1),
        (10, "Ann", dt.datetime(2001, 2, 3, 4, 5, 6), "M", 7),
        (11, "Bob", dt.datetime(2001, 2, 3), "M", 1),
    ]
    assert [r.id for r in loads.load_students(spark, str(tmp_path)).collect()] == [5]
