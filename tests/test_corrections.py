"""Correcting loads, room peaks, causes of rejects and report changes against row-at-a-time models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from lodgeflow.jobs import followups
from lodgeflow.operators.earlier import nearest
from lodgeflow.plans.changes import report_changes, room_steps
from lodgeflow.plans.corrections import correct, peak_occupancy
from lodgeflow.plans.reports import report_bundle
from lodgeflow.sources import tables as S
from sequential_model import coerce_room, coerce_student, distinct_by_seq, fold, sequential_load
from test_followups import records

VALUES = ("name", "birthday", "sex", "room")
FEEDS = "seq long, batch_id long, id string, name string"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, [records(folder, n) for n in ("kept_rooms", "kept_students", "room_records", "student_records")]


def sequential_corrections(kept_rooms, kept_students, room_rows, student_rows):
    """Rooms, students and per room ``(peak, seq)`` after visiting the records one by one."""
    rooms = {int(r["id"]): r["name"] for r in kept_rooms}
    holder = {fold(name): i for i, name in rooms.items()}
    students = {int(s["id"]): tuple(s[c] for c in VALUES) for s in kept_students}
    held = Counter(s[-1] for s in students.values())
    peaks = {room: (n, None) for room, n in held.items()}
    runs = defaultdict(lambda: ([], []))
    for n, (rows, coerce) in enumerate(((room_rows, coerce_room), (student_rows, coerce_student))):
        for row in distinct_by_seq(rows):
            runs[row["batch_id"]][n].append(coerce(row))
    for _, (new_rooms, new_students) in sorted(runs.items()):
        if any(r["invalid"] for r in new_rooms):
            continue
        for r in new_rooms:
            if None in (r["id"], r["name"]) or holder.get(fold(r["name"]), r["id"]) != r["id"]:
                continue
            if r["id"] in rooms:
                del holder[fold(rooms[r["id"]])]
            rooms[r["id"]] = r["name"]
            holder[fold(r["name"])] = r["id"]
        if any(s["invalid"] for s in new_students):
            continue
        for s in new_students:
            if None in [s[c] for c in ("id", *VALUES)] or s["room"] not in rooms:
                continue
            old = students.get(s["id"])
            students[s["id"]] = tuple(s[c] for c in VALUES)
            if old is None or old[-1] != s["room"]:
                held[s["room"]] += 1
                if old is not None:
                    held[old[-1]] -= 1
                if held[s["room"]] > peaks.get(s["room"], (0, None))[0]:
                    peaks[s["room"]] = held[s["room"]], s["seq"]
    return rooms, students, {room: (*peaks.get(room, (0, None)), held[room]) for room in rooms}


def test_nearest_values_of_a_key(spark):
    rng = random.Random(3)
    rows = [(1 if i % 3 else i % 5, i, rng.choice([None, i])) for i in range(1500)]  # one key holds most rows
    frame = spark.createDataFrame(rows, "k int, o int, v int").repartition(5)
    for later in (False, True):
        last, want = {}, {}
        for k, o, v in reversed(rows) if later else rows:
            want[o] = last.get(k)
            last[k] = last.get(k) if v is None else v
        assert {r.o: r.near for r in nearest(frame, "k", "o", frame.v, "near", later).collect()} == want


def test_corrected_tables_and_peaks(spark, tables):
    folder, feeds = tables
    rooms, students, peaks = sequential_corrections(*feeds)
    found = followups.correcting_load(spark, folder).collect()
    assert {r.id: r.name for r in found if r.source == "rooms"} == rooms
    assert all(r.room == r.id and r.birthday is None for r in found if r.source == "rooms")
    got = {r.id: (r.name, pd.Timestamp(r.birthday), r.sex, r.room) for r in found if r.source == "students"}
    assert got == {i: (n, pd.Timestamp(b), s, int(room)) for i, (n, b, s, room) in students.items()}
    assert len(found) == len(rooms) + len(students)
    assert {r.room_id: tuple(r[1:]) for r in followups.peak_room_occupancy(spark, folder).collect()} == peaks


@pytest.mark.parametrize("seed", [1, 2])
def test_rooms_that_pass_names_on(spark, seed):
    # few ids and names, made up for the test, so that most records depend on earlier ones
    rng = random.Random(seed)
    kept = [{"id": i, "name": f"N{i}"} for i in range(4)]
    room_rows = [
        {"seq": n, "batch_id": n // 20, "id": str(rng.randrange(12)), "name": rng.choice("Nn") + str(rng.randrange(9))} for n in range(160)
    ]
    student_rows = [
        dict(seq=n, batch_id=n // 50, id=str(rng.randrange(25)), name="Ann", birthday="2001-02-03", sex="F", room=str(rng.choice([1, 1, 5, 11])))
        for n in range(400)
    ]
    rooms, students, peaks = sequential_corrections(kept, [], room_rows, student_rows)
    load = correct(
        spark.createDataFrame([(r["id"], r["name"]) for r in kept], "id int, name string"),
        spark.createDataFrame([], "id int, name string, birthday timestamp_ntz, sex string, room int"),
        spark.createDataFrame([tuple(r.values()) for r in room_rows], FEEDS),
        spark.createDataFrame([tuple(r.values()) for r in student_rows], f"{FEEDS}, birthday string, sex string, room string"),
    )
    assert {r.id: r.name for r in load.rooms.collect()} == rooms
    assert {r.id: r.room for r in load.students().collect()} == {i: s[-1] for i, s in students.items()}
    assert {r.room_id: tuple(r[1:]) for r in peak_occupancy(load).collect()} == peaks


def test_causes_of_rejects(spark, tables):
    folder, feeds = tables
    _, _, rejects, _ = sequential_load(*feeds)
    order = lambda r: (r["batch_id"], r["seq"])
    rooms = sorted(map(coerce_room, distinct_by_seq(feeds[2])), key=order)
    students = sorted(map(coerce_student, distinct_by_seq(feeds[3])), key=order)
    broken, named = {}, {}
    for source, rows in (("rooms", rooms), ("students", students)):
        for row in rows:
            if row["invalid"]:
                broken.setdefault(row["batch_id"], (source, row["seq"], None, "invalid_value"))
    for row in rooms:
        named.setdefault(row["id"], row)

    def cause(source, row):
        reason = rejects[source, row["seq"]]
        if reason == "batch_rejected":
            return broken[row["batch_id"]]
        if reason != "unknown_room":
            return source, row["seq"], None, reason
        first = named.get(row["room"])
        if first is None or first["batch_id"] > row["batch_id"]:
            return "missing", None, row["room"], reason
        return cause("rooms", first)

    want = defaultdict(lambda: [0, 0])
    for n, (source, rows) in enumerate((("rooms", rooms), ("students", students))):
        for row in rows:
            if (source, row["seq"]) in rejects:
                want[cause(source, row)][n] += 1
    found = followups.reject_causes(spark, folder).collect()
    assert {tuple(r[:4]): [r.lost_rooms, r.lost_students] for r in found} == want
    assert len(found) == len(want)


def test_report_changes_lead_from_report_to_report(spark):
    # a few runs made up for the test; every intermediate report is computed anew
    rng = random.Random(5)
    when = lambda: rng.choice([None, 3, 4, 7, 9, 12])
    rooms = [(i, f"R{i}", when()) for i in range(14)]
    born = lambda: pd.Timestamp(rng.randrange(1980, 2010), 1, 1).to_pydatetime()
    stored = {i: run for i, _, run in rooms}
    students = []
    for i in range(60):
        room, run = rng.randrange(12), when()
        students.append((i, "Eve", born(), rng.choice("FM"), room, max((r for r in (run, stored[room]) if r), default=None)))
    all_rooms = spark.createDataFrame(rooms, "id int, name string, load_batch long")
    all_students = spark.createDataFrame(students, "id int, name string, birthday timestamp_ntz, sex string, room int, load_batch long")
    found = defaultdict(dict)
    for r in report_changes(all_rooms, all_students).collect():
        found[r.batch_id][r.report, r.room_id] = (r.change, *r[4:])

    def reports(run):
        until = f"load_batch is null or load_batch <= {run}"
        return {(r.report, r.room_id): tuple(r[2:]) for r in report_bundle(all_rooms.where(until), all_students.where(until)).collect()}

    before = reports(0)
    for run in (3, 4, 7, 9, 12):
        after = reports(run)
        want = {key: ("changed" if key in before else "added", *row) for key, row in after.items() if before.get(key) != row}
        want |= {key: ("removed", before[key][0], *[None] * 5) for key in before.keys() - after.keys()}
        assert found[run] == want
        before = after


def test_steps_that_keep_a_figure_are_ranked_once(spark):
    born = pd.Timestamp(2001, 2, 3).to_pydatetime()
    rooms = spark.createDataFrame([(1, "A", 1)], "id int, name string, load_batch long")
    students = [(i, "Eve", born, "F", 1, i) for i in range(1, 5)]  # one more of the same age in each run
    students = spark.createDataFrame(students, "id int, name string, birthday timestamp_ntz, sex string, room int, load_batch long")
    runs = spark.range(1, 5).select(F.col("id").alias("load_batch"), F.col("id").alias("run"))
    steps = room_steps(rooms, students, runs, 5, "2021-12-18").orderBy("since").collect()
    assert [(r.since, r.number_of_students, r.average_until, r.difference_until) for r in steps] == [
        (1, 1, 5, 5), (2, 2, None, None), (3, 3, None, None), (4, 4, None, None)
    ]


def test_report_changes_end_at_the_last_reports(spark):
    folder = data_dir("sf0.01")
    current = {(r.report, r.room_id): tuple(r[2:]) for r in report_bundle(S.kept_rooms(spark, folder), S.kept_students(spark, folder)).collect()}
    for r in sorted(followups.report_changes_by_run(spark, folder).collect(), key=lambda r: r.batch_id):
        key = r.report, r.room_id
        assert (key in current) == (r.change != "added")
        if r.change == "removed":
            del current[key]
        else:
            current[key] = tuple(r[4:])
    from lodgeflow.jobs.loads import feed_report_bundle

    assert current == {(r.report, r.room_id): tuple(r[2:]) for r in feed_report_bundle(spark, folder).collect()}


def test_empty_feeds_change_nothing(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")
    born = pd.Timestamp(2001, 2, 3).to_pydatetime()
    students = spark.createDataFrame([(7, "Ann", born, "F", 1)], "id int, name string, birthday timestamp_ntz, sex string, room int")
    feed = spark.createDataFrame([], FEEDS)
    load = correct(rooms, students, feed, spark.createDataFrame([], f"{FEEDS}, birthday string, sex string, room string"))
    assert sorted(load.rooms.collect()) == [(1, "A"), (2, "B")]
    assert [r.id for r in load.students().collect()] == [7]
    assert sorted(peak_occupancy(load).collect()) == [(1, 1, None, 1), (2, 0, None, 0)]
    never = F.lit(None).cast("long")
    assert report_changes(rooms.withColumn("load_batch", never), students.withColumn("load_batch", never)).count() == 0
