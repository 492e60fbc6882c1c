"""Loads on made-up feeds where single keys hold a third of the rows, against the model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lodgeflow.jobs.loads import reject_reasons
from lodgeflow.operators.first_wins import sharing_a_key
from lodgeflow.plans import reports as R
from lodgeflow.plans.load import decide_students, load_feeds
from lodgeflow.plans.store import Store
from sequential_model import sequential_load

T0 = dt.datetime(2021, 9, 1)


def _feeds(seed: int):
    """Made-up feeds: hot room, hot id, hot batch, one seq copied many times, and odd values."""
    rnd = random.Random(seed)
    kept_rooms = [{"id": 1, "name": "Main Hall"}, {"id": 2, "name": "Annex"}]
    kept_students = [
        {"id": 1, "name": "Kept One", "birthday": dt.datetime(2000, 1, 1), "sex": "F", "room": 1},
    ]
    names = ["Den A", "dén a", "DEN A", "Lab B", "Bay C", "Bay  C", "Rm D ", "Hub E", "Straße", "STRASSE"]
    rooms, students = [], []
    seq = 0
    for batch in range(6):
        for _ in range(8):
            rid = rnd.choice(["3", "4", "0005", "6", "7", None, "8", "+9"])
            name = rnd.choice(names + [None])
            if batch == 4 and rnd.random() < 0.1:
                name = "far too long name"  # an invalid value: batch 4 may be refused
            rooms.append({"seq": seq, "batch_id": batch, "received_at": T0 + dt.timedelta(minutes=seq),
                          "id": rid, "name": name, "extra": None})
            seq += 1
    hot_batch = 2
    for i in range(300):
        batch = hot_batch if i % 3 == 0 else rnd.randrange(6)
        room = "1" if i % 3 == 1 else rnd.choice(["2", "3", "4", "5", "6", "99", "-1", None])
        sid = "42" if i % 3 == 2 else str(rnd.randrange(2, 80))
        birthday = rnd.choice(["2001-12-18T00:00:00", "2000-02-29 12:00:00", "1999-06-01", "2001-12-17T23:59:59.6", None])
        sex = rnd.choice(["M", "F", "f", "m", None])
        if batch == 5 and i % 50 == 0:
            birthday = "2004-02-30T00:00:00"  # an impossible date: batch 5 loads no students
        row = {"seq": seq, "batch_id": batch, "received_at": T0 + dt.timedelta(minutes=seq), "id": sid,
               "name": f"Student {i}", "birthday": birthday, "sex": sex, "room": room, "extra": None}
        students.append(row)
        seq += 1
    # one record delivered 100 times (a third of the student feed again)
    students += [dict(students[10]) for _ in range(100)]
    rnd.shuffle(students)
    return kept_rooms, kept_students, rooms, students


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_skewed_feeds_match_model(spark, tmp_path, seed):
    kept_rooms, kept_students, rooms, students = _feeds(seed)
    room_schema = "seq long, batch_id long, received_at timestamp, id string, name string, extra string"
    student_schema = (
        "seq long, batch_id long, received_at timestamp, id string, name string, birthday string, "
        "sex string, room string, extra string"
    )
    store = Store(spark, str(tmp_path / "store"))
    store.create(
        spark.createDataFrame([(r["id"], r["name"]) for r in kept_rooms], "id int, name string"),
        spark.createDataFrame(
            [(s["id"], s["name"], s["birthday"], s["sex"], s["room"]) for s in kept_students],
            "id int, name string, birthday timestamp_ntz, sex string, room int",
        ),
    )
    room_feed = spark.createDataFrame([tuple(r[c] for c in ("seq", "batch_id", "received_at", "id", "name", "extra")) for r in rooms], room_schema)
    cols = ("seq", "batch_id", "received_at", "id", "name", "birthday", "sex", "room", "extra")
    student_feed = spark.createDataFrame([tuple(s[c] for c in cols) for s in students], student_schema)
    load_feeds(store, room_feed, student_feed)

    want_rooms, want_students, want_rejects, want_log = sequential_load(kept_rooms, kept_students, rooms, students)
    assert {(r.id, r.name) for r in store.rooms().collect()} == {(i, n) for i, (n, _) in want_rooms.items()}
    assert {(r.id, r.room) for r in store.students().collect()} == {(i, int(s["room"])) for i, s in want_students.items()}
    assert {(r.source, r.seq): r.reason for r in store.rejects().collect()} == want_rejects
    got_log = {r.batch_id: (r.rooms_status, r.students_status, r.rooms_added, r.students_added) for r in store.load_log().collect()}
    assert got_log == want_log
    # reports over the skewed result stay consistent: counts per room add up to the stored students
    counts = {r.room_id: r.number_of_students for r in R.by_students(store.rooms(), store.students()).collect()}
    assert sum(counts.values()) == len(want_students)
    assert sum(r.rows for r in reject_reasons(store).collect()) == len(want_rejects)


def test_stored_rows_that_new_ones_can_meet(spark):
    rows = [(i, f"n{i % 40}", None if i % 3 else i) for i in range(200)] + [(None, None, 1)]
    stored = spark.createDataFrame(rows, "id int, name string, extra int")
    ids = spark.createDataFrame([(5,)] * 500 + [(7,), (999,), (None,)], "id int")
    names = spark.createDataFrame([("n1",), ("n5",), (None,)], "name string")
    found = sharing_a_key(stored, {"id": ids, "name": names})
    assert found.columns == stored.columns
    assert sorted(tuple(r)[:2] for r in found.collect()) == sorted((i, n) for i, n, _ in rows if i in (5, 7) or n in ("n1", "n5"))
    assert sharing_a_key(stored, {"id": ids.where("false")}).count() == 0


def test_a_common_room_is_looked_up_without_a_sort(spark, capsys):
    columns = "row_id long, run long, id int, name string, birthday timestamp_ntz, sex string, room int, invalid array<string>, blocked string, unit_bad boolean"
    rows = [(i, 1, i, "Ann", T0, "F", 9 if i == 7 else 1, [], None, False) for i in range(50)]
    students, rooms = spark.createDataFrame(rows, columns), spark.createDataFrame([(1, "Hall")], "id int, name string")
    added = spark.createDataFrame([], "id int, run long")
    accepted, rejects = decide_students(students, rooms, added, students.where("id < 3"))
    rejects.explain()
    assert "ShuffledHashJoin [room" in capsys.readouterr().out
    assert {(r.row_id, r.reason) for r in rejects.collect()} == {(0, "id_taken"), (1, "id_taken"), (2, "id_taken"), (7, "unknown_room")}
    assert accepted.count() == 46
