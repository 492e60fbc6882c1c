"""The Spark load against the row-at-a-time model, on the test tables and the odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from lodgeflow.jobs import feeds as feed_jobs
from lodgeflow.jobs import loads as L
from lodgeflow.plans import load
from lodgeflow.plans.load import load_feeds
from lodgeflow.sources import tables as S
from sequential_model import sequential_load, unique_keys_first_wins


def _records(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return [
        {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in row.items()}
        for row in frame.to_dict("records")
    ]


def _ts(v):
    return None if v is None else pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    store = L.loaded_store(spark, folder, str(tmp_path_factory.mktemp("store")))
    model = sequential_load(
        _records(folder, "kept_rooms"),
        _records(folder, "kept_students"),
        _records(folder, "room_records"),
        _records(folder, "student_records"),
    )
    return folder, store, model


def test_rooms_match_model(loaded):
    _, store, (rooms, _, _, _) = loaded
    got = {(r.id, r.name, r.load_batch) for r in store.rooms().collect()}
    assert got == {(i, name, b) for i, (name, b) in rooms.items()}


def test_students_match_model(loaded):
    _, store, (_, students, _, _) = loaded
    got = {(r.id, r.name, _ts(r.birthday), r.sex, r.room) for r in store.students().collect()}
    want = {(i, s["name"], _ts(s["birthday"]), s["sex"], int(s["room"])) for i, s in students.items()}
    assert got == want


def test_rejects_match_model(loaded):
    _, store, (_, _, rejects, _) = loaded
    got = {(r.source, r.seq): r.reason for r in store.rejects().collect()}
    assert got == rejects


def test_run_log_matches_model(loaded):
    _, store, (_, _, _, log) = loaded
    got = {r.batch_id: (r.rooms_status, r.students_status, r.rooms_added, r.students_added) for r in store.load_log().collect()}
    assert got == log


def test_reload_adds_nothing(spark, loaded):
    folder, store, _ = loaded
    before = (store.rooms().count(), store.students().count(), store.loads().count())
    assert load_feeds(store, S.room_records(spark, folder), S.student_records(spark, folder)) == 0
    assert (store.rooms().count(), store.students().count(), store.loads().count()) == before


def test_unique_keys_first_wins_matches_model(spark):
    folder = data_dir("sf0.01")
    got = {tuple(r) for r in feed_jobs.unique_keys_first_wins(spark, folder).collect()}
    assert got == set(unique_keys_first_wins(_records(folder, "room_records")))


def test_integrity_check_passes_after_load(spark):
    assert L.stored_integrity_check(spark, data_dir("sf0.001")).count() == 0


def test_integrity_check_finds_broken_rows(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "a"), (3, "B")], "id int, name string")
    students = spark.createDataFrame(
        [(1, "Ann", "2001-01-01 00:00:00.5", "F", 1), (1, "Bob", "2001-01-01 00:00:00", "X", 9)],
        "id int, name string, birthday string, sex string, room int",
    ).withColumn("birthday", F.col("birthday").cast("timestamp_ntz"))
    got = {tuple(r) for r in L.integrity_violations(rooms, students).collect()}
    assert got == {
        ("rooms", 1, "duplicate_name"),
        ("rooms", 2, "duplicate_name"),
        ("students", 1, "duplicate_id"),
        ("students", 1, "fractional_second"),
        ("students", 1, "bad_sex"),
        ("students", 1, "unknown_room"),
    }


def test_reject_reasons_match_model(loaded):
    _, store, (_, _, rejects, _) = loaded
    want = {}
    for (source, seq), reason in rejects.items():
        want[(source, reason)] = want.get((source, reason), 0) + 1
    got = {}
    for r in L.reject_reasons(store).collect():
        got[(r.source, r.reason)] = got.get((r.source, r.reason), 0) + r.rows
    assert got == want


def test_occupancy_by_run_matches_model(loaded):
    _, store, (_, students, _, _) = loaded
    added = {}
    for s in students.values():
        key = (int(s["room"]), s["load_batch"])
        added[key] = added.get(key, 0) + 1
    totals, running = {}, {}
    for room, batch in sorted(added, key=lambda k: (k[0], -1 if k[1] is None else k[1])):
        running[room] = running.get(room, 0) + added[(room, batch)]
        totals[(room, batch)] = (added[(room, batch)], running[room])
    got = {(r.room_id, r.batch_id): (r.students_added, r.students_total) for r in L.occupancy_by_run(store).collect()}
    assert got == totals


def test_room_history_matches_model(loaded):
    _, store, (rooms, students, _, _) = loaded
    added = Counter((int(s["room"]), s["load_batch"]) for s in students.values())
    filled = {room for room, _ in added}
    want = {(room, rooms[room][1], run, n) for (room, run), n in added.items()}
    want |= {(room, stored, None, 0) for room, (_, stored) in rooms.items() if room not in filled}
    got = L.room_history(store).collect()
    assert {(r.room_id, r.stored_in_run, r.student_run, r.students_added) for r in got} == want and len(got) == len(want)


def test_rooms_load_without_students(spark, loaded):
    folder, _, (rooms, _, _, _) = loaded
    assert {(r.id, r.name) for r in L.load_rooms(spark, folder).collect()} == {(i, name) for i, (name, _) in rooms.items()}


def test_students_are_decided_by_their_keys_alone(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(load, "materialize", lambda frame, purpose: kept.setdefault(purpose, frame))
    columns = "row_id long, run long, id int, name string, birthday timestamp_ntz, sex string, room int, invalid array<string>, blocked string, unit_bad boolean"
    born = dt.datetime(2001, 2, 3)
    rows = [(n, 1, i, "Ann", born, "F", room, [], None, False) for n, i, room in ((1, 7, 1), (1, 7, 1), (2, 7, 1), (3, 8, 2), (4, 9, 1))]
    rooms, students = spark.createDataFrame([(1,)], "id int"), spark.createDataFrame([(9,)], "id int")
    none = spark.createDataFrame([], "id int, run long")
    accepted, rejects = load.decide_students(spark.createDataFrame(rows, columns), rooms, none, students)
    assert [(r.row_id, r.id, r.name) for r in accepted.collect()] == [(1, 7, "Ann")]  # one of two copies
    assert {(r.row_id, r.reason) for r in rejects.collect()} == {(2, "id_taken"), (3, "unknown_room"), (4, "id_taken")}
    assert kept["accepted-students"].columns == ["row_id"]


def test_early_students_read_only_keys(spark):
    plan = L.early_students(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    by_number = [line for line in plan.splitlines() if "Aggregate [seq" in line]
    assert by_number and not any("sex#" in line for line in by_number)
