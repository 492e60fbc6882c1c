"""The streaming load against the arrival-order model; replays add nothing."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from data_folders import data_dir
from lodgeflow.jobs import streams as ST
from lodgeflow.operators import lifetimes
from lodgeflow.operators.lifetimes import first_of_key_until
from lodgeflow.plans import reports as R
from lodgeflow.plans.store import ROOM_ROWS, STUDENT_ROWS, Load
from lodgeflow.streaming.feeds import apply_micro_batch, as_events, removal_events, room_occupancy, stream_store, without_copies
from sequential_model import sequential_stream


def _records(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: (None if v is None or (isinstance(v, float) and pd.isna(v)) else v) for k, v in r.items()} for r in frame.to_dict("records")]


def _ts(v):
    return None if v is None else pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    folder = data_dir("sf0.01")
    store = ST.streamed_store(spark, folder, str(tmp_path_factory.mktemp("stream")))
    model = sequential_stream(
        _records(folder, "kept_rooms"), _records(folder, "kept_students"),
        _records(folder, "room_records"), _records(folder, "student_records"),
    )
    return folder, store, model


def test_stream_rooms(streamed):
    _, store, (rooms, _, _) = streamed
    assert {(r.id, r.name) for r in store.rooms().collect()} == set(rooms.items())


def test_stream_students(streamed):
    _, store, (_, students, _) = streamed
    got = {(r.id, _ts(r.birthday), r.sex, r.room) for r in store.students().collect()}
    want = {(i, _ts(s["birthday"]), s["sex"], int(s["room"])) for i, s in students.items()}
    assert got == want


def test_stream_quarantine(streamed):
    _, store, (_, _, rejects) = streamed
    assert {(r.source, r.seq): r.reason for r in store.rejects().collect()} == rejects


def test_occupancy_matches_report(streamed):
    _, store, _ = streamed
    got = {tuple(r) for r in room_occupancy(store).collect()}
    want = {tuple(r) for r in R.by_students(store.rooms(), store.students()).collect()}
    assert got == want


def test_replayed_epoch_is_skipped(spark, streamed):
    folder, store, _ = streamed
    before = (store.rooms().count(), store.students().count(), store.loads().count())
    replayed = store.loads().where("kind like 'stream:%'").first().kind.split(":")[1]
    feed = spark.read.parquet(f"{folder}/room_records.parquet")
    apply_micro_batch(store, feed.selectExpr("'rooms' AS source", "seq", "batch_id", "received_at", "id", "name",
                                             "CAST(NULL AS STRING) AS birthday", "CAST(NULL AS STRING) AS sex",
                                             "CAST(NULL AS STRING) AS room"), 0, replayed)
    assert (store.rooms().count(), store.students().count(), store.loads().count()) == before


def test_epochs_of_a_new_query_are_not_replays(spark, tmp_path):
    """A new checkpoint starts at epoch 0 again; its records must still be stored or rejected."""
    store = stream_store(spark, str(tmp_path / "store"))
    store.create(
        spark.createDataFrame([(1, "Hall")], "id int, name string"),
        spark.createDataFrame([], "id int, name string, birthday timestamp_ntz, sex string, room int"),
    )
    schema = (
        "source string, seq long, batch_id long, received_at timestamp, id string, name string, "
        "birthday string, sex string, room string"
    )
    for query, number in (("first", 2), ("second", 3)):
        row = ("rooms", number, number, dt.datetime(2021, 9, number), str(number), f"Room {number}", None, None, None)
        apply_micro_batch(store, spark.createDataFrame([row], schema), 0, query)
    assert sorted(r.id for r in store.rooms().collect()) == [1, 2, 3]


def test_an_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from lodgeflow.plans.store import Store

    (tmp_path / "loads").mkdir()
    (tmp_path / "loads" / "part-0.parquet").write_text("no Parquet: made up for the test")
    with pytest.raises(Exception) as error:
        Store(spark, str(tmp_path)).exists()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_redelivered_records_are_applied_once(spark, streamed):
    folder, store, _ = streamed
    before = (store.rooms().count(), store.students().count(), store.rejects().count())
    rooms = spark.read.parquet(f"{folder}/room_records.parquet").selectExpr(
        "'rooms' AS source", "seq", "batch_id", "received_at", "id", "name",
        "CAST(NULL AS STRING) AS birthday", "CAST(NULL AS STRING) AS sex", "CAST(NULL AS STRING) AS room",
    )
    students = spark.read.parquet(f"{folder}/student_records.parquet").selectExpr(
        "'students' AS source", "seq", "batch_id", "received_at", "id", "name", "birthday", "sex", "room"
    )
    apply_micro_batch(store, rooms.unionByName(students), 1000)
    assert (store.rooms().count(), store.students().count(), store.rejects().count()) == before


def made_up_feeds(seed):
    """Few ids and names, so that records meet; late invalid values; rooms removed and delivered again."""
    rng = random.Random(seed)
    start = dt.datetime(2021, 9, 1)

    def when():
        return start + dt.timedelta(minutes=rng.randrange(400))

    names = ["Hall", "hall", "Den", "dén", "Attic", "Loft", "Nook", None]
    rooms = [
        {"seq": i, "batch_id": rng.randrange(8), "received_at": when(), "id": rng.choice(["1", "2", "3", "04", None]), "name": rng.choice(names)}
        for i in range(60)
    ]
    students = [
        {
            "seq": i, "batch_id": rng.randrange(12), "received_at": when(), "id": str(rng.randrange(25)), "name": "Ann",
            "birthday": "2001-02-03", "sex": rng.choice("MF"), "room": rng.choice("12349"),
        }
        for i in range(200)
    ]
    rooms[7]["id"], students[9]["sex"], students[90]["room"] = "x", "?", "1.5"
    removals = [{"removal_id": i, "room_id": rng.randrange(1, 5), "requested_at": when()} for i in range(25)]
    return rooms, students, removals


ROOM_FEED = "seq long, batch_id long, received_at timestamp, id string, name string"
STUDENT_FEED = ROOM_FEED + ", birthday string, sex string, room string"


@pytest.mark.parametrize("parts, in_order, with_removals", [(4, True, False), (4, True, True), (3, False, True)])
def test_how_the_stream_is_cut_does_not_matter(spark, tmp_path, parts, in_order, with_removals):
    rooms, students, removals = made_up_feeds(parts)
    removals = removals if with_removals else []
    kept_rooms = [{"id": 1, "name": "Main"}, {"id": 9, "name": "Nook"}]
    kept_students = [{"id": i, "name": "Eve", "birthday": dt.datetime(2000, 1, 1), "sex": "F", "room": 1 + 8 * (i % 2)} for i in range(5)]
    store = stream_store(spark, str(tmp_path / "store"))
    store.create(
        spark.createDataFrame([tuple(r.values()) for r in kept_rooms], "id int, name string"),
        spark.createDataFrame([tuple(s.values()) for s in kept_students], "id int, name string, birthday timestamp_ntz, sex string, room int"),
    )

    def rows(records, schema):
        return spark.createDataFrame([tuple(r.values()) for r in records], schema)

    events = (
        as_events(rows(rooms, ROOM_FEED), "rooms")
        .unionByName(as_events(rows(students, STUDENT_FEED), "students"))
        .unionByName(removal_events(rows(removals, "removal_id long, room_id int, requested_at timestamp")))
        .collect()
    )
    if in_order:
        events.sort(key=lambda event: event.received_at)
    else:
        random.Random(1).shuffle(events)
    schema = "source string, " + STUDENT_FEED
    for epoch in range(parts):
        part = events[epoch * len(events) // parts : (epoch + 1) * len(events) // parts]
        apply_micro_batch(store, spark.createDataFrame(part, schema), epoch)
    want_rooms, want_students, want_rejects = sequential_stream(kept_rooms, kept_students, rooms, students, removals)
    assert {r.id: r.name for r in store.rooms().collect()} == want_rooms
    assert {r.id: r.room for r in store.students().collect()} == {i: int(s["room"]) for i, s in want_students.items()}
    assert {(r.source, r.seq): r.reason for r in store.rejects().collect()} == want_rejects
    assert {tuple(r) for r in room_occupancy(store).collect()} == {tuple(r) for r in R.by_students(store.rooms(), store.students()).collect()}


def test_replayed_feeds_match_the_model(spark):
    folder = data_dir("sf0.01")
    rooms, students, _ = sequential_stream(*(_records(folder, t) for t in ("kept_rooms", "kept_students", "room_records", "student_records", "room_removals")))
    got = {tuple(r) for r in ST.replay_loads_and_removals(spark, folder).collect()}
    assert got == {("rooms", i, name, i) for i, name in rooms.items()} | {("students", i, s["name"], int(s["room"])) for i, s in students.items()}


def test_records_of_new_runs_are_stored_without_a_look_up(spark, tmp_path, monkeypatch):
    plans = {}
    write = Load.write

    def recorded(load, name, frame):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return write(load, name, frame)

    monkeypatch.setattr(Load, "write", recorded)
    store = stream_store(spark, str(tmp_path / "store"))
    store.create(*(spark.createDataFrame([], schema) for schema in (ROOM_ROWS, STUDENT_ROWS)))
    feed = spark.createDataFrame(
        [(1, 1, dt.datetime(2021, 9, 1), "5", "Five")], "seq long, batch_id long, received_at timestamp, id string, name string"
    )
    apply_micro_batch(store, as_events(feed, "rooms"), 0, "first")
    assert "Join" not in plans["events"]
    apply_micro_batch(store, as_events(feed, "rooms"), 1, "first")  # the same record again
    assert "Join" in plans["events"] and store.table("events").count() == 1


def test_first_of_a_key_holds_it_until_its_end(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(5), n, n + rng.randrange(1, 9) if rng.random() < 0.7 else None) for n in range(60)]
    want, held = set(), {}
    for key, order, until in rows:
        if key not in held or held[key] is not None and order >= held[key]:
            held[key] = until
            want.add((key, order))
    found = first_of_key_until(spark.createDataFrame(rows, "id int, order int, until int"), "id")
    assert {(r.id, r.order) for r in found.collect()} == want


def test_first_of_a_key_writes_only_what_it_accepts(spark, monkeypatch):
    written = []
    write = lifetimes.materialize
    monkeypatch.setattr(lifetimes, "materialize", lambda frame, purpose: write(written.append(frame.count()) or frame, purpose))
    rows = spark.createDataFrame([(n % 3, n, None) for n in range(30)], "id int, order int, until int")
    assert first_of_key_until(rows, "id").count() == 3
    assert written == [3]


def test_copies_are_found_by_number(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "b")], "seq long, name string")
    assert sorted(map(tuple, without_copies(rows).collect())) == [(1, "a"), (2, "b"), (3, "b")]
