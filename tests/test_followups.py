"""Second chances, comparisons, identities, histories and moves against row-at-a-time models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from data_folders import data_dir
from lodgeflow.jobs import followups
from lodgeflow.jobs.loads import loaded_store
from lodgeflow.operators.numbering import number_within
from lodgeflow.operators.rehouse import rehouse
from lodgeflow.plans import identity, recover
from lodgeflow.plans.identity import VALUES, room_identity_groups, student_versions
from lodgeflow.plans.recover import compare_rows, recover_rejects
from lodgeflow.sources import tables as S
from sequential_model import coerce_room, coerce_student, distinct_by_seq, fold, sequential_load, sequential_stream

STUDENTS = "id int, name string, birthday timestamp_ntz, sex string, room int"


def records(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: None if v is None or (isinstance(v, float) and pd.isna(v)) else v for k, v in r.items()} for r in frame.to_dict("records")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    names = ("kept_rooms", "kept_students", "room_records", "student_records")
    return folder, [records(folder, name) for name in names]


def test_numbers_within_keys(spark):
    rows = [(1 if i % 3 else i, i) for i in range(2000)]  # one key holds most rows
    found = defaultdict(list)
    for row in number_within(spark.createDataFrame(rows, "k int, v int").repartition(7), "k", ["v"], "n").collect():
        found[row.k].append((row.v, row.n))
    for pairs in found.values():
        assert [n for _, n in sorted(pairs)] == list(range(1, len(pairs) + 1))


def test_recovered_records(spark, tables):
    folder, (kept_rooms, kept_students, room_rows, student_rows) = tables
    rooms, students, rejects, _ = sequential_load(kept_rooms, kept_students, room_rows, student_rows)
    names, want = {fold(name) for name, _ in rooms.values()}, {}
    order = lambda row: (row["batch_id"], row["seq"])
    for row in sorted(map(coerce_room, distinct_by_seq(room_rows)), key=order):
        key = "rooms", row["seq"]
        if key not in rejects or row["invalid"] or None in (row["id"], row["name"]):
            continue
        if row["id"] not in rooms and fold(row["name"]) not in names:
            rooms[row["id"]] = row["name"], None
            names.add(fold(row["name"]))
            want[key] = row["id"], row["id"], rejects[key]
    for row in sorted(map(coerce_student, distinct_by_seq(student_rows)), key=order):
        key = "students", row["seq"]
        if key not in rejects or row["invalid"] or None in [row[c] for c in ("id", *VALUES)]:
            continue
        if row["room"] in rooms and row["id"] not in students:
            students[row["id"]] = row
            want[key] = row["id"], row["room"], rejects[key]
    store = loaded_store(spark, folder)
    feeds = S.room_records(spark, folder), S.student_records(spark, folder)
    assert {(r.source, r.seq): (r.id, r.room, r.reason) for r in recover_rejects(store, *feeds).collect()} == want
    assert {r.id for r in store.students().collect()} == set(students)
    assert recover_rejects(store, *feeds).count() == 0


def test_stream_and_batch_differences(spark, tables):
    folder, feeds = tables
    batch_rooms, batch_students, _, _ = sequential_load(*feeds)
    stream_rooms, stream_students, _ = sequential_stream(*feeds)
    want = set()
    for source, a, b in (("rooms", {i: name for i, (name, _) in batch_rooms.items()}, stream_rooms), ("students", batch_students, stream_students)):
        for i in a.keys() | b.keys():
            if i in a and i in b:
                pairs = [("name", a[i], b[i])] if source == "rooms" else [(c, a[i][c], b[i][c]) for c in VALUES]
                differing = tuple(c for c, x, y in pairs if x != y)
                if not differing:
                    continue
            else:
                differing = ()
            want.add((source, i, i in a, i in b, differing))
    found = followups.reconcile_stream_with_batch(spark, folder).collect()
    assert {(*row[:4], tuple(row[4])) for row in found} == want


def test_planted_differences(spark):
    a = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id int, name string")
    b = spark.createDataFrame([(1, "A"), (2, "b"), (4, "D")], "id int, name string")
    found = {(r.id, r.in_batch, r.in_stream, *r.differing) for r in compare_rows("rooms", a, b, ("name",)).collect()}
    assert found == {(2, True, True, "name"), (3, True, False), (4, False, True)}


def test_rooms_under_several_ids(spark):
    kept = [(i, f"K{i}") for i in range(1, 6)] + [(9, "Hall")]
    feed = [(i, i, f"C{i}") for i in range(10, 60)] + [(100 + i, i, f"c{i + 1}") for i in range(10, 59)]
    feed += [(300 + i, 1000 + i, "HÁLL") for i in range(500)] + [(900, None, "K1"), (901, 5, None), (902, 2, "far too long a name")]
    rows = [(seq, 1, None if i is None else str(i), name) for seq, i, name in feed]
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    pairs = kept + [(i, name) for _, i, name in feed if i is not None and name is not None and len(name) <= 10]
    for i, name in pairs:
        parent[root(("name", fold(name)))] = root(i)
    groups = defaultdict(set)
    for node in list(parent):
        groups[root(node)].add(node)
    want = {}
    for members in groups.values():
        ids = {m for m in members if isinstance(m, int)}
        want |= {i: (min(ids), len(ids), len(members) - len(ids), len(ids & {i for i, _ in kept})) for i in ids}
    stored = spark.createDataFrame(kept, "id int, name string")
    records = spark.createDataFrame(rows, "seq long, batch_id long, id string, name string")
    assert {r[0]: tuple(r[1:]) for r in room_identity_groups(stored, records).collect()} == want


def test_student_histories(spark, tables):
    folder, (_, kept, _, feed) = tables
    # an id with very many records, made up for the test
    many = [dict(feed[0], seq=10**9 + i, id="777", name="Ann", birthday="2001-02-03", sex="F", room=str(i // 40 % 2)) for i in range(2000)]
    sound = [r for r in map(coerce_student, distinct_by_seq(feed + many)) if not r["invalid"] and None not in [r[c] for c in ("id", *VALUES)]]
    history = defaultdict(list)
    for row in [dict(k, seq=None) for k in kept] + sound:
        values = [row["name"], pd.Timestamp(row["birthday"]), row["sex"], int(row["room"])]
        versions = history[int(row["id"])]
        if not versions or versions[-1][1] != values:
            changed = [c for c, a, b in zip(VALUES, versions[-1][1], values) if a != b] if versions else []
            versions.append((row["seq"], values, changed))
    want = {
        (i, n): (seq, following[0], *values, changed)
        for i, versions in history.items()
        for n, ((seq, values, changed), following) in enumerate(zip(versions, [*versions[1:], (None,)]), 1)
    }
    extra = spark.createDataFrame(
        [(r["seq"], 0, r["id"], r["name"], r["birthday"], r["sex"], r["room"]) for r in many],
        "seq long, batch_id long, id string, name string, birthday string, sex string, room string",
    )
    records = S.student_records(spark, folder).select(extra.columns).unionByName(extra)
    found = student_versions(S.kept_students(spark, folder), records).collect()
    assert {(r.id, r.version): (r.from_seq, r.until_seq, r.name, pd.Timestamp(r.birthday), r.sex, r.room, r.changed) for r in found} == want


@pytest.mark.parametrize("sizes, removed", [({1: 500, 2: 3, 3: 0, 4: 40, 5: 41}, [1, 1, 99]), ({1: 2, 2: 5, 3: 9}, [1]), ({1: 3, 2: 4}, [1, 2]), ({1: 30_000, 2: 0}, [1]), ({1: 3}, [])])
def test_moves_fill_the_emptiest_rooms_evenly(spark, sizes, removed):
    rng = random.Random(1)
    born = dt.datetime(2000, 1, 1)
    homes = [room for room, size in sizes.items() for _ in range(size)] + [77] * 3
    rng.shuffle(homes)
    rooms = spark.createDataFrame([(i, f"R{i}") for i in sizes], "id int, name string")
    students = spark.createDataFrame([(i, "Eve", born, "F", room) for i, room in enumerate(homes)], STUDENTS)
    result = rehouse(rooms, students, spark.createDataFrame([(i,) for i in removed], "room_id int"))
    moves = {r.student_id: (r.old_room, r.new_room) for r in result.moves.collect()}
    assert set(moves) == {i for i, room in enumerate(homes) if room in removed}
    assert all(homes[i] == old for i, (old, _) in moves.items())
    left = set(sizes) - set(removed)
    after = Counter(r.room for r in result.students.collect())
    taken = {new for _, new in moves.values()}
    assert taken <= left if left else taken == {None}
    if taken and left:
        assert max(after[room] for room in taken) <= min(after[room] for room in left) + 1
    assert {r.id for r in result.rooms.collect()} == left and after[77] == 3


def test_histories_take_copies_without_sorting_them_out(spark, monkeypatch):
    kept = {}
    write = identity.materialize
    monkeypatch.setattr(identity, "materialize", lambda frame, purpose: write(kept.setdefault(purpose, frame), purpose))
    born = dt.datetime(2001, 2, 3)
    stored = spark.createDataFrame([(1, "Ann", born, "F", 5)], STUDENTS)
    feed = [(n, 1, "1", name, "2001-02-03", "F", "5") for n, name in ((1, "Ann"), (2, "Anna"), (2, "Anna"), (3, "Anna"), (4, "Ann"))]
    feed = spark.createDataFrame(feed, "seq long, batch_id long, id string, name string, birthday string, sex string, room string")
    found = student_versions(stored, feed).orderBy("version").collect()
    assert [(r.version, r.from_seq, r.until_seq, r.name) for r in found] == [(1, None, 2, "Ann"), (2, 2, 4, "Anna"), (3, 4, None, "Ann")]
    assert "Aggregate" not in kept["student-records"]._jdf.queryExecution().optimizedPlan().toString()


def test_only_refused_records_are_freed_of_copies(spark, monkeypatch):
    kept = []
    write = recover.materialize
    monkeypatch.setattr(recover, "materialize", lambda frame, purpose: write(kept.append(frame) or frame, purpose))
    folder = data_dir("sf0.001")
    recover_rejects(loaded_store(spark, folder), S.room_records(spark, folder), S.student_records(spark, folder))
    plan = kept[1]._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("Aggregate") < plan.find("Join Inner")


def test_only_contested_ids_are_compared_by_value(spark, monkeypatch):
    compared = []
    compare = recover.compare_rows
    monkeypatch.setattr(recover, "compare_rows", lambda source, a, b, columns: compared.extend((a, b)) or compare(source, a, b, columns))
    kept, same, moved = (1, "Den", None), (2, "Lab", 20), (3, "Nook", 30)
    batch = spark.createDataFrame([kept, same, moved, (4, "Loft", 40), (6, "Hall", 60)], "id int, name string, seq long")
    stream = spark.createDataFrame([kept, same, (3, "nook", 31), (5, "Loft", 41), (6, "Hall", 61)], "id int, name string, seq long")
    found = recover.compare_loaded("rooms", batch, stream, ("name",)).collect()
    assert {(r.id, r.in_batch, r.in_stream, *r.differing) for r in found} == {(3, True, True, "name"), (4, True, False), (5, False, True)}
    assert [sorted(r.id for r in frame.collect()) for frame in compared] == [[3, 6], [3, 6]]
