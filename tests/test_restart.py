"""A stopped or partial load, restarted, ends exactly where one uninterrupted load ends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from lodgeflow.jobs.loads import open_store
from lodgeflow.jobs.uploads import uploaded_store
from lodgeflow.plans import load
from lodgeflow.plans.load import load_feeds
from lodgeflow.plans.upload import load_uploads
from lodgeflow.sources import tables as S


def _state(store):
    return (
        sorted(tuple(r) for r in store.rooms().select("id", "name", "load_batch").collect()),
        sorted(tuple(r) for r in store.students().select("id", "room", "load_batch").collect()),
        sorted(tuple(r) for r in store.load_log().collect()),
        sorted(tuple(r) for r in store.rejects().collect()),
    )


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def uninterrupted(spark, folder, tmp_path_factory):
    store = open_store(spark, folder, str(tmp_path_factory.mktemp("whole")))
    load_feeds(store, S.room_records(spark, folder), S.student_records(spark, folder))
    return _state(store)


def test_stopped_load_leaves_nothing_and_restart_matches(spark, folder, tmp_path, uninterrupted):
    store = open_store(spark, folder, str(tmp_path / "store"))
    before = _state(store)
    # a load that wrote part of its rows and stopped before its line in the log
    stopped = store.begin()
    stopped.write("rooms", spark.createDataFrame([(999999, "Ghost", 0, "ghost")], "id int, name string, load_batch long, name_key string"))
    stopped.write("students", store.students().limit(3))
    assert _state(store) == before
    load_feeds(store, S.room_records(spark, folder), S.student_records(spark, folder))
    assert _state(store) == uninterrupted


def test_load_stopped_between_commits_goes_on_from_there(spark, folder, tmp_path, uninterrupted, monkeypatch):
    store = open_store(spark, folder, str(tmp_path / "store"))
    feeds = S.room_records(spark, folder), S.student_records(spark, folder)
    plan, done = load.plan_load, []

    def stop_at_third(*args):
        if len(done) == 2:
            raise InterruptedError
        done.append(1)
        plan(*args)

    monkeypatch.setattr(load, "plan_load", stop_at_third)
    with pytest.raises(InterruptedError):
        load_feeds(store, *feeds, commit_rows=300)
    kept = {tuple(r) for r in store.load_log().collect()}
    assert kept and kept < set(uninterrupted[2])
    monkeypatch.setattr(load, "plan_load", plan)
    assert load_feeds(store, *feeds, commit_rows=300) > 1
    assert _state(store) == uninterrupted


def test_late_records_are_stored_or_rejected(spark, folder, tmp_path):
    store = open_store(spark, folder, str(tmp_path / "store"))
    rooms, students = S.room_records(spark, folder), S.student_records(spark, folder)
    late = F.col("seq") % 7 == 0
    load_feeds(store, rooms.where(~late), students.where(~late))
    first = {r.id for r in store.students().collect()}
    load_feeds(store, rooms, students)
    assert first < {r.id for r in store.students().collect()}
    for source, feed, stored in (("rooms", rooms, store.rooms()), ("students", students, store.students())):
        kept = [r.seq for r in stored.where("seq is not null").collect()]
        refused = [r.seq for r in store.rejects().where(F.col("source") == source).collect()]
        assert sorted(kept + refused) == sorted(r.seq for r in feed.select("seq").distinct().collect())
    assert load_feeds(store, rooms, students) == 0


def test_loading_early_runs_first_then_all_matches(spark, folder, tmp_path, uninterrupted):
    store = open_store(spark, folder, str(tmp_path / "store"))
    rooms, students = S.room_records(spark, folder), S.student_records(spark, folder)
    cut = sorted({r.batch_id for r in students.select("batch_id").distinct().collect()})[1]
    load_feeds(store, rooms.where(F.col("batch_id") < cut), students.where(F.col("batch_id") < cut))
    load_feeds(store, rooms, students)
    assert _state(store) == uninterrupted


def test_upload_in_two_steps_matches(spark, folder, tmp_path):
    files = S.upload_files(spark, folder)
    whole = uploaded_store(spark, folder, str(tmp_path / "whole"))
    store = open_store(spark, folder, str(tmp_path / "steps"))
    cut = sorted({r.upload_run for r in files.select("upload_run").distinct().collect()})[1]
    load_uploads(store, files.where(F.col("upload_run") < cut))
    load_uploads(store, files)

    def state(s):
        return (
            sorted(tuple(r) for r in s.students().select("id", "room").collect()),
            sorted(tuple(r) for r in s.upload_log().collect()),
            sorted(tuple(r) for r in s.table("upload_rejects").collect()),
        )

    assert state(store) == state(whole)
