"""The upload load against the row-at-a-time model, plus the strict array scan."""

from __future__ import annotations

import pandas as pd
import pytest

from data_folders import data_dir
from lodgeflow.jobs import uploads as U
from lodgeflow.plans.upload import load_uploads
from lodgeflow.sources import tables as S
from lodgeflow.sources.json_files import parse_array, parsed_files
from sequential_model import sequential_upload


def _records(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return [{k: (None if v is None or (isinstance(v, float) and pd.isna(v)) else v) for k, v in r.items()} for r in frame.to_dict("records")]


def _ts(v):
    return None if v is None else pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def uploaded(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    store = U.uploaded_store(spark, folder, str(tmp_path_factory.mktemp("store")))
    model = sequential_upload(_records(folder, "kept_rooms"), _records(folder, "kept_students"), _records(folder, "upload_files"))
    return folder, store, model


def test_rooms(uploaded):
    _, store, (rooms, _, _, _) = uploaded
    assert {(r.id, r.name) for r in store.rooms().collect()} == set(rooms.items())


def test_students(uploaded):
    _, store, (_, students, _, _) = uploaded
    got = {(r.id, r.name, _ts(r.birthday), r.sex, r.room) for r in store.students().collect()}
    want = {(i, s["name"], _ts(s["birthday"]), s["sex"], int(s["room"])) for i, s in students.items()}
    assert got == want


def test_rejects(uploaded):
    _, store, (_, _, rejects, _) = uploaded
    assert {(r.file_id, r.pos): r.reason for r in store.table("upload_rejects").collect()} == rejects


def test_run_log(uploaded):
    _, store, (_, _, _, log) = uploaded
    got = {r.upload_run: (r.status, r.rooms_added, r.students_added) for r in store.upload_log().collect()}
    assert got == log


def test_second_upload_load_adds_nothing(spark, uploaded):
    folder, store, _ = uploaded
    before = (store.students().count(), store.loads().count())
    assert load_uploads(store, S.upload_files(spark, folder)) == 0
    assert (store.students().count(), store.loads().count()) == before


# Made-up bodies covering each way a file can be malformed.
@pytest.mark.parametrize(
    "body,problem,count",
    [
        ('[{"id": 1, "name": "A"}]', None, 1),
        ("[]", None, 0),
        ("  [ {\"id\": \"007\"} ]\n", None, 1),
        ("[{'id': 1}]", "not_json", None),
        ('[{"id": 1}] junk', "not_json", None),
        ('[{"id": 1}', "not_json", None),
        ("", "not_json", None),
        ('{"id": 1}', "not_array", None),
        ('[{"id": 1}, 2]', "non_object_element", 2),
    ],
)
def test_parse_array(body, problem, count):
    got_problem, els = parse_array(body)
    assert got_problem == problem
    assert (None if els is None else len(els)) == count


def test_numbers_keep_their_text():
    _, els = parse_array('[{"id": 7, "room": 1.50, "name": null, "sex": "f"}]')
    assert els == [(True, "7", None, None, "f", "1.50")]


def test_reject_reasons_by_run(spark, uploaded):
    folder, store, (_, _, rejects, _) = uploaded
    run_of = {r["file_id"]: r["upload_run"] for r in _records(folder, "upload_files")}
    kind_of = {r["file_id"]: r["kind"] for r in _records(folder, "upload_files")}
    want = {}
    for (file_id, _), reason in rejects.items():
        key = (run_of[file_id], kind_of[file_id], reason)
        want[key] = want.get(key, 0) + 1
    got = {(r.upload_run, r.kind, r.reason): r.rows for r in U.upload_reject_reasons(store, S.upload_files(spark, folder)).collect()}
    assert got == want


def test_files_are_not_parsed_in_large_batches(spark):
    # made up for the test
    files = spark.createDataFrame([(1, "rooms", 1, '[{"id": 1}]')], "file_id long, kind string, upload_run long, body string")
    plan = parsed_files(files)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
