"""Approximate sizing queries against exact answers computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest

from data_folders import data_dir
from lodgeflow.jobs import feeds as J
from sequential_model import coerce_student, distinct_by_seq

AS_OF = dt.date(2021, 12, 18)


def _age(birthday) -> int:
    b = pd.Timestamp(birthday).to_pydatetime()
    a = AS_OF.year * 10**10 + AS_OF.month * 10**8 + AS_OF.day * 10**6
    n = b.year * 10**10 + b.month * 10**8 + b.day * 10**6 + b.hour * 10**4 + b.minute * 100 + b.second
    return int((a - n) / 10**10) if a >= n else -int((n - a) // 10**10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ids_within_five_percent(spark, scale):
    folder = data_dir(scale)
    rows = pd.read_parquet(f"{folder}/student_records.parquet").to_dict("records")
    ids = defaultdict(set)
    for r in distinct_by_seq([{k: (None if pd.isna(v) else v) for k, v in r.items()} for r in rows]):
        c = coerce_student(r)
        if c["id"] is not None and c["room"] is not None:
            ids[c["room"]].add(c["id"])
    got = {r.room: r.distinct_ids for r in J.approx_distinct_students_per_room(spark, folder).collect()}
    assert set(got) == set(ids)
    for room, members in ids.items():
        assert abs(got[room] - len(members)) <= 0.05 * len(members), room


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quartiles_within_rank_tolerance(spark, scale):
    folder = data_dir(scale)
    rooms = set(pd.read_parquet(f"{folder}/kept_rooms.parquet")["id"].astype(int))
    students = pd.read_parquet(f"{folder}/kept_students.parquet")
    ages = defaultdict(list)
    for room, birthday in zip(students["room"], students["birthday"]):
        if int(room) in rooms:
            ages[int(room)].append(_age(birthday))
    got = {r.room_id: r for r in J.approx_age_quantiles_by_room(spark, folder).collect()}
    assert set(got) == set(ages)
    for room, values in ages.items():
        values.sort()
        n = len(values)
        row = got[room]
        assert row.n == n
        for p, value in ((0.25, row.age_p25), (0.5, row.age_p50), (0.75, row.age_p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (room, p, value)
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n), (room, p)
