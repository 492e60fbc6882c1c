"""Job-level guarantees: unsupported formats fail before any work, exports replace earlier output."""

from __future__ import annotations

import glob
import json

import pytest

from data_folders import data_dir
from lodgeflow.jobs import exports as X
from lodgeflow.jobs import uploads as U
from lodgeflow.sinks.documents import UnsupportedFormat


@pytest.mark.parametrize("fmt", ["JSON", "xml ", "csv", "", None])
def test_export_refuses_before_reading(spark, tmp_path, fmt):
    missing = str(tmp_path / "no-such-folder")  # nothing can be read from here
    with pytest.raises(UnsupportedFormat):
        X.export_reports(spark, missing, fmt, str(tmp_path / "out"))
    with pytest.raises(UnsupportedFormat):
        U.load_and_export(spark, missing, fmt, str(tmp_path / "out2"))
    assert not (tmp_path / "out").exists() and not (tmp_path / "out2").exists()


def test_export_replaces_earlier_output(spark, tmp_path):
    folder = data_dir("sf0.001")
    path = str(tmp_path / "result")
    X.export_reports(spark, folder, "xml", path)
    rows = X.export_reports(spark, folder, "json", path).count()
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    document = json.loads(text)
    assert [next(iter(d)) for d in document] == [
        "by_students", "by_minimal_average_age", "by_age_difference", "that_have_both_sex_students"
    ]
    assert rows == sum(max(1, len(next(iter(d.values())))) for d in document)
