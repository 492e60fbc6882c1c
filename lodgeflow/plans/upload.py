"""Loading uploaded JSON array files onto the stored tables.

Uploads come in runs, each with a rooms file and a students file (a file may
be uploaded again under a new id). Runs load in ascending order; within a
run, rooms files then students files, each by file id, elements in array
order. The rules are those of the feed load with a file in place of a batch:

* a run with a file that is not one JSON array (``not_json``/``not_array``)
  loads nothing;
* a non-object element is an invalid value;
* an invalid room value stores nothing of the run;
* an invalid student value rejects that file's students only.

Elements are converted like feed records and decided by the same steps
(two-key first wins for rooms, first valid row per id for students), with
``(file_id, pos)`` as the row id and ``(upload_run, file_id, pos)`` as the
order. Loaded files are recorded, so a repeated load adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize, scratch_space, stash

from lodgeflow.functions.parse import (
    invalid_list,
    parse_birthday,
    parse_int32,
    parse_sex,
    parse_stored_room_name,
    parse_student_name,
)
from lodgeflow.plans.load import decide_rooms, decide_students, ranges
from lodgeflow.plans.store import Store
from lodgeflow.sources.json_files import elements, parsed_files

UNPARSABLE = ("not_json", "not_array")


def _invalid(flags, is_object):
    return F.when(is_object, invalid_list(flags)).otherwise(F.array(F.lit("element")))


def convert_rooms(els: DataFrame) -> DataFrame:
    rid, name = parse_int32(F.col("id")), parse_stored_room_name(F.col("name"))
    return els.where(F.col("kind") == "rooms").select(
        "file_id", "upload_run", "pos",
        rid.value.alias("id"), name.value.alias("name"),
        _invalid([("id", rid.invalid), ("name", name.invalid)], F.col("is_object")).alias("invalid"),
    )


def convert_students(els: DataFrame) -> DataFrame:
    sid, name, bday = parse_int32(F.col("id")), parse_student_name(F.col("name")), parse_birthday(F.col("birthday"))
    sex, room = parse_sex(F.col("sex")), parse_int32(F.col("room"))
    flags = [("id", sid.invalid), ("name", name.invalid), ("birthday", bday.invalid), ("sex", sex.invalid), ("room", room.invalid)]
    return els.where(F.col("kind") == "students").select(
        "file_id", "upload_run", "pos",
        sid.value.alias("id"), name.value.alias("name"), bday.value.alias("birthday"),
        sex.value.alias("sex"), room.value.alias("room"),
        _invalid(flags, F.col("is_object")).alias("invalid"),
    )


def plan_upload(
    parsed: DataFrame,
    store: Store,
    write: Callable[[str, DataFrame], DataFrame],
) -> None:
    """Decide every element of the parsed upload files against the stored tables.

    ``write(table, frame)`` stores a result table and returns it read back.
    """
    before = store.upload_log().select("upload_run", F.col("status").alias("_before"))  # a run stays rejected
    broken = parsed.where(F.col("problem").isin(*UNPARSABLE))
    unparsable = broken.select("upload_run").distinct().withColumn("_unparsable", F.lit(True))
    els = elements(parsed)
    rooms = convert_rooms(els)
    students = convert_students(els)
    rooms_bad = rooms.groupBy("upload_run").agg(F.max(F.size("invalid") > 0).alias("_rooms_bad"))
    file_bad = students.groupBy("file_id").agg(F.max(F.size("invalid") > 0).alias("_file_bad"))
    runs = stash(
        parsed.select("upload_run").distinct()
        .join(unparsable, "upload_run", "left")
        .join(rooms_bad, "upload_run", "left")
        .join(before, "upload_run", "left")
        .select(
            "upload_run",
            F.coalesce(F.col("_unparsable") | (F.col("_before") == "unparsable"), "_unparsable", F.lit(False)).alias("unparsable"),
            F.coalesce(F.col("_rooms_bad") | (F.col("_before") == "rooms_rejected"), "_rooms_bad", F.lit(False)).alias("rooms_bad"),
        )
    )

    def shaped(frame: DataFrame, unit_bad, extra: list[str]) -> DataFrame:
        return frame.join(runs, "upload_run", "inner").select(
            F.struct("file_id", "pos").alias("row_id"),
            F.col("upload_run").alias("run"),
            F.struct("upload_run", "file_id", "pos").alias("order"),
            "id", "name", *extra, "invalid",
            F.when(F.col("unparsable"), F.lit("run_unparsable")).alias("blocked"),
            unit_bad.alias("unit_bad"),
        )

    room_rows = shaped(rooms, F.col("rooms_bad"), [])
    student_rows = shaped(
        students.join(file_bad, "file_id", "left"),
        F.col("rooms_bad") | F.coalesce(F.col("_file_bad"), F.lit(False)),
        ["birthday", "sex", "room"],
    )
    stored_rooms = store.rooms()
    accepted_rooms, room_rejects = decide_rooms(room_rows, stored_rooms)
    accepted_rooms = write(
        "rooms", accepted_rooms.select("id", "name", F.col("run").alias("load_batch"), "name_key")
    ).withColumnRenamed("load_batch", "run")
    accepted_students, student_rejects = decide_students(student_rows, stored_rooms, accepted_rooms, store.students())
    accepted_students = write(
        "students",
        accepted_students.select("id", "name", "birthday", "sex", "room", F.col("run").alias("load_batch")),
    ).withColumnRenamed("load_batch", "run")

    def reject_rows(frame: DataFrame, kind: str) -> DataFrame:
        return frame.select(
            F.col("row_id.file_id").alias("file_id"), F.col("row_id.pos").alias("pos"), F.lit(kind).alias("kind"), "reason"
        )

    whole_files = broken.select("file_id", F.lit(None).cast("int").alias("pos"), "kind", F.lit("run_unparsable").alias("reason"))
    rejects = reject_rows(room_rejects, "rooms").unionByName(reject_rows(student_rejects, "students")).unionByName(whole_files)

    students_bad = students.join(file_bad.where("_file_bad"), "file_id", "left_semi").select("upload_run").distinct()
    added_r = accepted_rooms.groupBy(F.col("run").alias("upload_run")).agg(F.count(F.lit(1)).alias("rooms_added"))
    added_s = accepted_students.groupBy(F.col("run").alias("upload_run")).agg(F.count(F.lit(1)).alias("students_added"))
    log = (
        runs.join(students_bad.withColumn("_students_bad", F.lit(True)), "upload_run", "left")
        .join(added_r, "upload_run", "left")
        .join(added_s, "upload_run", "left")
        .select(
            "upload_run",
            F.when(F.col("unparsable"), "unparsable")
            .when(F.col("rooms_bad"), "rooms_rejected")
            .when(F.coalesce(F.col("_students_bad"), F.lit(False)), "students_rejected")
            .otherwise("loaded")
            .alias("status"),
            F.coalesce(F.col("rooms_added"), F.lit(0)).cast("long").alias("rooms_added"),
            F.coalesce(F.col("students_added"), F.lit(0)).cast("long").alias("students_added"),
        )
    )
    write("upload_rejects", rejects)
    write("upload_log", log)
    write("upload_files", parsed.select("file_id"))
    runs.unpersist()


def load_uploads(store: Store, files: DataFrame, commit_chars: int = 20_000_000_000) -> int:
    """Load every file that the store has not loaded yet; returns the number of commits.

    Upload runs are committed in ascending ranges of about ``commit_chars``
    characters, as in ``load_feeds``. A file that arrives after its run was
    loaded is decided then.
    """
    with scratch_space(store.spark):
        pending = materialize(parsed_files(files.join(store.table("upload_files"), "file_id", "left_anti")), "uploads")
        sizes = files.select("file_id", F.length("body").alias("size"))
        parts = ranges(pending.join(sizes, "file_id"), "upload_run", F.col("size") + 1, commit_chars)
        for part in parts:
            load = store.begin()
            plan_upload(pending.where(part), store, load.write)
            load.finish("upload")
    return len(parts)
