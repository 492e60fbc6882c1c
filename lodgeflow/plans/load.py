"""Constraint-checked loading of the room and student feeds onto the stored tables.

Semantics. Runs (``batch_id``) load in ascending order, a run's rooms before
its students, rows of a run by ``seq``; copies sharing a ``seq`` count once
(student copies are decided alike and reported once).
A run holding any invalid room value stores none of its rooms and none of its
students; a run holding an invalid student value stores none of its
students. Otherwise a row is skipped when a field is NULL, when (students)
its room is not stored yet, or when its key is already stored: the id for
students, the id or the case- and accent-insensitive name for rooms. A
skipped row claims no key; stored rows are never updated.

Plan. Visiting runs one at a time would cost a job per run. Because every
decision depends only on rows earlier in the ``(batch_id, seq)`` order, all
pending runs are decided in one pass:

* run status is an aggregate over the invalid values of each run;
* rooms go through the two-key first-wins rounds, starting from the stored
  ids and names;
* a student's room is "stored yet" when it is a stored room or a room that
  run ``<=`` the student's run accepted (an equi-join on ``room``);
* students keep the lowest eligible row per id (an aggregate with map-side
  partial step, so a hot id or room is collapsed before the shuffle).

Accepted rooms and students are written before anything else uses them, so
every row is decided once; reasons are looked up only for the rows left over.

Every row that is not stored gets the first reason that applies:
``invalid_value``, ``batch_rejected``, ``null_field``, ``unknown_room``
(students), ``id_taken``, ``name_taken`` (rooms).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize, scratch_space, stash

from lodgeflow.functions.text import name_key
from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records, is_complete
from lodgeflow.operators.first_wins import first_per_key, first_wins_two_keys, sharing_a_key
from lodgeflow.plans.store import Store
from lodgeflow.schema import ROOM_FIELDS, STUDENT_FIELDS


def run_status(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """One row per run of either feed: whether its rooms or its students hold invalid values."""

    def bad(frame: DataFrame, flag: str) -> DataFrame:
        return frame.groupBy("batch_id").agg(F.max(F.size("invalid") > 0).alias(flag))

    runs = rooms.select("batch_id").unionByName(students.select("batch_id")).distinct()
    return (
        runs.join(bad(rooms, "rooms_bad"), "batch_id", "left")
        .join(bad(students, "students_bad"), "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce(F.col("rooms_bad"), F.lit(False)).alias("rooms_bad"),
            F.coalesce(F.col("students_bad"), F.lit(False)).alias("students_bad"),
        )
    )


def decide_rooms(rooms: DataFrame, stored_rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rooms and room rejects.

    ``stored_rooms`` carries ``id`` and the folded ``name_key``. ``rooms`` holds ``row_id, run, order, id, name, invalid, blocked, unit_bad``:
    ``order`` is a struct giving the visiting order, ``blocked`` a reason that
    refuses the row before anything else (or NULL), ``unit_bad`` whether the
    row's rejection unit holds an invalid value.
    """
    candidates = rooms.where(
        F.col("blocked").isNull() & ~F.col("unit_bad") & (F.size("invalid") == 0) & is_complete(ROOM_FIELDS)
    ).withColumn("name_key", name_key(F.col("name")))
    stored_ids = stored_rooms.select("id")
    stored_keys = stored_rooms.select("name_key")
    accepted = first_wins_two_keys(
        candidates, "row_id", ["order"], "id", "name_key", blocked_a=stored_ids, blocked_b=stored_keys
    ).select("row_id", "run", "order", "id", "name", "name_key")
    accepted = materialize(accepted, "accepted-rooms")

    taken_at = accepted.select("id", F.col("order").alias("_taken_at"))
    stored_flag = stored_ids.distinct().withColumn("_stored", F.lit(True))
    rejected = (
        rooms.join(accepted.select("row_id"), "row_id", "left_anti")
        .join(stored_flag, "id", "left")
        .join(taken_at, "id", "left")
    )
    id_taken = F.coalesce(F.col("_stored"), F.lit(False)) | (
        F.col("_taken_at").isNotNull() & (F.col("_taken_at") < F.col("order"))
    )
    reason = (
        F.when(F.col("blocked").isNotNull(), F.col("blocked"))
        .when(F.size("invalid") > 0, "invalid_value")
        .when(F.col("unit_bad"), "batch_rejected")
        .when(~is_complete(ROOM_FIELDS), "null_field")
        .when(id_taken, "id_taken")
        .otherwise("name_taken")
    )
    return accepted, rejected.select("row_id", "run", reason.alias("reason"))


def decide_students(
    students: DataFrame,
    stored_rooms: DataFrame,
    accepted_rooms: DataFrame,
    stored_students: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Accepted students and student rejects.

    ``students`` holds ``row_id, run, id, name, birthday, sex, room, invalid,
    blocked, unit_bad`` and is visited by ``run, row_id``. A room is known to a student when it is a
    stored room or one that the same or an earlier run has just added. Rows are
    decided by their keys alone; the other fields join the accepted ones at the
    end, when the caller stores them.
    """
    available = (
        stored_rooms.select(F.col("id").alias("room"), F.lit(None).cast("long").alias("_from"))
        .unionByName(accepted_rooms.select(F.col("id").alias("room"), F.col("run").alias("_from")))
        .withColumn("_known", F.lit(True))
    )
    fault = (
        F.when(F.col("blocked").isNotNull(), F.col("blocked"))
        .when(F.size("invalid") > 0, "invalid_value")
        .when(F.col("unit_bad"), "batch_rejected")
        .when(~is_complete(STUDENT_FIELDS), "null_field")
    )
    judged = students.select("row_id", "run", "id", "room", fault.alias("reason"))

    def housed(rows: DataFrame) -> DataFrame:
        known = F.coalesce(F.col("_known"), F.lit(False)) & (F.col("_from").isNull() | (F.col("_from") <= F.col("run")))
        reason = F.coalesce("reason", F.when(~known, "unknown_room"))
        # rooms are hashed, not sorted: a sort would hold all students of a very common room in one task
        return rows.join(available.hint("shuffle_hash"), "room", "left").select("row_id", "run", "id", reason.alias("reason"))

    eligible = housed(judged.where("reason is null")).where("reason is null")
    eligible = eligible.join(stored_students.select("id"), "id", "left_anti")
    accepted = first_per_key(eligible, "id", ["run", "row_id"], []).select("row_id")
    accepted = materialize(accepted, "accepted-students")
    rejects = housed(judged.join(accepted, "row_id", "left_anti"))
    rejects = rejects.select("row_id", "run", F.coalesce("reason", F.lit("id_taken")).alias("reason"))
    rows = students.where(fault.isNull()).select("row_id", "run", *STUDENT_FIELDS)
    return rows.join(accepted, "row_id", "left_semi").dropDuplicates(["row_id"]), rejects


def feed_rows(rooms: DataFrame, students: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Converted feed rows in the shape the deciding steps take (a run is a batch)."""
    order = F.struct(F.col("batch_id"), F.col("seq"))
    status = runs.select("batch_id", "rooms_bad", "students_bad")
    room_rows = rooms.join(status, "batch_id", "inner").select(
        F.col("seq").alias("row_id"),
        F.col("batch_id").alias("run"),
        order.alias("order"),
        "id",
        "name",
        "invalid",
        F.lit(None).cast("string").alias("blocked"),
        F.col("rooms_bad").alias("unit_bad"),
    )
    student_rows = students.join(status, "batch_id", "inner").select(
        F.col("seq").alias("row_id"),
        F.col("batch_id").alias("run"),
        "id",
        "name",
        "birthday",
        "sex",
        "room",
        "invalid",
        F.lit(None).cast("string").alias("blocked"),
        (F.col("rooms_bad") | F.col("students_bad")).alias("unit_bad"),
    )
    return room_rows, student_rows


def run_log(runs: DataFrame, accepted_rooms: DataFrame, accepted_students: DataFrame) -> DataFrame:
    """Per run: commit status of rooms and students and the rows each added."""
    rooms_added = accepted_rooms.groupBy(F.col("run").alias("batch_id")).agg(F.count(F.lit(1)).alias("rooms_added"))
    students_added = accepted_students.groupBy(F.col("run").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("students_added")
    )
    return (
        runs.join(rooms_added, "batch_id", "left")
        .join(students_added, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("rooms_bad"), "rejected").otherwise("loaded").alias("rooms_status"),
            F.when(F.col("rooms_bad"), "not_run")
            .when(F.col("students_bad"), "rejected")
            .otherwise("loaded")
            .alias("students_status"),
            F.coalesce(F.col("rooms_added"), F.lit(0)).cast("long").alias("rooms_added"),
            F.coalesce(F.col("students_added"), F.lit(0)).cast("long").alias("students_added"),
        )
    )


def plan_load(
    rooms: DataFrame,
    students: DataFrame,
    store: Store,
    write: Callable[[str, DataFrame], DataFrame],
) -> None:
    """Decide every row of the converted feeds against the stored tables.

    ``write(table, frame)`` stores a result table and returns it read back.
    """
    # a run stays rejected for its late rows
    before = store.load_log().select(
        "batch_id",
        (F.col("rooms_status") == "rejected").alias("_rooms_bad"),
        (F.col("students_status") == "rejected").alias("_students_bad"),
    )
    runs = run_status(rooms, students).join(before, "batch_id", "left")
    runs = stash(
        runs.select(
            "batch_id",
            *((F.col(c) | F.coalesce(F.col(f"_{c}"), F.lit(False))).alias(c) for c in ("rooms_bad", "students_bad")),
        )
    )
    room_rows, student_rows = feed_rows(rooms, students, runs)
    stored_rooms = store.rooms()

    def stored(table: str, accepted: DataFrame) -> DataFrame:
        rows = accepted.withColumnsRenamed({"run": "load_batch", "row_id": "seq"})
        return write(table, rows).withColumnRenamed("load_batch", "run")

    accepted_rooms, room_rejects = decide_rooms(room_rows, stored_rooms)
    new_rooms = stored("rooms", accepted_rooms)
    met_students = sharing_a_key(store.students(), {"id": students})
    accepted_students, student_rejects = decide_students(student_rows, stored_rooms, new_rooms, met_students)
    new_students = stored("students", accepted_students)
    rejects = room_rejects.select(F.lit("rooms").alias("source"), "row_id", "run", "reason").unionByName(
        student_rejects.dropDuplicates(["row_id"]).select(F.lit("students").alias("source"), "row_id", "run", "reason")
    )
    write("rejects", rejects.select("source", F.col("row_id").alias("seq"), F.col("run").alias("batch_id"), "reason"))
    write("load_log", run_log(runs, new_rooms, new_students))
    runs.unpersist()


def undecided(store: Store, source: str, feed: DataFrame) -> DataFrame:
    """The feed's records that no load has stored or rejected yet.

    Only records of runs that were loaded before are looked up one by one.
    """
    logged = store.table("load_log").select("batch_id")
    if logged.isEmpty():
        return feed
    decided = store.table(source).select("seq").unionByName(
        store.table("rejects").where(F.col("source") == source).select("seq")
    )
    late = feed.join(logged, "batch_id", "left_semi").join(decided, "seq", "left_anti")
    return feed.join(logged, "batch_id", "left_anti").unionByName(late)


def ranges(rows: DataFrame, run: str, size: Column, most: int) -> list[Column]:
    """Conditions that cut ``rows`` into ranges of whole runs with a total ``size`` of about ``most`` each."""
    total = rows.agg(F.sum(size)).first()[0]
    if total is None:
        return []
    parts = -(-int(total) // most) or 1
    cuts = rows.approxQuantile(run, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    edges = [None, *sorted({int(cut) for cut in cuts}), None]
    key = F.col(run)
    return [
        (key > low if low is not None else F.lit(True)) & (key <= high if high is not None else F.lit(True))
        for low, high in zip(edges, edges[1:])
    ]


def load_feeds(
    store: Store, room_feed: DataFrame, student_feed: DataFrame, dialect: str = "strict", commit_rows: int = 100_000_000
) -> int:
    """Load every record of the feeds that the store has neither stored nor rejected.

    Runs are committed in ascending ranges of about ``commit_rows`` records. A
    load that stops keeps the ranges it has committed, and the next one goes on
    from there. Records that arrive after their run was loaded are decided then:
    they are stored or rejected, and what is stored already stays. Returns the
    number of commits, 0 when there was nothing to load. ``dialect`` chooses the
    value conversions (see ``coerce_room_records``).
    """
    with scratch_space(store.spark):
        rooms = coerce_room_records(undecided(store, "rooms", room_feed), dialect=dialect, stored=True)
        # copies sharing a seq stay: every decision treats identical copies alike,
        # and only the rejects are deduplicated, which spares a shuffle of the feed
        students = coerce_student_records(undecided(store, "students", student_feed), dialect=dialect, distinct=False)
        rooms, students = materialize(rooms, "room-feed"), materialize(students, "student-feed")
        runs = rooms.select("batch_id").unionByName(students.select("batch_id"))
        parts = ranges(runs, "batch_id", F.lit(1), commit_rows)
        for part in parts:
            load = store.begin()
            plan_load(rooms.where(part), students.where(part), store, load.write)
            load.finish("load")
    return len(parts)
