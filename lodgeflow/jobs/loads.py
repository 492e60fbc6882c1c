"""Load jobs: apply both record feeds onto the stored tables of a folder.

Each job creates a new store under the session's checkpoint folder, seeded
with the stored tables of ``folder``, loads the feeds into it and reads back
what the job is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.text import name_key
from lodgeflow.operators.cascade import cascade_delete
from lodgeflow.operators.coerce import coerce_student_records
from lodgeflow.plans import reports as R
from lodgeflow.plans.load import load_feeds
from lodgeflow.plans.store import Store
from lodgeflow.schema import ROOM_NAME_MAX, SEXES, STUDENT_NAME_MAX
from lodgeflow.session import fresh_dir, materialize
from lodgeflow.sinks.tables import write_table
from lodgeflow.sources import tables as S


def open_store(spark: SparkSession, folder: str, path: str | None = None) -> Store:
    """A store at ``path`` (a new folder when None), created from the folder's stored tables if absent."""
    store = Store(spark, path or fresh_dir(spark, "store"))
    store.create(S.kept_rooms(spark, folder), S.kept_students(spark, folder))
    return store


def loaded_store(spark: SparkSession, folder: str, path: str | None = None, dialect: str = "strict") -> Store:
    """A store after loading both feeds of ``folder``."""
    store = open_store(spark, folder, path)
    load_feeds(store, S.room_records(spark, folder), S.student_records(spark, folder), dialect)
    return store


def rooms_only_store(spark: SparkSession, folder: str) -> Store:
    """A store after loading the room feed alone: which rooms are stored depends on no student."""
    none = F.lit(False)
    store = Store(spark, fresh_dir(spark, "store"))
    store.create(S.kept_rooms(spark, folder), S.kept_students(spark, folder).where(none))
    load_feeds(store, S.room_records(spark, folder), S.student_records(spark, folder).where(none))
    return store


def load_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rooms after loading the room feed."""
    return rooms_only_store(spark, folder).rooms().select("id", "name")


def load_students(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students after loading the feeds."""
    return loaded_store(spark, folder).students().select("id", "name", "birthday", "sex", "room")


def mysql_compatible_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students after a load that accepts the loose forms a MySQL server in strict mode accepts."""
    store = loaded_store(spark, folder, dialect="mysql")
    return store.students().select("id", "name", "birthday", "sex", "room")


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row the load did not store, with the reason."""
    return loaded_store(spark, folder).rejects().select("source", "seq", "batch_id", "reason")


def load_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: commit status and rows added."""
    return loaded_store(spark, folder).load_log()


def orphan_students(spark: SparkSession, folder: str) -> DataFrame:
    """Student feed rows whose room no load ever stores."""
    store = rooms_only_store(spark, folder)
    students = coerce_student_records(S.student_records(spark, folder))
    stored = store.rooms().select(F.col("id").alias("room"))
    return students.where(F.col("room").isNotNull()).join(stored, "room", "left_anti").select("seq", "batch_id", "room")


def early_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students refused for an unknown room that a later run stores."""
    store = loaded_store(spark, folder)
    refused = store.rejects().where((F.col("source") == "students") & (F.col("reason") == "unknown_room"))
    students = coerce_student_records(S.student_records(spark, folder), distinct=False).select("seq", "room")
    later = store.rooms().where(F.col("load_batch").isNotNull()).select(
        F.col("id").alias("room"), F.col("load_batch").alias("room_batch")
    )
    return (
        refused.join(students, "seq", "inner")
        .dropDuplicates(["seq"])
        .join(later, "room", "inner")
        .where(F.col("room_batch") > F.col("batch_id"))
        .select("seq", "batch_id", "room", "room_batch")
    )


def cascade_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the removal requests to the loaded tables; write what remains, return what went."""
    store = loaded_store(spark, folder)
    result = cascade_delete(
        store.rooms().select("id", "name"),
        store.students().select("id", "name", "birthday", "sex", "room"),
        S.room_removals(spark, folder),
    )
    out = fresh_dir(spark, "after-removals")
    write_table(result.rooms, f"{out}/rooms")
    write_table(result.students, f"{out}/students")
    return write_table(result.removed, f"{out}/removed", read_back=True)


def feed_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports over the tables the feeds leave behind."""
    store = loaded_store(spark, folder)
    return R.report_bundle(store.rooms(), store.students())


def integrity_violations(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Every declared constraint the stored tables break: ``(table_name, id, rule)``."""

    def rule(frame: DataFrame, table: str, name: str, cond) -> DataFrame:
        return frame.where(cond).select(F.lit(table).alias("table_name"), F.col("id").cast("int").alias("id"), F.lit(name).alias("rule"))

    room_ids = rooms.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    keyed = rooms.where(F.col("name").isNotNull()).withColumn("k", name_key(F.col("name")))
    shared = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    student_ids = students.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    known = rooms.select(F.col("id").alias("room"))
    parts = [
        rule(rooms, "rooms", "null_field", F.col("id").isNull() | F.col("name").isNull()),
        rule(room_ids, "rooms", "duplicate_id", F.lit(True)),
        rule(keyed.join(shared, "k", "left_semi"), "rooms", "duplicate_name", F.lit(True)),
        rule(rooms, "rooms", "name_too_long", F.length("name") > ROOM_NAME_MAX),
        rule(students, "students", "null_field", ~F.coalesce(
            F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("birthday").isNotNull()
            & F.col("sex").isNotNull() & F.col("room").isNotNull(), F.lit(False))),
        rule(student_ids, "students", "duplicate_id", F.lit(True)),
        rule(students, "students", "name_too_long", F.length("name") > STUDENT_NAME_MAX),
        rule(students, "students", "bad_sex", ~F.col("sex").isin(*SEXES)),
        rule(students, "students", "fractional_second", F.col("birthday") != F.date_trunc("second", F.col("birthday")).cast("timestamp_ntz")),
        rule(students.where(F.col("room").isNotNull()).join(known, "room", "left_anti"), "students", "unknown_room", F.lit(True)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


class IntegrityError(RuntimeError):
    pass


def stored_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the loaded tables against every declared constraint; fail when any is broken."""
    store = loaded_store(spark, folder)
    violations = materialize(integrity_violations(store.rooms(), store.students()))
    if not violations.isEmpty():
        raise IntegrityError(f"stored tables break {violations.count()} constraint(s)")
    return violations


def reject_reasons(store: Store) -> DataFrame:
    """Per feed, load run and reason, how many rows the loads skipped."""
    return store.rejects().groupBy("source", "batch_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def reject_reasons_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, load run and reason, how many rows the load of the folder's feeds skipped."""
    return reject_reasons(loaded_store(spark, folder))


def room_occupancy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and load run that added students to it: students added and the room's total after the run."""
    return occupancy_by_run(loaded_store(spark, folder))


def occupancy_by_run(store: Store) -> DataFrame:
    """Per room and run that added students: students added and the room's total after the run.

    Students are counted per (room, run) first, so the running total is a
    window over one row per run of a room, however many students it holds.
    Rows stored when the store was created count as run NULL, first.
    """
    from pyspark.sql import Window

    students = store.students()
    per_run = students.groupBy("room", F.col("load_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("added"))
    running = Window.partitionBy("room").orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_run.select(
        F.col("room").alias("room_id"),
        "batch_id",
        F.col("added").cast("long").alias("students_added"),
        F.sum("added").over(running).cast("long").alias("students_total"),
    )


def room_history(store: Store) -> DataFrame:
    """Per stored room and run that added students to it: the run that stored the room, students added, total so far.

    A room without students has one row with neither run nor students. Rooms
    and students present when the store was created have run NULL.
    """
    filled = occupancy_by_run(store).withColumnRenamed("batch_id", "student_run")
    rooms = store.rooms().select(F.col("id").alias("room_id"), F.col("load_batch").alias("stored_in_run"))
    return rooms.join(filled, "room_id", "left").select(
        "room_id",
        "stored_in_run",
        "student_run",
        F.coalesce("students_added", F.lit(0)).cast("long").alias("students_added"),
        F.coalesce("students_total", F.lit(0)).cast("long").alias("students_total"),
    )


def stored_room_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every room stored after loading the feeds: the run that stored it and the runs that filled it."""
    return room_history(loaded_store(spark, folder))
