"""Jobs after a load: second chances, comparisons, identities, histories and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.jobs.loads import loaded_store
from lodgeflow.jobs.streams import streamed_store
from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records
from lodgeflow.operators.rehouse import rehouse
from lodgeflow.plans import causes, changes, corrections, identity, recover
from lodgeflow.session import fresh_dir
from lodgeflow.sinks.tables import write_table
from lodgeflow.sources import tables as S


def recover_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the load refused for another record's error, or for a room that came too late, and that are stored now."""
    store = loaded_store(spark, folder)
    return recover.recover_rejects(store, S.room_records(spark, folder), S.student_records(spark, folder))


def reconcile_stream_with_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms and students that the streaming load and the batch load of the same feeds store differently."""
    return recover.compare_stores(loaded_store(spark, folder), streamed_store(spark, folder))


def room_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Room ids that stored rooms and feed records tie together through shared names."""
    return identity.room_identity_groups(S.kept_rooms(spark, folder), S.room_records(spark, folder))


def student_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every student's values over time, across the stored table and the feed."""
    return identity.student_versions(S.kept_students(spark, folder), S.student_records(spark, folder))


def rehouse_removed_students(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the requested rooms and move their students to the emptiest others; write the tables, return the moves."""
    result = rehouse(S.kept_rooms(spark, folder), S.kept_students(spark, folder), S.room_removals(spark, folder))
    out = fresh_dir(spark, "after-moves")
    write_table(result.rooms, f"{out}/rooms")
    write_table(result.students, f"{out}/students")
    return result.moves


def reject_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The records and missing rooms to repair, each with the number of records the load lost to it."""
    rooms = coerce_room_records(S.room_records(spark, folder), stored=True)
    students = coerce_student_records(S.student_records(spark, folder))
    return causes.reject_causes(loaded_store(spark, folder).rejects(), rooms, students)


def report_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """What every load run changed in the four reports."""
    store = loaded_store(spark, folder)
    return changes.report_changes(store.rooms(), store.students())


def corrected(spark: SparkSession, folder: str) -> corrections.Corrected:
    """The folder's stored tables after its feeds have corrected them."""
    stored = S.kept_rooms(spark, folder), S.kept_students(spark, folder)
    return corrections.correct(*stored, S.room_records(spark, folder), S.student_records(spark, folder))


def correcting_load(spark: SparkSession, folder: str) -> DataFrame:
    """Let later feed records correct stored rooms and students; write both tables and return them as one."""
    load = corrected(spark, folder)
    out = fresh_dir(spark, "corrected")
    rooms = write_table(load.rooms, f"{out}/rooms", read_back=True)
    students = write_table(load.students(), f"{out}/students", read_back=True)
    columns = ("source", "id", "name", "birthday", "sex", "room")
    rooms = rooms.select(
        F.lit("rooms").alias("source"), "id", "name", F.lit(None).cast("timestamp_ntz").alias("birthday"),
        F.lit(None).cast("string").alias("sex"), F.col("id").alias("room"),
    )
    return rooms.unionByName(students.select(F.lit("students").alias("source"), *columns[1:]))


def peak_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The most students each room held at once while corrections moved students between rooms."""
    return corrections.peak_occupancy(corrected(spark, folder))
