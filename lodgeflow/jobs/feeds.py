"""Jobs over the raw feeds and the removal requests of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import coerce as C
from lodgeflow.operators.cascade import cascade_delete as cascade
from lodgeflow.plans import feeds as P
from lodgeflow.plans import reports as R
from lodgeflow.session import fresh_dir
from lodgeflow.sinks.tables import write_table
from lodgeflow.sources import tables as S


def coerce_room_records(spark: SparkSession, folder: str) -> DataFrame:
    """Room feed converted to stored types, with the failing fields named."""
    return C.coerce_room_records(S.room_records(spark, folder))


def coerce_student_records(spark: SparkSession, folder: str) -> DataFrame:
    """Student feed converted to stored types, with the failing fields named."""
    return C.coerce_student_records(S.student_records(spark, folder))


def aborted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Feed batches that cannot load because they hold invalid values."""
    return C.aborted_batches(coerce_room_records(spark, folder), coerce_student_records(spark, folder))


def duplicate_student_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids repeated in the feed or already stored."""
    return P.duplicate_student_ids(coerce_student_records(spark, folder), S.kept_students(spark, folder))


def primary_key_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest complete and valid student record per id."""
    return P.primary_key_first_wins(coerce_student_records(spark, folder))


def unique_keys_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Room feed deduplicated on id and folded name at once."""
    return P.unique_keys_first_wins(coerce_room_records(spark, folder))


def skip_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records whose key the stored tables already hold."""
    return P.skip_existing_keys(
        coerce_room_records(spark, folder),
        coerce_student_records(spark, folder),
        S.kept_rooms(spark, folder),
        S.kept_students(spark, folder),
    )


def room_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Room names equal ignoring case and accents but written differently."""
    return P.room_name_collisions(S.kept_rooms(spark, folder), S.room_records(spark, folder))


def approx_distinct_students_per_room(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct student ids per room named in the feed."""
    return P.approx_distinct_students_per_room(coerce_student_records(spark, folder))


def approx_age_quantiles_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartiles of every occupied stored room."""
    return R.approx_age_quantiles_by_room(S.kept_rooms(spark, folder), S.kept_students(spark, folder))


def _apply_removals(spark: SparkSession, folder: str, out: str):
    result = cascade(S.kept_rooms(spark, folder), S.kept_students(spark, folder), S.room_removals(spark, folder))
    write_table(result.rooms, f"{out}/rooms")
    write_table(result.students, f"{out}/students")
    return result


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the requested rooms and their students; write the remaining tables.

    Returns the removed rows.
    """
    out = fresh_dir(spark, "cascade")
    removed = _apply_removals(spark, folder, out).removed
    return write_table(removed, f"{out}/removed", read_back=True)


def by_students_after_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Room occupancy over the tables left after the removals and their cascade."""
    out = fresh_dir(spark, "cascade")
    _apply_removals(spark, folder, out)
    rooms = spark.read.parquet(f"{out}/rooms")
    students = spark.read.parquet(f"{out}/students")
    return R.by_students(rooms, students)
