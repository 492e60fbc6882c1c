"""Report jobs over the stored tables of a folder.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame; ages are measured on 2021-12-18 unless a caller passes
another day to the plan functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import reports as R
from lodgeflow.sources.tables import kept_rooms, kept_students


def _stored(spark: SparkSession, folder: str):
    return kept_rooms(spark, folder), kept_students(spark, folder)


def by_students(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored room with its number of students, empty rooms with 0."""
    return R.by_students(*_stored(spark, folder))


def by_minimal_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """The six occupied rooms with the lowest rounded mean age."""
    return R.by_minimal_average_age(*_stored(spark, folder))


def by_age_difference(spark: SparkSession, folder: str) -> DataFrame:
    """The five rooms with the widest age range."""
    return R.by_age_difference(*_stored(spark, folder))


def that_have_both_sex_students(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms with female and male students, with their counts as text."""
    return R.that_have_both_sex_students(*_stored(spark, folder))


def room_age_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The shared per-room summary behind the four reports."""
    return R.room_age_stats(*_stored(spark, folder))


def student_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every stored student."""
    return R.student_ages(kept_students(spark, folder))


def room_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean age of every occupied room."""
    return R.room_average_age(*_stored(spark, folder))


def room_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Age spread of every room."""
    return R.room_age_range(*_stored(spark, folder))


def room_sex_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Female and male counts of every room as numbers."""
    return R.room_sex_counts(*_stored(spark, folder))


def empty_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms without students."""
    return R.empty_rooms(*_stored(spark, folder))


def room_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms joined to their students, one placeholder row per empty room."""
    return R.room_roster(*_stored(spark, folder))


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports as one long table."""
    return R.report_bundle(*_stored(spark, folder))


def reports_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid requested report run's sections, with ages on the run's day."""
    from lodgeflow.sources.tables import report_runs

    return R.reports_per_run(report_runs(spark, folder), *_stored(spark, folder))
