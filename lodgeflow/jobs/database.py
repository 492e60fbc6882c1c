"""Jobs that keep the stored tables in an external relational database.

They need a database reachable over JDBC (``url`` and connection
``properties``, for example user and password) and its driver on Spark's
class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.jobs.loads import loaded_store
from lodgeflow.sources import jdbc
from lodgeflow.sources.tables import kept_rooms, kept_students


def jdbc_roundtrip(spark: SparkSession, folder: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Copy the stored tables of ``folder`` to the database and return the students read back."""
    _, students = jdbc.roundtrip(spark, kept_rooms(spark, folder), kept_students(spark, folder), url, properties)
    return students


def jdbc_constrained_load(spark: SparkSession, folder: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Load both feeds with every constraint checked in Spark, then bring the database to the same rows.

    The database starts from the stored tables; rooms are written before
    students, and rows it already holds are skipped, so a second run changes
    nothing. Returns the students read back from the database.
    """
    jdbc.write_tables(kept_rooms(spark, folder), kept_students(spark, folder), url, properties)
    store = loaded_store(spark, folder)
    jdbc.write_tables(store.rooms(), store.students(), url, properties)
    return jdbc.read_table(spark, url, "students", properties)
