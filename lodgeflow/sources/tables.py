"""Readers for the Parquet tables a job works on.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. The readers
only project and cast; Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def typed_rooms(frame: DataFrame) -> DataFrame:
    """Rooms in the stored layout ``(id INT, name STRING)``."""
    return frame.select(F.col("id").cast("int").alias("id"), F.col("name").cast("string").alias("name"))


def typed_students(frame: DataFrame) -> DataFrame:
    """Students in the stored layout ``(id, name, birthday, sex, room)``."""
    return frame.select(
        F.col("id").cast("int").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("birthday").cast("timestamp_ntz").alias("birthday"),
        F.col("sex").cast("string").alias("sex"),
        F.col("room").cast("int").alias("room"),
    )


def kept_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms stored by earlier loads."""
    return typed_rooms(read_table(spark, folder, "kept_rooms"))


def kept_students(spark: SparkSession, folder: str) -> DataFrame:
    """Students stored by earlier loads."""
    return typed_students(read_table(spark, folder, "kept_students"))


def room_records(spark: SparkSession, folder: str) -> DataFrame:
    """The room feed, every field as text."""
    return read_table(spark, folder, "room_records")


def student_records(spark: SparkSession, folder: str) -> DataFrame:
    """The student feed, every field as text."""
    return read_table(spark, folder, "student_records")


def upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded JSON documents, one row per file."""
    return read_table(spark, folder, "upload_files")


def room_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to remove a room and its students."""
    return read_table(spark, folder, "room_removals")


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Requested report runs."""
    return read_table(spark, folder, "report_runs")
