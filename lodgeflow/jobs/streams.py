"""Streaming jobs: load the feeds continuously, then read what the stream stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.plans import reports as R
from lodgeflow.plans.store import Store
from lodgeflow.session import fresh_dir
from lodgeflow.streaming.feeds import create_stream_store, feed_stream, room_occupancy, start_stream_load


def streamed_store(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
    sources: tuple[str, ...] = ("rooms", "students"),
) -> Store:
    """A store created from the folder's stored tables after streaming its feeds until exhausted."""
    store = create_stream_store(spark, folder, path or fresh_dir(spark, "stream-store"))
    feeds = feed_stream(spark, folder, max_files_per_trigger, sources)
    query = start_stream_load(store, feeds, checkpoint_location=f"{store.path}/_stream")
    query.awaitTermination()
    return store


def stream_load_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rooms once the room feed's stream is exhausted."""
    return streamed_store(spark, folder, sources=("rooms",)).rooms().select("id", "name")


def stream_load_students(spark: SparkSession, folder: str) -> DataFrame:
    """Stored students once both feed streams are exhausted."""
    return streamed_store(spark, folder).students().select("id", "name", "birthday", "sex", "room")


def stream_room_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Students per stored room, kept up to date as micro-batches are stored."""
    return room_occupancy(streamed_store(spark, folder))


def stream_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The four reports over the tables the streaming load leaves."""
    store = streamed_store(spark, folder)
    return R.report_bundle(store.rooms(), store.students())


def replay_loads_and_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What is stored after records and room removals were applied as they came, so that removed rooms can return."""
    store = streamed_store(spark, folder, sources=("rooms", "students", "removals"))
    rooms = store.rooms().select(F.lit("rooms").alias("source"), "id", "name", F.col("id").alias("room"))
    return rooms.unionByName(store.students().select(F.lit("students").alias("source"), "id", "name", "room"))
