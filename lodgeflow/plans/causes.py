"""Traces every record a load lost to the one record, or missing room, that has to be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.coerce import aborted_batches
from lodgeflow.session import materialize


def reject_causes(rejects: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """``(source, seq, room, reason, lost_rooms, lost_students)``: a row per cause, with what each feed lost to it.

    ``rejects`` are those of the load, ``rooms`` and ``students`` the converted
    feeds. A record with a fault of its own is its own cause. A refused run is
    lost to its first invalid record, among its rooms if there is one. A student
    in an unknown room is lost to whatever the room's first record was lost to,
    or to the missing room (source ``missing``) if no record up to its run names
    it. Rejects are counted by run and room before anything is looked up, so a
    run or a room that loses very many records weighs one row.
    """
    invalid = aborted_batches(rooms, students)
    # "rooms" comes before "students"
    first = F.min(F.struct("source", F.col("first_seq").alias("seq"))).alias("first")
    refused = invalid.groupBy("batch_id").agg(first)
    record = F.struct("source", "seq", F.lit(None).cast("int").alias("room"), "reason")
    of_run = F.struct("first.source", "first.seq", F.lit(None).cast("int").alias("room"), F.lit("invalid_value").alias("reason"))

    whose = students.select("seq", "room").dropDuplicates(["seq"])
    unknown = rejects.where("reason = 'unknown_room'").join(whose, "seq")
    unknown = unknown.groupBy("room", "batch_id").agg(F.count("*").alias("lost"))
    others = rejects.where("reason not in ('unknown_room', 'batch_rejected')")
    by_run = rejects.where("reason = 'batch_rejected'").groupBy("source", "batch_id").agg(F.count("*").alias("lost"))

    named = rooms.where("id is not null").groupBy(F.col("id").alias("room"))
    named = named.agg(F.min(F.struct("batch_id", "seq")).alias("named"))
    named = named.join(unknown.select("room").distinct(), "room", "left_semi").select("room", F.col("named.batch_id").alias("since"), "named.seq")
    lost_rooms = rejects.where("source = 'rooms'").select("source", "seq", "batch_id", "reason")
    named = named.join(lost_rooms, "seq").join(refused, "batch_id", "left")
    named = named.select("room", "since", F.when(F.col("reason") == "batch_rejected", of_run).otherwise(record).alias("cause"))

    missing = F.struct(
        F.lit("missing").alias("source"), F.lit(None).cast("long").alias("seq"), "room", F.lit("unknown_room").alias("reason")
    )
    told = F.col("since") <= F.col("batch_id")
    traced = unknown.join(named, "room", "left").select(
        F.lit("students").alias("feed"), F.when(told, F.col("cause")).otherwise(missing).alias("cause"), "lost"
    )
    causes = (
        others.select(F.col("source").alias("feed"), record.alias("cause"), F.lit(1).cast("long").alias("lost"))
        .unionByName(by_run.join(refused, "batch_id").select(F.col("source").alias("feed"), of_run.alias("cause"), "lost"))
        .unionByName(traced)
    )

    def lost(feed: str) -> Column:
        return F.sum(F.when(F.col("feed") == feed, F.col("lost")).otherwise(0)).alias(f"lost_{feed}")

    return materialize(causes.groupBy("cause").agg(lost("rooms"), lost("students")).select("cause.*", "lost_rooms", "lost_students"), "causes")
