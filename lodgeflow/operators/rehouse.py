"""Moves the students of removed rooms to the emptiest remaining rooms.

The rooms fill up like vessels to a common level. The level follows from how
many rooms there are of each size. Free places below it and students are then
numbered, and whoever has a place's number moves there. Both are numbered in
pieces, so neither a very large removed room nor a single remaining one needs a
task of its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.numbering import number_within
from lodgeflow.session import materialize

#: Places of one room that are written out together.
PLACES = 10_000


class Rehoused(NamedTuple):
    """The moves ``(student_id, old_room, new_room)`` and the tables after them."""

    moves: DataFrame
    rooms: DataFrame
    students: DataFrame


def common_level(sizes: DataFrame, movers: int) -> tuple[int, int]:
    """How full rooms get when ``movers`` students fill the emptiest of ``sizes(size)`` first, and who is left over."""
    below = Window.orderBy("size")  # over one row per size
    steps = sizes.groupBy("size").agg(F.count("*").alias("n")).select(
        "size", F.sum("n").over(below).alias("rooms"), F.sum(F.col("n") * F.col("size")).over(below).alias("held")
    )
    reached = steps.where(F.col("size") * F.col("rooms") - F.col("held") <= movers).orderBy(F.desc("size")).first()
    if reached is None:
        return 0, 0
    return divmod(movers + reached["held"], reached["rooms"])


def rehouse(rooms: DataFrame, students: DataFrame, room_ids: DataFrame) -> Rehoused:
    """Remove the rooms named in ``room_ids(room_id)`` and spread their students over the others.

    The emptiest rooms fill first, and evenly: a room that takes anyone in ends
    with at most one student more than any other. Unknown ids remove nothing.
    Students whose room is not among ``rooms`` stay out of it. Without a
    remaining room, ``new_room`` is NULL.
    """
    targets = room_ids.select(F.col("room_id").cast("int").alias("id"))
    remaining = rooms.join(targets, "id", "left_anti")
    removed = rooms.join(targets, "id", "left_semi").select(F.col("id").alias("room"))
    movers = students.join(removed, "room", "left_semi").select("id", "room")
    movers = materialize(number_within(movers, F.lit(0), ["id"], "number"), "movers")
    counts = students.groupBy("room").agg(F.count("*").alias("size"))
    sizes = remaining.select("id").join(counts.withColumnRenamed("room", "id"), "id", "left").na.fill(0, ["size"])
    sizes = materialize(sizes, "room-sizes")

    level, extra = common_level(sizes, movers.count())
    filling = number_within(sizes.where(F.col("size") <= level), F.lit(0), ["size", "id"], "turn")
    free = F.lit(level) - F.col("size") + (F.col("turn") <= extra).cast("int")
    filling = filling.withColumn("free", free).where("free > 0")
    shares = filling.select("id", "free", F.explode(F.sequence(F.lit(0), F.col("free") - 1, F.lit(PLACES))).alias("first"))
    last = F.least(F.col("first") + PLACES, F.col("free")) - 1
    places = shares.repartition("id", "first").select("id", F.explode(F.sequence("first", last)).alias("place"))
    places = number_within(places, F.lit(0), ["id", "place"], "number").select("number", F.col("id").alias("new_room"))
    moves = movers.join(places, "number", "left").select(
        F.col("id").alias("student_id"), F.col("room").alias("old_room"), "new_room"
    )
    moves = materialize(moves, "moves")
    moved = moves.select(F.col("student_id").alias("id"), "new_room", F.lit(True).alias("moved"))
    home = F.when(F.col("moved"), F.col("new_room")).otherwise(F.col("room"))
    after = students.join(moved, "id", "left").withColumn("room", home).select(students.columns)
    return Rehoused(moves, remaining, after)
