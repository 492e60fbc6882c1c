"""A load in which later records correct what is stored, and how full it made the rooms.

Runs are visited and refused as in the ordinary load. A room record renames the
room with its id or adds it, unless another room has the name at that moment; a
name given up is free at once. A student record replaces the student with its id
or adds it, if its room is stored by then. A skipped record is not tried again.

Whether a room record counts depends on which earlier ones did. Only names that
several ids ask for need such decisions. They start from the guess that every
record counts and are revised, all at once, until none changes. A decision
depends on earlier ones alone, so what is left is what visiting the records one
by one gives. The number of revisions follows the longest chain of records that
decide about each other, not the number of records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import name_key
from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records, is_complete
from lodgeflow.operators.earlier import nearest
from lodgeflow.plans.load import feed_rows, run_status
from lodgeflow.schema import ROOM_FIELDS, STUDENT_FIELDS
from lodgeflow.session import materialize

#: Comes before the place of every record.
START = "named_struct('batch_id', cast(null as bigint), 'seq', cast(null as bigint))"


class Corrected(NamedTuple):
    """The rooms after the load, and every student row that counted, kept ones first in ``order``."""

    rooms: DataFrame
    student_rows: DataFrame

    def students(self) -> DataFrame:
        """The students after the load: the last row of each id."""
        values = [c for c in STUDENT_FIELDS if c != "id"]
        last = self.student_rows.groupBy("id").agg(F.max(F.struct("order", *values)).alias("last"))
        return last.select("id", *(f"last.{c}" for c in values))


def counting(rows: DataFrame) -> DataFrame:
    """The feed rows of accepted runs without a missing value."""
    fields = STUDENT_FIELDS if "room" in rows.columns else ROOM_FIELDS
    return rows.where(~F.col("unit_bad") & (F.size("invalid") == 0) & is_complete(fields))


def correct_rooms(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The rows ``(id, name, order)`` of ``stored(id, name)`` and ``records(id, name, order)`` that count."""
    rows = stored.select("id", "name", F.expr(START).alias("order")).unionByName(records.select("id", "name", "order"))
    rows = materialize(rows.withColumn("name_key", name_key(F.col("name"))), "room-names")
    shared = rows.groupBy("name_key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    open_ids = rows.join(shared, "name_key", "left_semi").select("id").distinct()
    settled = rows.join(open_ids, "id", "left_anti").select("id", "name", "order")
    state = materialize(rows.join(open_ids, "id", "left_semi").withColumn("counts", F.lit(True)), "open-names")
    while True:
        left = nearest(state, "id", "order", F.when(F.col("counts"), F.col("order")), "left_at", later=True)
        holder = F.when(F.col("counts"), F.struct("id", "left_at"))
        seen = nearest(left, "name_key", "order", holder, "holder")
        free = F.col("holder").isNull() | (F.col("holder.id") == F.col("id"))
        free = free | F.coalesce(F.col("holder.left_at") < F.col("order"), F.lit(False))
        kept = F.col("order.seq").isNull()
        revised = materialize(seen.withColumn("now", kept | free).drop("left_at", "holder"), "open-names")
        changed = not revised.where("now <> counts").isEmpty()
        state = revised.drop("counts").withColumnRenamed("now", "counts")
        if not changed:
            return settled.unionByName(state.where("counts").select("id", "name", "order"))


def correct(rooms: DataFrame, students: DataFrame, room_feed: DataFrame, student_feed: DataFrame) -> Corrected:
    """Apply both feeds to the stored ``rooms`` and ``students`` so that later records correct earlier ones."""
    room_records = materialize(coerce_room_records(room_feed, stored=True), "room-feed")
    student_records = materialize(coerce_student_records(student_feed, distinct=False), "student-feed")
    runs = materialize(run_status(room_records, student_records), "runs")
    room_rows, student_rows = feed_rows(room_records, student_records, runs)

    names = materialize(correct_rooms(rooms, counting(room_rows)), "room-names")
    last = names.groupBy("id").agg(F.max_by("name", "order").alias("name"), F.min("order.batch_id").alias("since"))
    kept = rooms.select("id", F.lit(True).alias("kept"))
    last = materialize(last.join(kept, "id", "left"), "corrected-rooms")

    known = last.select(F.col("id").alias("room"), F.when(F.col("kept").isNull(), F.col("since")).alias("since"))
    housed = counting(student_rows).join(known, "room").where("since is null or since <= run")
    housed = housed.withColumn("order", F.struct(F.col("run").alias("batch_id"), F.col("row_id").alias("seq")))
    stored = students.withColumn("order", F.expr(START)).select("order", *STUDENT_FIELDS)
    counted = stored.unionByName(housed.select("order", *STUDENT_FIELDS))
    return Corrected(last.select("id", "name"), materialize(counted, "student-rows"))


def peak_occupancy(load: Corrected) -> DataFrame:
    """Per room the most students it ever held, the record that first made it so many, and how many it has now.

    Columns ``room_id, peak, peak_seq, students``; ``peak_seq`` is NULL when the
    room was never fuller than at the start. A room's comings and goings are
    summed in pieces, and the pieces are put together by their totals.
    """
    rows = nearest(load.student_rows, "id", "order", F.col("room"), "old")
    rows = rows.where("old is null or old <> room")
    at_start = F.col("order.seq").isNull()
    start = rows.where(at_start).groupBy("room").agg(F.count("*").alias("start"))
    moves = rows.where(~at_start).select(
        "order", F.inline(F.array(F.struct("room", F.lit(1).alias("step")), F.struct(F.col("old").alias("room"), F.lit(-1).alias("step"))))
    )
    moves = moves.where("room is not null").repartitionByRange("room", "order").withColumn("piece", F.spark_partition_id())
    so_far = Window.partitionBy("piece", "room").orderBy("order")
    summed = materialize(moves, "moves").withColumn("held", F.sum("step").over(so_far))
    # the highest sum, and of equal ones the earliest
    top = F.max(F.struct("held", (-F.col("order.batch_id")).alias("batch"), (-F.col("order.seq")).alias("seq")))
    pieces = summed.groupBy("room", "piece").agg(F.sum("step").alias("total"), top.alias("top"))
    before = Window.partitionBy("room").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # a row per piece
    pieces = pieces.withColumn("earlier", F.coalesce(F.sum("total").over(before), F.lit(0)))
    best = F.max(F.struct((F.col("earlier") + F.col("top.held")).alias("held"), "top.batch", "top.seq"))
    rooms = pieces.groupBy("room").agg(F.sum("total").alias("total"), best.alias("best"))
    joined = load.rooms.select(F.col("id").alias("room")).join(start, "room", "left").join(rooms, "room", "left")
    joined = joined.na.fill(0, ["start", "total"])
    return joined.select(
        F.col("room").alias("room_id"),
        (F.col("start") + F.greatest(F.coalesce("best.held", F.lit(0)), F.lit(0))).cast("long").alias("peak"),
        F.when(F.col("best.held") > 0, -F.col("best.seq")).alias("peak_seq"),
        (F.col("start") + F.col("total")).cast("long").alias("students"),
    )
