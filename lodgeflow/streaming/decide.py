"""Decides records in order of arrival, with rooms that can be removed and return.

Events are room records, student records and room removals. At equal times
rooms come before students and students before removals, each by number. A room
record is stored unless a stored room has its id or its name at that moment; a
student record needs a stored room and a free id. A removal ends the room with
its id, if one is stored, and with it every student there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import name_key
from lodgeflow.operators.coerce import is_complete
from lodgeflow.operators.first_wins import sharing_a_key
from lodgeflow.operators.lifetimes import first_end, first_of_key_until, first_wins_until, held_at, not_held
from lodgeflow.schema import ROOM_FIELDS, STUDENT_FIELDS
from lodgeflow.session import materialize

#: Place of each kind of event among those of one moment.
KINDS = {"rooms": 0, "students": 1, "removals": 2}


class Decisions(NamedTuple):
    """What a set of events changes: rows to store, rows that end, and records refused with their reason."""

    rooms: DataFrame
    students: DataFrame
    removed: DataFrame
    rejects: DataFrame


def moment(kind: str) -> F.Column:
    return F.struct(F.col("at"), F.lit(KINDS[kind]).alias("kind"), F.col("seq"))


def decide_events(events: DataFrame, bad_runs: DataFrame, rooms: DataFrame, students: DataFrame) -> Decisions:
    """Apply ``events`` to the stored ``rooms`` and ``students``, all of which are older.

    ``events`` hold ``source, seq, batch_id, at``, the record's converted fields
    and ``bad``, whether one of them is invalid. ``bad_runs(batch_id, rooms_bad,
    students_bad)`` lists the runs to refuse. Rows to store keep the columns of
    the stored tables; ``removed`` holds ``source, id, seq, room, at``. Of the
    stored tables, only rows that the events can meet are looked at closely.
    """
    flagged = events.join(bad_runs, "batch_id", "left").na.fill(False, ["rooms_bad", "students_bad"])
    removals = events.where("source = 'removals'").select(F.col("room").alias("id"), moment("removals").alias("order"))

    def rows_of(source: str, refused: F.Column) -> DataFrame:
        row_id = F.col("seq").alias("row_id")
        return flagged.where(F.col("source") == source).select(row_id, moment(source).alias("order"), refused.alias("refused"), *events.columns)

    def holders(stored: DataFrame) -> DataFrame:
        """Stored rows in the shape of events; they come before all of these."""
        never = F.lit(None).cast(removals.schema["order"].dataType)
        return stored.withColumns({"row_id": F.xxhash64("id", "seq"), "order": never})

    room_rows = rows_of("rooms", F.col("rooms_bad"))
    open_rooms = room_rows.where(~F.col("refused") & ~F.col("bad") & is_complete(ROOM_FIELDS))
    open_rooms = materialize(open_rooms.withColumn("name_key", name_key(F.col("name"))), "room-records")
    named = events.select(F.when(F.col("source") == "rooms", F.col("id")).otherwise(F.col("room")).alias("id"))
    met_rooms = sharing_a_key(rooms, {"id": named, "name_key": open_rooms})
    old_rooms = materialize(first_end(holders(met_rooms), removals), "stored-rooms")
    for key in ("id", "name_key"):
        open_rooms = not_held(open_rooms, old_rooms, key)
    new_rooms = materialize(first_wins_until(open_rooms, ["id", "name_key"], lambda won: first_end(won, removals)), "new-rooms")

    held_rooms = old_rooms.select("id", "order", "until").unionByName(new_rooms.select("id", "order", "until"))
    homes = held_rooms.select(F.col("id").alias("_home"), F.col("order").alias("_since"), "until")
    # students are decided by their keys alone; the other fields join the accepted ones at the end
    student_rows = rows_of("students", F.col("rooms_bad") | F.col("students_bad"))
    fault = (
        F.when(F.col("bad"), "invalid_value")
        .when(F.col("refused"), "batch_rejected")
        .when(~is_complete(STUDENT_FIELDS), "null_field")
    )
    judged = student_rows.select("seq", "batch_id", "at", "id", "room", fault.alias("fault"))
    at_home = (F.col("room") == F.col("_home")) & held_at(moment("students"), F.col("_since"), F.col("until"))
    housed = judged.join(homes, at_home, "left")  # a room is stored once at a time
    reason = F.coalesce("fault", F.when(F.col("_home").isNull(), "unknown_room"))
    housed = materialize(housed.select("seq", "batch_id", "at", "id", "room", "until", reason.alias("reason")), "housed-students")
    open_students = housed.where("reason is null").select("id", "room", moment("students").alias("order"), "until")
    gone = old_rooms.where("until is not null").select(F.col("id").alias("room"), "until")
    known = holders(sharing_a_key(students, {"id": open_students})).join(gone, "room", "left")
    first_students = first_of_key_until(not_held(open_students, known, "id"), "id").withColumn("seq", F.col("order.seq"))
    fields = student_rows.where(fault.isNull()).select(events.columns)
    new_students = fields.join(first_students.select("seq"), "seq", "left_semi")

    def ended(source: str, *parts: DataFrame) -> DataFrame:
        room = F.col("room") if source == "students" else F.col("id").alias("room")
        rows = [part.where("until is not null").select(F.lit(source).alias("source"), "id", "seq", room, F.col("until.at").alias("at")) for part in parts]
        return rows[0].unionByName(rows[1])

    removed = ended("rooms", old_rooms, new_rooms).unionByName(
        ended("students", holders(students).join(gone, "room"), first_students)
    )

    left_rooms = room_rows.join(new_rooms.select("row_id"), "row_id", "left_anti")
    free_id = not_held(left_rooms, held_rooms, "id").select("row_id", F.lit(True).alias("free_id"))
    room_reason = (
        F.when(F.col("bad"), "invalid_value")
        .when(F.col("refused"), "batch_rejected")
        .when(~is_complete(ROOM_FIELDS), "null_field")
        .when(F.col("free_id"), "name_taken")
        .otherwise("id_taken")
    )
    columns = ("source", "seq", "batch_id", "at")
    left_students = housed.select("seq", "batch_id", "at", "reason").join(first_students.select("seq"), "seq", "left_anti")
    rejects = left_rooms.join(free_id, "row_id", "left").select(*columns, room_reason.alias("reason")).unionByName(
        left_students.select(F.lit("students").alias("source"), "seq", "batch_id", "at", F.coalesce("reason", F.lit("id_taken")).alias("reason"))
    )
    return Decisions(new_rooms, new_students, removed, rejects)
