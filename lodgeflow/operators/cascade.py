"""Room removal with its cascade to the students of the removed rooms.

Removal requests name room ids; unknown ids remove nothing and a room named
twice is removed once. The student side is a semi/anti join on ``room``,
which adaptive execution can split when one room holds many students; the
request side is deduplicated before any join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CascadeResult(NamedTuple):
    removed: DataFrame
    rooms: DataFrame
    students: DataFrame


def cascade_delete(rooms: DataFrame, students: DataFrame, room_ids: DataFrame) -> CascadeResult:
    """Remove the rooms named in ``room_ids`` (column ``room_id``) and their students.

    Returns the removed rows as ``(source, id, room)`` and the remaining tables.
    """
    # semi and anti joins ignore repeated keys, so requests need no deduplication
    targets = room_ids.select(F.col("room_id").cast("int").alias("id")).where(F.col("id").isNotNull())
    removed_rooms = rooms.join(targets, "id", "left_semi")
    gone = removed_rooms.select(F.col("id").alias("room"))
    removed_students = students.join(gone, "room", "left_semi")
    removed = removed_rooms.select(F.lit("rooms").alias("source"), "id", F.col("id").alias("room")).unionByName(
        removed_students.select(F.lit("students").alias("source"), "id", "room")
    )
    remaining_rooms = rooms.join(targets, "id", "left_anti")
    remaining_students = students.join(gone, "room", "left_anti")
    return CascadeResult(removed, remaining_rooms, remaining_students)
