"""Checks and deduplication over the raw room and student feeds.

Everything here looks at the feeds as delivered (converted to the stored
types) without loading them: which batches cannot load, which ids repeat,
which names collide, and what first-wins deduplication keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import name_key
from lodgeflow.operators.coerce import is_complete
from lodgeflow.operators.first_wins import first_per_key, first_wins_two_keys
from lodgeflow.schema import ROOM_NAME_MAX, STUDENT_FIELDS


def duplicate_student_ids(students: DataFrame, kept_students: DataFrame) -> DataFrame:
    """Converted ids seen in two or more feed records, or in the feed and the stored table."""
    per_id = (
        students.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("feed_rows"), F.min("seq").alias("first_seq"))
    )
    stored = kept_students.select(F.col("id").cast("int").alias("id")).distinct().withColumn("in_kept", F.lit(True))
    return (
        per_id.join(stored, "id", "left")
        .select("id", "feed_rows", F.coalesce(F.col("in_kept"), F.lit(False)).alias("in_kept"), "first_seq")
        .where((F.col("feed_rows") >= 2) | F.col("in_kept"))
    )


def primary_key_first_wins(students: DataFrame) -> DataFrame:
    """For each id, the earliest complete and valid student record."""
    candidates = students.where((F.size("invalid") == 0) & is_complete(STUDENT_FIELDS))
    best = first_per_key(candidates, "id", ["seq"], ["name", "birthday", "sex", "room"])
    return best.select("id", "seq", "name", "birthday", "sex", "room")


def unique_keys_first_wins(rooms: DataFrame) -> DataFrame:
    """Rooms accepted in seq order with unique id and unique case- and accent-insensitive name."""
    candidates = rooms.where(
        (F.size("invalid") == 0) & F.col("id").isNotNull() & F.col("name").isNotNull()
    ).withColumn("name_key", name_key(F.col("name")))
    accepted = first_wins_two_keys(candidates, "seq", ["seq"], "id", "name_key")
    return accepted.select("seq", "id", "name")


def skip_existing_keys(
    rooms: DataFrame, students: DataFrame, kept_rooms: DataFrame, kept_students: DataFrame
) -> DataFrame:
    """Feed records whose key is already stored: ``(source, seq, matched)``."""
    stored_students = kept_students.select(F.col("id").cast("int").alias("id"))
    student_hits = students.where(F.col("id").isNotNull()).join(stored_students, "id", "left_semi").select(
        F.lit("students").alias("source"), "seq", F.lit("id").alias("matched")
    )
    stored_ids = kept_rooms.select(F.col("id").cast("int").alias("id")).distinct().withColumn("_id_hit", F.lit(True))
    stored_keys = (
        kept_rooms.select(name_key(F.col("name")).alias("name_key")).distinct().withColumn("_name_hit", F.lit(True))
    )
    feed = rooms.select("seq", "id", "name", name_key(F.col("name")).alias("name_key"))
    room_hits = (
        feed.join(stored_ids, "id", "left")
        .join(stored_keys, "name_key", "left")
        .where(F.col("_id_hit") | F.col("_name_hit"))
        .select(
            F.lit("rooms").alias("source"),
            "seq",
            F.when(F.col("_id_hit"), F.lit("id")).otherwise(F.lit("name")).alias("matched"),
        )
    )
    return student_hits.unionByName(room_hits)


def room_name_collisions(kept_rooms: DataFrame, rooms_feed: DataFrame) -> DataFrame:
    """Written names that fold to the same key as another written name."""
    feed_names = rooms_feed.select("name").where(F.col("name").isNotNull() & (F.length("name") <= ROOM_NAME_MAX))
    names = kept_rooms.select("name").unionByName(feed_names).distinct()
    keyed = names.withColumn("name_key", name_key(F.col("name")))
    groups = (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.min("name").alias("group_first"))
        .where(F.col("spellings") >= 2)
    )
    return keyed.join(groups, "name_key", "inner").select("name", "group_first", F.col("spellings").cast("long"))


def approx_distinct_students_per_room(students: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Distinct student ids the feed names per room, estimated by one mergeable sketch per room.

    Sketches are built and merged before the shuffle, so a room that most rows
    name costs no more than any other. ``lg_registers`` sets their size (2**14
    registers keep the error well under 2 %).
    """
    named = students.where(F.col("id").isNotNull() & F.col("room").isNotNull())
    sketch = F.hll_sketch_agg("id", lg_registers)
    return named.groupBy("room").agg(F.hll_sketch_estimate(sketch).cast("long").alias("distinct_ids"))
