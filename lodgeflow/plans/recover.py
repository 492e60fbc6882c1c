"""What a load leaves to do: second chances for rejected records, and the comparison of two stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records
from lodgeflow.plans.load import decide_rooms, decide_students
from lodgeflow.plans.store import Store
from lodgeflow.session import materialize


def recover_rejects(store: Store, room_feed: DataFrame, student_feed: DataFrame) -> DataFrame:
    """Store the rejected records that are sound by themselves; returns ``(source, seq, batch_id, id, room, reason)``.

    Every rejected record is tried once more, whatever else its run held: first
    all rooms, then all students, each by run and ``seq``. The usual rules hold
    against what is stored by then. Another pass finds nothing more to store.
    """
    rejects = store.rejects().withColumnRenamed("reason", "was")

    def retried(source: str, converted: DataFrame) -> DataFrame:
        stored = store.table(source).select("seq")
        left = rejects.where(F.col("source") == source).join(stored, "seq", "left_anti").select("seq", "was")
        rows = converted.join(left, "seq").dropDuplicates(["seq"]).withColumnsRenamed({"seq": "row_id", "batch_id": "run"})
        return materialize(
            rows.withColumns(
                {"order": F.struct("run", "row_id"), "blocked": F.lit(None).cast("string"), "unit_bad": F.lit(False)}
            ),
            "retried",
        )

    load = store.begin()
    rooms = retried("rooms", coerce_room_records(room_feed, stored=True))
    new_rooms, _ = decide_rooms(rooms, store.rooms())
    all_rooms = store.rooms().select("id").unionByName(new_rooms.select("id"))
    students = retried("students", coerce_student_records(student_feed, distinct=False))
    new_students, _ = decide_students(students, all_rooms, new_rooms.where("false"), store.students())

    out = []
    for source, rows, accepted in (("rooms", rooms, new_rooms), ("students", students, new_students)):
        new = load.write(source, accepted.withColumnsRenamed({"run": "load_batch", "row_id": "seq"}))
        room = F.col("id") if source == "rooms" else F.col("room")
        found = new.join(rows.select(F.col("row_id").alias("seq"), "was"), "seq")
        out.append(
            found.select(
                F.lit(source).alias("source"), "seq", F.col("load_batch").alias("batch_id"), "id",
                room.alias("room"), F.col("was").alias("reason"),
            )
        )
    load.finish("recover")
    return out[0].unionByName(out[1])


def compare_rows(source: str, batch: DataFrame, stream: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``(source, id, in_batch, in_stream, differing)`` of the ids that the two tables do not hold alike."""
    left = batch.select("id", F.struct(*columns).alias("b"))
    right = stream.select("id", F.struct(*columns).alias("s"))
    differs = (F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")), c) for c in columns)
    both = F.col("b").isNotNull() & F.col("s").isNotNull()
    differing = F.when(both, F.filter(F.array(*differs), lambda c: c.isNotNull())).otherwise(F.array().cast("array<string>"))
    compared = left.join(right, "id", "full").select(
        F.lit(source).alias("source"), "id", F.col("b").isNotNull().alias("in_batch"), F.col("s").isNotNull().alias("in_stream"), differing.alias("differing")
    )
    return compared.where("not (in_batch and in_stream) or size(differing) > 0")


def compare_loaded(source: str, batch: DataFrame, stream: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """As ``compare_rows``, for tables that held the same rows before one feed was loaded into each.

    A record is stored alike wherever it is stored. So ids are compared by the
    number of their record, and values only where two records compete for an id.
    """

    def brought(table: DataFrame, name: str) -> DataFrame:
        return table.where("seq is not null").select("id", F.col("seq").alias(name))

    unlike = brought(batch, "b").join(brought(stream, "s"), "id", "full").where("not (b <=> s)")
    unlike = materialize(unlike, "unlike")
    # usually few: their number is known then, and the tables need no shuffle to meet them
    contested = materialize(unlike.where("b is not null and s is not null").select("id"), "contested")
    rows = (table.join(contested, "id", "left_semi") for table in (batch, stream))
    single = unlike.where("b is null or s is null").select(
        F.lit(source).alias("source"), "id", F.col("b").isNotNull().alias("in_batch"), F.col("s").isNotNull().alias("in_stream"),
        F.array().cast("array<string>").alias("differing"),
    )
    return single.unionByName(compare_rows(source, *rows, columns))


def compare_stores(batch: Store, stream: Store) -> DataFrame:
    """Rooms and students that one store lacks or holds with other values; both began with the same tables."""
    rooms = compare_loaded("rooms", batch.rooms(), stream.rooms(), ("name",))
    students = compare_loaded("students", batch.students(), stream.students(), ("name", "birthday", "sex", "room"))
    return rooms.unionByName(students)
