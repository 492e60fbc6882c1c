"""Conversion of raw feed records (every field text) to the stored types.

A feed may deliver a record more than once with the same ``seq``; such copies
are identical, so one row per ``seq`` is kept. The deduplication is an
aggregate with a map-side partial step, so even a group of copies holding a
large share of the feed is collapsed before the shuffle.

Each converted record carries ``invalid``: the names of the fields whose
non-NULL text failed to convert, in field order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import parse_mysql as M
from lodgeflow.functions.parse import (
    invalid_list,
    parse_birthday,
    parse_int32,
    parse_room_name,
    parse_sex,
    parse_stored_room_name,
    parse_student_name,
)
from lodgeflow.schema import ROOM_NAME_MAX, STUDENT_NAME_MAX


def distinct_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are copies, equal in every column."""
    return records.select(*columns).dropDuplicates()


def coerce_room_records(
    records: DataFrame, keep: tuple[str, ...] = (), dialect: str = "strict", stored: bool = False
) -> DataFrame:
    """Room feed to ``(seq, batch_id, id, name, invalid)``.

    ``dialect`` "strict" accepts canonical text only; "mysql" accepts and
    converts what a MySQL server in strict mode accepts. With ``stored``, an
    empty name is invalid in the strict dialect too, as the stored tables
    refuse it; the conversion alone keeps it.
    """
    base = distinct_records(records, ["seq", "batch_id", "id", "name", *keep])
    if dialect == "mysql":
        rid, name = M.lenient_int32(F.col("id")), M.lenient_varchar(F.col("name"), ROOM_NAME_MAX)
    else:
        rid, name = parse_int32(F.col("id")), (parse_stored_room_name if stored else parse_room_name)(F.col("name"))
    return base.select(
        "seq",
        "batch_id",
        rid.value.alias("id"),
        name.value.alias("name"),
        invalid_list([("id", rid.invalid), ("name", name.invalid)]).alias("invalid"),
        *keep,
    )


def coerce_student_records(
    records: DataFrame, keep: tuple[str, ...] = (), dialect: str = "strict", distinct: bool = True
) -> DataFrame:
    """Student feed to ``(seq, batch_id, id, name, birthday, sex, room, invalid)``.

    ``dialect`` as for rooms. With ``distinct=False`` copies sharing a
    ``seq`` are kept, for callers whose steps are insensitive to identical
    copies and that deduplicate only their (smaller) outputs.
    """
    columns = ["seq", "batch_id", "id", "name", "birthday", "sex", "room", *keep]
    base = distinct_records(records, columns) if distinct else records.select(*columns)
    if dialect == "mysql":
        sid, room = M.lenient_int32(F.col("id")), M.lenient_int32(F.col("room"))
        name = M.lenient_varchar(F.col("name"), STUDENT_NAME_MAX)
        birthday, sex = M.lenient_datetime(F.col("birthday")), M.lenient_sex(F.col("sex"))
    else:
        sid, room = parse_int32(F.col("id")), parse_int32(F.col("room"))
        name = parse_student_name(F.col("name"))
        birthday, sex = parse_birthday(F.col("birthday")), parse_sex(F.col("sex"))
    return base.select(
        "seq",
        "batch_id",
        sid.value.alias("id"),
        name.value.alias("name"),
        birthday.value.alias("birthday"),
        sex.value.alias("sex"),
        room.value.alias("room"),
        invalid_list(
            [
                ("id", sid.invalid),
                ("name", name.invalid),
                ("birthday", birthday.invalid),
                ("sex", sex.invalid),
                ("room", room.invalid),
            ]
        ).alias("invalid"),
        *keep,
    )


def is_complete(columns: tuple[str, ...]) -> "F.Column":
    """True when none of ``columns`` is NULL."""
    cond = None
    for c in columns:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def aborted_batches(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Batches holding at least one invalid value, per feed, with the count and first seq."""

    def per_batch(frame: DataFrame, source: str) -> DataFrame:
        n_bad = F.size("invalid")
        return (
            frame.where(n_bad > 0)
            .groupBy("batch_id")
            .agg(F.sum(n_bad).cast("long").alias("invalid_values"), F.min("seq").alias("first_seq"))
            .select(F.lit(source).alias("source"), "batch_id", "invalid_values", "first_seq")
        )

    return per_batch(rooms, "rooms").unionByName(per_batch(students, "students"))
