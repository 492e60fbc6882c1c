"""Rooms and students across all their records: rooms under several ids, and how students changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.text import name_key
from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records, is_complete
from lodgeflow.operators.components import connected_components
from lodgeflow.schema import ROOM_FIELDS, STUDENT_FIELDS
from lodgeflow.session import materialize

#: What can change about a student.
VALUES = ("name", "birthday", "sex", "room")


def sound(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Converted records without a missing or invalid value."""
    return records.where((F.size("invalid") == 0) & is_complete(fields))


def room_identity_groups(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Every room id with the group of ids that shared names tie together.

    Two ids belong together when they occur with the same name, ignoring case
    and accents, or through a chain of such pairs. A name ties each of its ids
    to the smallest one only, so a name with very many ids costs one link each.
    Columns: ``id``, ``group_id`` (the smallest id), and how many ids, names and
    stored ids the group has.
    """
    records = sound(coerce_room_records(feed), ROOM_FIELDS)
    named = stored.select("id", "name").unionByName(records.select("id", "name")).distinct()
    named = materialize(named.select("id", name_key(F.col("name")).alias("name_key")).distinct(), "room-names")
    lowest = named.groupBy("name_key").agg(F.min("id").alias("lowest"))
    links = named.join(lowest, "name_key").select(F.col("id").alias("a"), F.col("lowest").alias("b"))
    parts = connected_components(links).select(F.col("node").alias("id"), "component").distinct()
    ids = named.select("id").distinct().join(parts, "id", "left")
    ids = ids.join(stored.select("id", F.lit(1).alias("kept")), "id", "left")
    ids = materialize(ids.select("id", F.coalesce("component", "id").alias("group_id"), "kept"), "room-groups")
    names = lowest.join(ids.select(F.col("id").alias("lowest"), "group_id"), "lowest")
    names = names.groupBy("group_id").agg(F.count("*").alias("group_names"))
    sizes = ids.groupBy("group_id").agg(F.count("*").alias("group_ids"), F.count("kept").alias("stored_ids"))
    return ids.join(sizes.join(names, "group_id"), "group_id").select("id", "group_id", "group_ids", "group_names", "stored_ids")


def student_versions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Every student's values over time, from the stored row through all sound feed records by ``seq``.

    A record starts a version when it differs from the record before it; going
    back to earlier values is a new version, a copy never is. ``from_seq`` is
    NULL for a stored row, ``until_seq`` for the present version.

    The records are cut into pieces that follow each other, so an id with very
    many records is spread evenly. Each piece looks at its own rows; the pieces
    tell each other only about the ids that go on from one to the next.
    """
    records = sound(coerce_student_records(feed, distinct=False), STUDENT_FIELDS).select("seq", "id", *VALUES)
    rows = stored.select(F.lit(None).cast("long").alias("seq"), "id", *VALUES).unionByName(records)
    pieces = rows.repartitionByRange("id", "seq").withColumn("_piece", F.spark_partition_id())
    pieces = materialize(pieces, "student-records")

    last = F.max(F.struct("id", "seq", F.struct(*VALUES).alias("values"))).alias("last")
    ends = materialize(pieces.groupBy("_piece").agg(F.min("id").alias("id"), last), "piece-ends")
    earlier = ends.select(F.col("_piece").alias("_before"), "last.id", "last.values")
    told = ends.select("_piece", "id").join(earlier, "id").where("_before < _piece")
    told = materialize(told.groupBy("_piece", "id").agg(F.max_by("values", "_before").alias("_told")), "continued-ids")

    in_piece = Window.partitionBy("_piece", "id").orderBy("seq")
    compared = pieces.withColumn("_own", F.lag(F.struct(*VALUES)).over(in_piece)).join(F.broadcast(told), ["_piece", "id"], "left")
    compared = compared.withColumn("before", F.coalesce("_own", "_told"))
    changed = F.filter(
        F.array(*(F.when(F.col(c) != F.col(f"before.{c}"), c) for c in VALUES)), lambda column: column.isNotNull()
    )
    starts = compared.withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    starts = starts.where(F.col("before").isNull() | (F.size("changed") > 0)).select(
        "_piece", "id", "seq", *VALUES, "changed",
        F.row_number().over(in_piece).alias("_place"), F.lead("seq").over(in_piece).alias("_next"),
    )
    starts = materialize(starts, "student-versions")

    edges = starts.join(F.broadcast(told.select("id").distinct()), "id", "left_semi")
    edges = materialize(edges.groupBy("_piece", "id").agg(F.count("*").alias("n"), F.min("seq").alias("first")), "continued-versions")
    other = edges.select("id", F.col("_piece").alias("_other"), "n", "first")
    around = edges.select("_piece", "id").join(other, "id").groupBy("_piece", "id").agg(
        F.sum(F.when(F.col("_other") < F.col("_piece"), F.col("n"))).alias("_offset"),
        F.min(F.when(F.col("_other") > F.col("_piece"), F.col("first"))).alias("_later"),
    )
    return starts.join(F.broadcast(around), ["_piece", "id"], "left").select(
        "id", (F.col("_place") + F.coalesce("_offset", F.lit(0))).cast("int").alias("version"), F.col("seq").alias("from_seq"),
        F.coalesce("_next", "_later").alias("until_seq"), *VALUES, "changed",
    )
