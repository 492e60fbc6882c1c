"""Continuous loading of the room and student feeds with Structured Streaming.

The feeds, and removals of rooms if wanted, are read as file streams. Records
are applied in order of arrival, as ``decide`` describes. A run with an invalid
value stores nothing, even if that value arrives last: what the run stored
before is taken back, and records that it had turned away get their place.

How the streams are cut into micro-batches does not matter. Usually a
micro-batch holds only records later than all before, and is decided against
the stored tables. When it brings an earlier record, or an invalid value to a
run that looked sound, the load goes back to the first moment this concerns and
decides all records from there on again. For that purpose every record is kept
as it arrived. The work grows with the time gone back, not with the history.

Exactly once: a micro-batch becomes one load of the store, named by its epoch,
and a repeated epoch is left out. The stream's checkpoint resumes the sources
after the last one. A record sent again is recognised among those of its run.
Records that are not stored are kept with their reason, and the number of
students per room is kept as a table of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.coerce import coerce_room_records, coerce_student_records
from lodgeflow.plans.store import TABLES, Store
from lodgeflow.session import materialize, scratch_space
from lodgeflow.sources import tables as S
from lodgeflow.streaming.decide import decide_events

FEED_TEXT = ("id", "name", "birthday", "sex", "room")

EVENT_ROWS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        # not named "at": what has arrived is never taken back
        T.StructField("received_at", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("sex", T.StringType()),
        T.StructField("room", T.IntegerType()),
        T.StructField("bad", T.BooleanType()),
    ]
)
REMOVED_ROWS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("room", T.IntegerType()),
        T.StructField("at", T.TimestampType()),
    ]
)
OCCUPANCY_ROWS = T.StructType([T.StructField("room", T.IntegerType()), T.StructField("added", T.LongType())])

STREAM_TABLES = {"events": EVENT_ROWS, "removed": REMOVED_ROWS, "occupancy": OCCUPANCY_ROWS}


def stream_store(spark: SparkSession, path: str) -> Store:
    return Store(spark, path, {**TABLES, **STREAM_TABLES})


def feed_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    sources: tuple[str, ...] = ("rooms", "students"),
) -> DataFrame:
    """Feeds of ``folder`` as one stream of ``(source, seq, batch_id, received_at, <fields as text>)``.

    Every Parquet file named like its feed (``room_records*``,
    ``student_records*``, ``room_removals*``) belongs to it; new files are
    picked up as they appear.
    """

    def read(name: str) -> DataFrame:
        schema = spark.read.parquet(f"{folder}/{name}*.parquet").schema
        reader = spark.readStream.schema(schema).option("basePath", folder)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{folder}/{name}*.parquet")

    readers = {
        "rooms": lambda: as_events(read("room_records"), "rooms"),
        "students": lambda: as_events(read("student_records"), "students"),
        "removals": lambda: removal_events(read("room_removals")),
    }
    streams = [readers[source]() for source in sources]
    whole = streams[0]
    for stream in streams[1:]:
        whole = whole.unionByName(stream)
    return whole


def as_events(feed: DataFrame, source: str) -> DataFrame:
    """Feed records in the layout of the stream; fields the feed lacks are NULL."""
    fields = [(F.col(c) if c in feed.columns else F.lit(None)).cast("string").alias(c) for c in FEED_TEXT]
    return feed.select(F.lit(source).alias("source"), "seq", "batch_id", "received_at", *fields)


def removal_events(removals: DataFrame) -> DataFrame:
    """Requests to remove a room in the layout of the stream."""
    rows = removals.select(
        F.col("removal_id").alias("seq"),
        F.lit(None).cast("long").alias("batch_id"),
        F.col("requested_at").alias("received_at"),
        F.col("room_id").alias("room"),
    )
    return as_events(rows, "removals")


def without_copies(records: DataFrame) -> DataFrame:
    """One row per ``seq``. Copies are few: they are found by ``seq`` alone, and all other records stay where they are."""
    repeated = records.groupBy("seq").agg(F.count("*").alias("n")).where("n > 1").select("seq")
    repeated = materialize(repeated, "repeated")  # its size is known then
    copies = records.join(repeated, "seq", "left_semi").dropDuplicates()
    return records.join(repeated, "seq", "left_anti").unionByName(copies)


def converted_events(rows: DataFrame) -> DataFrame:
    """Text records of the stream in the layout of the stored ``events``."""

    def laid_out(frame: DataFrame, source: str) -> DataFrame:
        have = set(frame.columns)
        fields = [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in EVENT_ROWS.fields
            if f.name not in ("source", "bad")
        ]
        bad = F.size("invalid") > 0 if "invalid" in have else F.lit(False)
        return frame.select(F.lit(source).alias("source"), *fields, bad.alias("bad"))

    def of(source: str) -> DataFrame:
        return rows.where(F.col("source") == source)

    rooms = coerce_room_records(of("rooms"), keep=("received_at",), stored=True)
    students = coerce_student_records(without_copies(of("students")), keep=("received_at",), distinct=False)
    return (
        laid_out(rooms, "rooms")
        .unionByName(laid_out(students, "students"))
        .unionByName(laid_out(of("removals").dropDuplicates(["seq"]), "removals"))
    )


def run_flags(events: DataFrame) -> DataFrame:
    """``(batch_id, rooms_bad, students_bad)`` of the runs that hold an invalid value."""
    bad = events.where("bad").groupBy("batch_id")
    return bad.agg(*(F.max(F.col("source") == source).alias(f"{source}_bad") for source in ("rooms", "students")))


def go_back_to(store: Store, earlier: DataFrame, fresh: DataFrame):
    """The first moment whose decisions the ``fresh`` events change; None if they only add to the end."""
    first = fresh.agg(F.min("received_at")).first()[0]
    last = store.loads().agg(F.max("until")).first()[0]
    found = [first] if last is not None and first <= last else []
    flags = run_flags(fresh)
    if last is not None and not flags.isEmpty():
        known = run_flags(earlier).select("batch_id", *(F.col(f"{s}_bad").alias(f"_{s}") for s in ("rooms", "students")))
        news = flags.join(known, "batch_id", "left").where(
            F.col("rooms_bad") & ~F.coalesce("_rooms", F.lit(False))
            | F.col("students_bad") & ~F.coalesce(F.col("_students") | F.col("_rooms"), F.lit(False))
        )
        found.append(earlier.join(news.select("batch_id"), "batch_id", "left_semi").agg(F.min("received_at")).first()[0])
    return min((moment for moment in found if moment is not None), default=None)


def apply_micro_batch(store: Store, batch: DataFrame, epoch: int, query: str = "") -> None:
    """Decide one micro-batch in order of arrival and store the outcome as one load.

    ``query`` names the streaming query: epochs start anew with every new
    checkpoint, so only the same epoch of the same query is a repetition.
    """
    tag = f"stream:{query}:{epoch}"
    if not store.loads().where(F.col("kind") == tag).isEmpty():
        return
    with scratch_space(store.spark):
        earlier = store.table("events")
        load = store.begin()
        # copies share their run, so only the records of these runs can be sent again
        runs = batch.select("batch_id").distinct().withColumnRenamed("batch_id", "_run")
        seen = earlier.join(runs, F.col("batch_id").eqNullSafe(F.col("_run")), "left_semi").select("source", "seq")
        fresh = converted_events(batch)
        if not seen.isEmpty():  # the records of new runs need no look-up
            fresh = fresh.join(seen, ["source", "seq"], "left_anti")
        fresh = load.write("events", fresh)
        if fresh.isEmpty():
            load.finish(tag)
            return
        since = go_back_to(store, earlier, fresh)
        open_events = fresh
        if since is not None:
            open_events = fresh.unionByName(earlier.where(F.col("received_at") >= F.lit(since)))
        bad_runs = run_flags(earlier.unionByName(fresh).join(open_events.select("batch_id"), "batch_id", "left_semi"))
        bad_runs = materialize(bad_runs, "bad-runs")  # its size is known then, and the events need no shuffle to meet it
        before = store.students_at(since)
        decided = decide_events(open_events.withColumnRenamed("received_at", "at"), bad_runs, store.rooms_at(since), before)
        load.write("rooms", decided.rooms.withColumnRenamed("batch_id", "load_batch"))
        new_students = load.write("students", decided.students.withColumnRenamed("batch_id", "load_batch"))
        removed = load.write("removed", decided.removed)
        load.write("rejects", decided.rejects)

        changes = [new_students.select("room", F.lit(1).alias("n")), removed.where("source = 'students'").select("room", F.lit(-1).alias("n"))]
        if since is not None:  # what is taken back no longer counts
            late = F.col("at") >= F.lit(since)
            changes.append(store.table("students").where(late).select("room", F.lit(-1).alias("n")))
            changes.append(store.table("removed").where(late & (F.col("source") == "students")).select("room", F.lit(1).alias("n")))
        moved = changes[0]
        for change in changes[1:]:
            moved = moved.unionByName(change)
        load.write("occupancy", moved.groupBy("room").agg(F.sum("n").alias("added")))
        load.finish(tag, since, fresh.agg(F.max("received_at")).first()[0])


def start_stream_load(store: Store, feeds: DataFrame, checkpoint_location: str, trigger: dict | None = None):
    """Start the continuous load; ``trigger`` defaults to processing what is available, then stopping."""

    def apply(batch: DataFrame, epoch: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_micro_batch(store, batch, epoch, query or checkpoint_location)

    writer = feeds.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def create_stream_store(spark: SparkSession, folder: str, path: str) -> Store:
    """A store for streaming loads at ``path``, created from the folder's stored tables if absent."""
    store = stream_store(spark, path)
    store.create(S.kept_rooms(spark, folder), S.kept_students(spark, folder))
    return store


def room_occupancy(store: Store) -> DataFrame:
    """Students per stored room: those the store began with and the changes of every micro-batch."""
    rooms = store.rooms().select(F.col("id").alias("room"), F.col("name").alias("room_name"))
    first = store.table("students").where("at is null").select("room", F.lit(1).cast("long").alias("added"))
    counts = store.table("occupancy").unionByName(first).groupBy("room").agg(F.sum("added").alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return rooms.join(counts, "room", "left").select(F.col("room").alias("room_id"), "room_name", n.alias("number_of_students"))
