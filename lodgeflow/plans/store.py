"""The stored tables of a load as plain Parquet tables with a log of loads.

Every table is one Parquet dataset, partitioned by the load that wrote the
rows. A load writes its rows first and its line in the log ``loads`` last.
Readers join a table with that log, so what a stopped load left behind is never
seen, and a restart writes under a new name.

A load may also take back what earlier ones decided from some moment on
(``since``): rows decided at or after it (``at``) by earlier loads then no
longer count. Only loads that apply records in order of arrival need this; the
rows of all others have no such time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOM_ROWS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("load_batch", T.LongType()),
        # the case- and accent-folded name, kept so later loads need not fold stored names again
        T.StructField("name_key", T.StringType()),
        # the feed record that brought the row, and when it was applied in order of arrival
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
    ]
)
STUDENT_ROWS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.TimestampNTZType()),
        T.StructField("sex", T.StringType()),
        T.StructField("room", T.IntegerType()),
        T.StructField("load_batch", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("at", T.TimestampType()),
    ]
)
REJECT_ROWS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)
LOG_ROWS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rooms_status", T.StringType()),
        T.StructField("students_status", T.StringType()),
        T.StructField("rooms_added", T.LongType()),
        T.StructField("students_added", T.LongType()),
    ]
)
UPLOAD_REJECT_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
UPLOAD_LOG_ROWS = T.StructType(
    [
        T.StructField("upload_run", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rooms_added", T.LongType()),
        T.StructField("students_added", T.LongType()),
    ]
)
UPLOAD_FILE_ROWS = T.StructType([T.StructField("file_id", T.LongType())])
LOAD_ROWS = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("kind", T.StringType()),
        # earlier loads' decisions from this moment on are taken back
        T.StructField("since", T.TimestampType()),
        # latest moment the load decided about
        T.StructField("until", T.TimestampType()),
    ]
)

TABLES = {
    "rooms": ROOM_ROWS,
    "students": STUDENT_ROWS,
    "rejects": REJECT_ROWS,
    "load_log": LOG_ROWS,
    "upload_rejects": UPLOAD_REJECT_ROWS,
    "upload_log": UPLOAD_LOG_ROWS,
    "upload_files": UPLOAD_FILE_ROWS,
}


def _only_missing(error: AnalysisException) -> None:
    """Let a path that does not exist yet pass; anything else means the store cannot be read."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class Store:
    """Stored room and student tables at ``path`` with their rejects and logs."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = dict(TABLES if tables is None else tables)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], schema)

    def loads(self) -> DataFrame:
        """The finished loads, one row each."""
        return self._read("loads", LOAD_ROWS)

    def exists(self) -> bool:
        return not self.loads().isEmpty()

    def table(self, name: str, before: object = None) -> DataFrame:
        """Rows of ``name`` that finished loads wrote and no later load took back.

        With ``before``, only those that were decided earlier than that moment.
        """
        later = Window.orderBy("number").rowsBetween(1, Window.unboundedFollowing)  # over one row per load
        loads = self.loads().select("load", F.min("since").over(later).alias("_taken_back"))
        frame = self._read(name, T.StructType([*self.tables[name].fields, T.StructField("load", T.StringType())]))
        frame = frame.join(F.broadcast(loads), "load")
        if "at" in frame.columns:
            frame = frame.where("at is null or _taken_back is null or at < _taken_back")
            if before is not None:
                frame = frame.where(F.col("at").isNull() | (F.col("at") < F.lit(before)))
        return frame.drop("load", "_taken_back")

    def begin(self) -> Load:
        """Start a load: its rows are written first, its line in the log last."""
        return Load(self)

    def create(self, rooms: DataFrame, students: DataFrame) -> bool:
        """Create the store holding ``rooms`` and ``students`` unless it exists; keep existing rows."""
        from lodgeflow.functions.text import name_key

        if self.exists():
            return False
        load = self.begin()
        load.write("rooms", rooms.withColumn("name_key", name_key(F.col("name"))))
        load.write("students", students)
        load.finish("create")
        return True

    def rooms(self) -> DataFrame:
        return self._current("rooms")

    def students(self) -> DataFrame:
        return self._current("students")

    def _current(self, name: str, before: object = None) -> DataFrame:
        """Stored rows without those removed since."""
        rows = self.table(name, before)
        if "removed" not in self.tables:
            return rows
        gone = self.table("removed", before).where(F.col("source") == name)
        gone = gone.select(F.col("id").alias("_id"), F.col("seq").alias("_seq"))
        return rows.join(gone, F.col("id").eqNullSafe(F.col("_id")) & F.col("seq").eqNullSafe(F.col("_seq")), "left_anti")

    def rooms_at(self, moment: object) -> DataFrame:
        """Rooms stored just before ``moment``; all current ones when it is None."""
        return self._current("rooms", moment)

    def students_at(self, moment: object) -> DataFrame:
        return self._current("students", moment)

    def rejects(self) -> DataFrame:
        return self.table("rejects").drop("at")

    def load_log(self) -> DataFrame:
        """One row per run, however many loads it took: late rows are loaded on their own."""
        log = self.table("load_log").groupBy("batch_id")
        rejected = F.max(F.col("rooms_status") == "rejected")
        return log.agg(
            F.when(rejected, "rejected").otherwise("loaded").alias("rooms_status"),
            F.when(rejected, "not_run")
            .when(F.max(F.col("students_status") == "rejected"), "rejected")
            .otherwise("loaded")
            .alias("students_status"),
            F.sum("rooms_added").alias("rooms_added"),
            F.sum("students_added").alias("students_added"),
        )

    def upload_log(self) -> DataFrame:
        """One row per upload run, with the worst outcome of its files."""
        worst = ("unparsable", "rooms_rejected", "students_rejected")
        status = F.lit("loaded")
        for name in reversed(worst):
            status = F.when(F.max(F.col("status") == name), name).otherwise(status)
        sums = (F.sum(c).alias(c) for c in ("rooms_added", "students_added"))
        return self.table("upload_log").groupBy("upload_run").agg(status.alias("status"), *sums)


class Load:
    """One load being written.

    ``write`` also serves as the lineage cut of a plan: the rows it returns are
    read back from the table, so later steps reuse them without recomputing and
    the store never holds a second copy.
    """

    def __init__(self, store: Store):
        self.store = store
        self.name = uuid.uuid4().hex

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Add ``frame`` to a table; columns it lacks are NULL."""
        schema, path = self.store.tables[name], f"{self.store.path}/{name}/load={self.name}"
        present = set(frame.columns)
        cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        frame.select(*cols).write.parquet(path, compression="zstd")
        return self.store.spark.read.schema(schema).parquet(path)

    def finish(self, kind: str, since: object = None, until: object = None) -> int:
        """Make the load visible; returns its number."""
        store = self.store
        number = (store.loads().agg(F.max("number")).first()[0] or 0) + 1
        line = store.spark.createDataFrame([(self.name, number, kind, since, until)], LOAD_ROWS)
        line.coalesce(1).write.mode("append").parquet(f"{store.path}/loads")
        return number
