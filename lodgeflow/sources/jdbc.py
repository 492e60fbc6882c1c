"""Stored rooms and students in an external relational database, over JDBC.

The database holds two tables with the declared constraints: primary keys
on ``id``, a unique room name, and a foreign key from ``students.room`` to
``rooms.id``. Writes are idempotent: rows whose key the database already
holds are removed by an anti-join against the keys read back from it, so
writing the same rows twice changes nothing and never trips a constraint.
Rooms are always written before students, so the foreign key holds at every
moment.

Reads are split into ``num_partitions`` ranges of ``id`` so that executors
read in parallel; writes go out in batches from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Table definitions with the declared constraints (standard SQL types).
ROOMS_DDL = (
    "CREATE TABLE {rooms} (id INT NOT NULL PRIMARY KEY, name VARCHAR(10) NOT NULL, "
    "CONSTRAINT {rooms}_name_key UNIQUE (name))"
)
STUDENTS_DDL = (
    "CREATE TABLE {students} (id INT NOT NULL PRIMARY KEY, name VARCHAR(100) NOT NULL, "
    "birthday TIMESTAMP NOT NULL, sex CHAR(1) NOT NULL, room INT NOT NULL, "
    "CONSTRAINT {students}_room_fk FOREIGN KEY (room) REFERENCES {rooms}(id) ON DELETE CASCADE)"
)


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def ensure_tables(
    spark: SparkSession, url: str, properties: dict[str, str], rooms: str = "rooms", students: str = "students"
) -> None:
    """Create the two tables with their constraints unless they exist; keep existing rows."""
    conn = _connection(spark, url, properties)
    try:
        meta = conn.getMetaData()
        for table, ddl in ((rooms, ROOMS_DDL), (students, STUDENTS_DDL)):
            found = False
            for candidate in (table, table.upper(), table.lower()):
                result = meta.getTables(None, None, candidate, None)
                found = found or result.next()
                result.close()
            if not found:
                statement = conn.createStatement()
                statement.executeUpdate(ddl.format(rooms=rooms, students=students))
                statement.close()
    finally:
        conn.close()


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 8
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``id``."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties).first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def append_new(
    frame: DataFrame, url: str, table: str, properties: dict[str, str], keys: tuple[str, ...] = ("id",), batch_size: int = 10000
) -> None:
    """Append the rows of ``frame`` whose keys the table does not hold yet."""
    spark = frame.sparkSession
    existing = spark.read.jdbc(url, table, properties=properties).select(*keys)
    fresh = frame
    for key in keys:
        fresh = fresh.join(existing.select(key), key, "left_anti")
    fresh.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)


def write_tables(
    rooms: DataFrame,
    students: DataFrame,
    url: str,
    properties: dict[str, str],
    rooms_table: str = "rooms",
    students_table: str = "students",
) -> None:
    """Write rooms, then students, skipping rows the database already holds."""
    spark = rooms.sparkSession
    ensure_tables(spark, url, properties, rooms_table, students_table)
    append_new(rooms.select("id", "name"), url, rooms_table, properties, keys=("id", "name"))
    append_new(
        students.select("id", "name", "birthday", "sex", "room"), url, students_table, properties, keys=("id",)
    )


def roundtrip(
    spark: SparkSession, rooms: DataFrame, students: DataFrame, url: str, properties: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Copy the stored tables to the database and read both back."""
    write_tables(rooms, students, url, properties)
    back_rooms = read_table(spark, url, "rooms", properties)
    back_students = read_table(spark, url, "students", properties).select(
        F.col("id").cast("int").alias("id"),
        "name",
        F.col("birthday").cast("timestamp_ntz").alias("birthday"),
        "sex",
        F.col("room").cast("int").alias("room"),
    )
    return back_rooms, back_students
