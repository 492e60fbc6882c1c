"""Spark session settings and the shared working folder.

Jobs that write (loads, exports, lineage cuts) put their files under the folder
that the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock for ages and timestamps, adaptive
# execution for runtime join choice, partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lodgeflow", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` only matters in local mode, where the driver JVM runs
    every task; it applies when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings that can change on a live session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    Taken from the session; a local-mode session without one gets a fresh
    temporary folder. A cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="lodgeflow-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Folders written inside each open ``scratch_space``, the innermost last.
_scratch: list[list[str]] = []


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Deletes the folders that ``materialize`` writes inside it, once the work is done."""
    _scratch.append([])
    try:
        yield
    finally:
        for name in _scratch.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(frame: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage in one pass over the data (a reliable ``checkpoint()``
    computes an uncached plan twice) and keeps the rows on shared storage, so
    a lost executor costs a re-read, not a recomputation.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    if _scratch:
        _scratch[-1].append(path)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def stash(frame: DataFrame) -> DataFrame:
    """Keep a small frame that several steps reuse; its lineage must be short.

    Cached blocks lost with an executor are recomputed from that lineage.
    """
    return frame.persist(StorageLevel.MEMORY_AND_DISK)
