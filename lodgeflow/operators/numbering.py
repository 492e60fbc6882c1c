"""Row numbers within keys, without ever sorting one key in one task.

The rows are cut into pieces that follow each other in order. Each piece counts
on its own; a key that goes on from earlier pieces starts with the rows it had
there. Only the first and last key of each piece matter for that, so what the
pieces tell each other is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def number_within(rows: DataFrame, key: Column | str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place among the rows of the same ``key``, from 1.

    ``order`` must tell apart the rows of a key; NULLs come first. The key may
    hold any share of the rows, or be the same for all.
    """
    keyed = rows.withColumn("_key", F.col(key) if isinstance(key, str) else key)
    spread = keyed.repartitionByRange("_key", *order).withColumn("_piece", F.spark_partition_id())
    pieces = materialize(spread, "pieces")
    counts = pieces.groupBy("_piece", "_key").agg(F.count("*").alias("n"))
    ends = counts.groupBy("_piece").agg(F.min("_key").alias("first"), F.max(F.struct("_key", "n")).alias("last"))
    ends = materialize(ends, "piece-ends")
    earlier = ends.select(F.col("_piece").alias("_before"), F.col("last._key").alias("first"), "last.n")
    offsets = (
        ends.join(earlier, "first")
        .where("_before < _piece")
        .groupBy("_piece", F.col("first").alias("_key"))
        .agg(F.sum("n").alias("_offset"))
    )
    place = F.row_number().over(Window.partitionBy("_piece", "_key").orderBy(*order))
    numbered = pieces.withColumn("_place", place).join(offsets, ["_piece", "_key"], "left")
    return numbered.withColumn(name, F.col("_place") + F.coalesce("_offset", F.lit(0))).select(*rows.columns, name)
