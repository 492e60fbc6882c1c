"""The nearest earlier or later value of the same key, without sorting one key in one task.

The rows are cut into pieces that follow each other in order. Each piece looks
among its own rows first. Only its first key can go on from pieces before it,
so the pieces tell each other one value for that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def nearest(rows: DataFrame, key: str, order: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """``rows`` with ``name``: the last non-NULL ``value`` of the same ``key`` before each row.

    With ``later``, the first one after it. ``order`` is never NULL; rows
    equal in it see each other in any order.
    """
    along = F.col(order).desc() if later else F.col(order).asc()
    pieces = rows.withColumn("_value", value).repartitionByRange(key, along)
    pieces = materialize(pieces.withColumn("_piece", F.spark_partition_id()), "pieces")
    pick = F.min_by if later else F.max_by
    told = pieces.where("_value is not null").groupBy("_piece", key).agg(pick("_value", order).alias("_told"))
    first = pieces.groupBy("_piece").agg(F.min(key).alias(key))
    told = told.withColumnRenamed("_piece", "_before").join(first, key).where("_before < _piece")
    told = told.groupBy("_piece", key).agg(F.max_by("_told", "_before").alias("_told"))
    before = Window.partitionBy("_piece", key).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    own = pieces.withColumn("_own", F.last("_value", ignorenulls=True).over(before))
    return own.join(told, ["_piece", key], "left").withColumn(name, F.coalesce("_own", "_told")).select(*rows.columns, name)
