"""Groups of near-equal values found through shared keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.components import connected_components
from lodgeflow.session import materialize


def near_groups(keys: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """``(node, component)``: nodes joined by chains of near nodes that share a key.

    ``keys(key, node)`` lists the keys of each distinct value; ``near`` decides
    whether two nodes are linked. Nodes linked to none may be missing from the
    result.

    First every node is compared only with the smallest node of each of its
    keys. That joins up nearly all of a large group at linear cost. What is
    left to find are links between different components, so only keys that
    still hold several components are compared in full, across components.
    No link is lost, and copies are never expanded into pairs.

    The keys outnumber the rows they are made from many times over, which
    Spark's size estimates miss. All joins on them are therefore merge joins:
    a broadcast would gather millions of keys in one process.
    """
    spread = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub != top")
    shared = materialize(keys.join(spread.select("key", "hub").hint("merge"), "key"), "shared-keys")
    star = shared.where(F.col("node") != F.col("hub")).where(near(F.col("node"), F.col("hub")))
    first = materialize(
        connected_components(star.select(F.col("node").alias("a"), F.col("hub").alias("b"))), "components"
    )

    placed = shared.join(first.hint("merge"), "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("key")
    placed = materialize(placed.join(mixed.hint("merge"), "key"), "mixed-keys")
    other = placed.select("key", F.col("node").alias("other"), F.col("part").alias("other_part"))
    crossing = (
        placed.join(other.hint("merge"), "key")
        .where(F.col("part") > F.col("other_part"))
        .where(near(F.col("node"), F.col("other")))
        .select(F.col("part").alias("a"), F.col("other_part").alias("b"))
        .distinct()
    )
    merged = connected_components(crossing).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    parts = first.unionByName(merged.select(F.col("component").alias("node"), "component"))
    return parts.distinct().join(merged.hint("merge"), "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
