"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates the large-star and small-star steps until the edges stop
    changing. Each step is an aggregate (combined before the shuffle) and a
    join that adaptive execution can split, so a node with very many
    neighbours needs no single task. The nodes may be as many as the edges, so
    they are never broadcast. An edge table without rows gives none.
    """
    links = materialize(edges.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        state = links.select(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            return (
                links.groupBy(F.col("a").alias("node"))
                .agg(F.min("b").alias("component"))
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # every edge now points from a larger to a smaller node
        large = materialize(large.where("a != b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(lowest.select("a", F.col("low").alias("b")))
        links = materialize(small.where("a != b").distinct(), "links")
