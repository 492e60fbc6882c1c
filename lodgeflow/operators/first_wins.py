"""First-wins deduplication on one or two unique keys.

Rows are visited in a total order; a row is accepted unless an accepted row
(or a blocking, already stored row) has its key. A refused row claims nothing.

One key: the accepted row of a key is simply the lowest row of that key, an
aggregate (``min`` of a struct) with a map-side partial step, so a key held by
a third of all rows is collapsed before the shuffle.

Two keys: a refused row may unblock a later one, so chained deduplication is
wrong. The operator works in rounds instead. In each round a pending row is
accepted when it is the lowest pending row of both its keys: every earlier row
sharing a key with it has been decided already and none was accepted. The
winners are found by intersecting the per-key minima on the row id, which is a
join on a unique column (no skew). Pending rows whose key a winner took are
refused. Each round accepts at least the globally lowest pending row, so the
loop ends; clean data needs one round and each conflict chain adds a round.
Round state is cut from its lineage by writing it to the shared checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def first_per_key(rows: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The lowest row (by ``order``) of each ``key``, with ``payload`` columns."""
    fields = [*order, *[c for c in payload if c not in order and c != key]]
    best = rows.groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return best.select(key, *[F.col(f"_first.{c}").alias(c) for c in fields])


def sharing_a_key(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The ``rows`` that have one of the values listed in ``keys``, given by column name.

    Cuts a large stored table down to what a few new rows can meet. While the
    values are few, each list is broadcast and the table is not shuffled.
    """
    marked = rows
    for key, values in keys.items():
        marked = marked.join(values.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)), key, "left")
    return marked.where(F.coalesce(*(F.col(f"_has_{key}") for key in keys))).select(rows.columns)


def _checkpoint(frame: DataFrame) -> DataFrame:
    return materialize(frame, "first-wins")


def first_wins_two_keys(
    rows: DataFrame,
    row_id: str,
    order: Sequence[str],
    key_a: str,
    key_b: str,
    blocked_a: DataFrame | None = None,
    blocked_b: DataFrame | None = None,
) -> DataFrame:
    """Rows accepted when visiting ``rows`` by ``order`` with two unique keys.

    ``row_id`` must be unique; ``order`` must be a total order (include the
    row id as the last column when needed). ``blocked_a`` / ``blocked_b`` hold
    keys that are taken from the start (one column each, named like the key;
    repeats are harmless, the anti-joins ignore them).
    Rows with a NULL key are never accepted.
    """
    pending = rows.where(F.col(key_a).isNotNull() & F.col(key_b).isNotNull())
    if blocked_a is not None:
        pending = pending.join(blocked_a.select(key_a), key_a, "left_anti")
    if blocked_b is not None:
        pending = pending.join(blocked_b.select(key_b), key_b, "left_anti")
    candidates = pending = _checkpoint(pending)
    ordering = F.struct(*order, row_id) if row_id not in order else F.struct(*order)

    rounds: list[DataFrame] = []
    while not pending.isEmpty():
        lowest_a = pending.groupBy(key_a).agg(F.min(ordering).alias("_o")).select(F.col(f"_o.{row_id}").alias(row_id), key_a)
        lowest_b = pending.groupBy(key_b).agg(F.min(ordering).alias("_o")).select(F.col(f"_o.{row_id}").alias(row_id), key_b)
        # the lowest row of both its keys wins; the join hands over its id and both keys
        winners = _checkpoint(lowest_a.join(lowest_b, row_id, "inner"))
        rounds.append(winners.select(row_id))
        pending = _checkpoint(
            pending.join(winners.select(key_a), key_a, "left_anti").join(winners.select(key_b), key_b, "left_anti")
        )
    if not rounds:
        return candidates.where(F.lit(False))
    won = rounds[0]
    for ids in rounds[1:]:
        won = won.unionByName(ids)
    return candidates.join(won, row_id, "left_semi")
