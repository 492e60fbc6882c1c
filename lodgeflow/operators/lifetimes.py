"""First-wins deduplication when accepted rows can end and free their keys.

A row holds its keys from its place in the order until it ends, if it ever
does. Another row with one of these keys is refused in between and may be
accepted later. Rows are decided in rounds, as without ends: the lowest pending
row of all its keys is accepted, because nothing that could refuse it is still
open. Every pending row that it refuses leaves the next round. The joins compare
rows with at most one accepted row per key and round, so a frequent key needs no
single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import materialize


def held_at(order: Column, since: Column, until: Column) -> Column:
    """Whether ``order`` lies between ``since`` (NULL: always) and ``until`` (NULL: never)."""
    return (since.isNull() | (order >= since)) & (until.isNull() | (order < until))


def not_held(rows: DataFrame, holders: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` no holder has at that moment; ``holders`` have the key, ``order`` and ``until``."""
    taken = holders.select(F.col(key).alias("_key"), F.col("order").alias("_since"), F.col("until").alias("_until"))
    held = (F.col(key) == F.col("_key")) & held_at(F.col("order"), F.col("_since"), F.col("_until"))
    return rows.join(taken, held, "left_anti")


def first_end(holders: DataFrame, ends: DataFrame) -> DataFrame:
    """``holders(row_id, id, order)`` with ``until``: the first of ``ends(id, order)`` that comes later, or NULL."""
    later = holders.select("row_id", "id", "order").join(ends.select("id", F.col("order").alias("_end")), "id")
    later = later.where(F.col("order").isNull() | (F.col("_end") > F.col("order")))
    return holders.join(later.groupBy("row_id").agg(F.min("_end").alias("until")), "row_id", "left")


def first_wins_until(rows: DataFrame, keys: list[str], add_end: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows accepted by ``order`` when each holds its ``keys`` until it ends.

    ``rows`` hold ``row_id`` (unique) and ``order`` (a total order). ``add_end``
    adds ``until`` to accepted rows.
    """
    pending = materialize(rows, "open-rows")
    accepted = materialize(add_end(pending.where("false")), "accepted")
    while not pending.isEmpty():
        winners = pending
        for key in keys:
            lowest = pending.groupBy(key).agg(F.min(F.struct("order", "row_id")).alias("_first"))
            winners = winners.join(lowest.select("_first.row_id"), "row_id", "left_semi")
        winners = materialize(add_end(winners), "accepted")
        accepted = accepted.unionByName(winners)
        still_open = pending.select("row_id", "order", *keys)
        for key in keys:
            still_open = not_held(still_open, winners, key)
        still_open = materialize(still_open.select("row_id"), "open-ids")  # usually few
        pending = materialize(pending.join(still_open, "row_id", "left_semi"), "open-rows")
    return accepted


def first_of_key_until(rows: DataFrame, key: str) -> DataFrame:
    """As ``first_wins_until`` for a single ``key`` and rows that know their end (``until``).

    The lowest pending row of a key always wins, and refuses every other one
    before its end. Only rows after the end of a winner need another round, so
    ``rows`` are not written first: few or none of them are looked at again.
    """
    pending = rows
    others = [c for c in rows.columns if c not in ("order", key)]
    accepted = None
    while True:
        first = pending.groupBy(key).agg(F.min(F.struct("order", *others)).alias("_first"))
        winners = materialize(first.select(key, "_first.*"), "accepted")
        accepted = winners if accepted is None else accepted.unionByName(winners)
        ends = winners.where("until is not null").select(F.col(key).alias("_key"), F.col("until").alias("_until"))
        if ends.isEmpty():
            return accepted
        free = (F.col(key) == F.col("_key")) & (F.col("order") >= F.col("_until"))
        pending = materialize(pending.join(ends, free).select(rows.columns), "open-rows")
