"""Repairs the turns of conversations by the cheapest edits.

A repaired conversation is empty, or it holds pairs of a user and an assistant
turn, perhaps after one system turn. Turns can be kept, given another role or
deleted, and empty ones inserted. Every choice has a whole-number cost, so a
repair is a shortest path through a lattice of turns and of what was last
written.

The path is found by auction: each node has a price, never above the cost of
its cheapest arc plus the price behind it. A path grows along the cheapest arc
while its end has exactly that price; otherwise the end's price rises to it and
the path gives the node up. Prices reached once serve all later paths, so the
work grows with the number of turns. In the end the arcs whose price difference
equals their cost are those of all cheapest repairs, and the one whose letters
come first is read off.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Spaces as in ASCII, and what ends a sentence.
_BLANK = r"[\x20\x09-\x0D]"
_SOUND, _CUT, _USELESS = range(3)

#: What was last written, nothing yet or a turn by its initial, and what may follow it.
_AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_WRITTEN = list(_AFTER)
_PLACE = {last: place for place, last in enumerate(_WRITTEN)}
_ENDS = ("", "a")
_LEGAL = {"su", "ua", "au"}


def node_at(at: int, last: str) -> int:
    """The number of the node before turn ``at`` and after ``last`` was written."""
    return at * len(_WRITTEN) + _PLACE[last]


def arcs(initials: str, faults: bytes, node: int) -> list[tuple[str, int, int]]:
    """The edits possible at ``node``: letter, cost and the node they lead to."""
    at, place = divmod(node, len(_WRITTEN))
    last = _WRITTEN[place]
    after = _AFTER[last]
    found = [("I", INSERT, node_at(at, role)) for role in "ua" if role in after]
    if at < len(initials):
        found.append(("D", DELETE, node_at(at + 1, last)))
        if faults[at] != _USELESS:
            stays = TRUNCATED if faults[at] == _CUT else 0
            if initials[at] in after:
                found.append(("K", stays, node_at(at + 1, initials[at])))
            found.extend(("R", stays + REROLE, node_at(at + 1, role)) for role in "ua" if role in after)
    return found


def cheapest_edits(initials: str, faults: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits by initial, the first in ASCII order of all that cost as little.

    ``initials`` are those of the turns' roles. ``faults`` says which turns are
    cut short and which must go. Of each turn only four prices are kept.
    """
    size = len(initials)
    ends = {node_at(size, last) for last in _ENDS}
    price = array("q", [0]) * node_at(size + 1, "")
    settled, floor = set(ends), 0
    for at in range(size, -1, -1):
        column = range(node_at(at, ""), node_at(at + 1, ""))
        for node in column:
            price[node] = floor
        for origin in column:
            path = [origin]
            while path[-1] in column and path[-1] not in settled:
                node = path[-1]
                least, onward = min((cost + price[to], to) for _, cost, to in arcs(initials, faults, node))
                if price[node] < least:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(onward)
            settled.update(path)
        floor = min(price[node] for node in column)
        settled.clear()

    letters, nodes = [], {node_at(0, "")}
    while not nodes & ends:
        tight = [
            (letter, to)
            for node in nodes
            for letter, cost, to in arcs(initials, faults, node)
            if price[node] == cost + price[to]
        ]
        first = min(letter for letter, _ in tight)
        letters.append(first)
        nodes = {to for letter, to in tight if letter == first}
    return price[0], "".join(letters)


def in_order(turns: DataFrame, *before: str) -> DataFrame:
    """Each conversation's rows in one partition, by turn; rows of one turn by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *before, "turn", "role", "text")


def readable(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults and the cheapest repair.

    ``gaps`` counts the missing turn numbers. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no text, role and text as
    in an earlier turn, or no closing mark at the end. ``illegal`` counts
    neighbours whose roles may not follow each other. ``cost`` and ``edits``
    describe the repair, one letter per edit: Keep, Rerole, Delete, Insert.

    A null role or text counts as empty; null turn numbers come first and leave
    no gap; rows without a conversation are left out. Of a conversation only a
    digest, the role's initial and four prices per turn are held, never its texts.
    """
    text = F.col("text")
    faults = in_order(readable(turns)).select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("digest"),
        (~text.rlike(rf"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(rf"[.!?]{_BLANK}*\z")).alias("cut"),
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for frame in frames:
            done = []
            turn_numbers = frame["turn"].astype("Int64")
            columns = (frame[c] for c in ("conv_id", "initial", "digest", "blank", "cut"))
            for turn, conv_id, initial, digest, blank, cut in zip(turn_numbers, *columns):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Conversation(conv_id)
                now.add(None if turn is pd.NA else turn, initial, bytes(digest), blank, cut)
            yield pd.DataFrame(done, columns=names)
        if now is not None:
            yield pd.DataFrame([now.row()], columns=names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]
    return faults.mapInPandas(run, ", ".join(f"{name} long" for name in names[:-1]) + ", edits string")


class _Conversation:
    """The faults of one conversation, whose turns are added in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = 0
        self.seen: set[bytes] = set()
        self.initials: list[str] = []
        self.faults = bytearray()

    def add(self, turn: int | None, initial: str, digest: bytes, blank: bool, cut: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        repeated = digest in self.seen
        self.seen.add(digest)
        self.initials.append(initial or " ")
        self.faults.append(_USELESS if blank or repeated else _CUT if cut else _SOUND)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut and not (blank or repeated)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        illegal = sum(a + b not in _LEGAL for a, b in zip(self.initials, self.initials[1:]))
        repair = cheapest_edits("".join(self.initials), bytes(self.faults))
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, illegal, *repair


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits of ``plans(conv_id, edits)``.

    Places count from 0, and the rows of a conversation lie in that order in
    one partition. Inserted turns have an empty text. The edits travel ahead of
    the turns they belong to, so texts pass through one at a time.
    """
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("edits").alias("text"))
    rows = in_order(edits.withColumn("is_turn", F.lit(False)).unionByName(readable(turns).withColumn("is_turn", F.lit(True))), "is_turn")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, letters, at, place, system = None, "", 0, 0, 0

        def insert() -> Iterator[tuple]:
            nonlocal at, place
            while at < len(letters) and letters[at] == "I":
                yield conv_id, place, ("user", "assistant")[(place - system) % 2], ""
                at, place = at + 1, place + 1

        for frame in frames:
            out = []
            for row_id, role, text, is_turn in zip(frame["conv_id"], frame["role"], frame["text"], frame["is_turn"]):
                if not is_turn:
                    out.extend(insert())
                    conv_id, letters, at, place = row_id, text, 0, 0
                    system = (len(text) - text.count("D")) % 2  # all other turns come in pairs
                    continue
                out.extend(insert())
                letter, at = letters[at], at + 1
                if letter != "D":
                    out.append((conv_id, place, role if letter == "K" else ("user", "assistant")[(place - system) % 2], text))
                    place += 1
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame(list(insert()), columns=names)

    names = ["conv_id", "place", "role", "text"]
    return rows.select("conv_id", "role", "text", "is_turn").mapInPandas(run, "conv_id long, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation written as lines ``role:text``.

    Takes the rows as ``repaired_turns`` returns them: in order, each
    conversation in one partition.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = None, None
        for frame in frames:
            done = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(last, digest.hexdigest())], columns=["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInPandas(run, "conv_id long, sha256 string")
