"""Document fingerprints under edit distance.

A walk copies a text's characters: at every step it writes the current
character and then moves on or stays, as shared random bits for that step and
character say. Walks over two texts fall back into step soon after an
insertion or deletion, so texts within few edits give copies that differ in
few places. A fingerprint holds one bit from each of a fixed number of places.

Each bit takes the place, among those the walk reached, that comes first in
the bit's own random order. Texts of nearly equal length therefore sample
nearly the same places, however long they are.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import near_groups
from lodgeflow.llm.texts import map_texts, text_rows
from lodgeflow.session import materialize

BITS = 256
CLASSES = 256
#: Steps after which the walk's random bits repeat.
PERIOD = 1024
FURTHEST = 2**40


class Walker:
    """The shared randomness of all walks, from one seed."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        moves = rng.integers(0, 2, (CLASSES, PERIOD), dtype=np.uint8)
        moves[:, -1] = 1
        # states[s][c]: the state after leaving character class c, entered at step s; the last item is s
        self.states: list[list] = [[] for _ in range(PERIOD)]
        places = np.arange(PERIOD)
        leave = np.where(moves == 1, places, PERIOD)
        leave = np.minimum.accumulate(leave[:, ::-1], axis=1)[:, ::-1]
        after = (leave + 1) % PERIOD
        for step, state in enumerate(self.states):
            state.extend(self.states[t] for t in after[:, step].tolist())
            state.append(step)
        self.order = rng.permutation(CLASSES).astype(np.uint8)
        self.values = rng.integers(0, 2, (BITS, CLASSES), dtype=np.uint8)
        self.firsts = self._running_firsts(rng)

    @staticmethod
    def _running_firsts(rng: np.random.Generator) -> np.ndarray:
        """For each bit, the places that come before all earlier ones in a random order of all places."""
        rows = []
        for _ in range(BITS):
            places = [0]
            while places[-1] < FURTHEST:
                places.append(int((places[-1] + 1) / (1 - rng.random())))
            rows.append(np.unique(places))
        width = max(map(len, rows))
        return np.array([np.pad(row, (0, width - len(row)), constant_values=2 * FURTHEST) for row in rows])

    def fingerprint(self, text: str) -> bytes:
        """``BITS`` bits; all zero for an empty text."""
        if not text:
            return bytes(BITS // 8)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self.order[(points ^ points >> 8) & (CLASSES - 1)]
        walk = itertools.accumulate(classes.tobytes(), operator.getitem, initial=self.states[0])
        steps = np.fromiter(map(operator.itemgetter(CLASSES), walk), np.int16, len(classes) + 1)
        spent = np.diff(steps) % PERIOD
        spent[spent == 0] = PERIOD
        ends = np.cumsum(spent, dtype=np.int64)
        column = (self.firsts < ends[-1]).sum(axis=1) - 1
        places = self.firsts[np.arange(BITS), column]
        written = classes[np.searchsorted(ends, places, side="right")]
        return np.packbits(self.values[np.arange(BITS), written]).tobytes()


_WALKER: list[Walker] = []


def fingerprint(text: str) -> bytes:
    if not _WALKER:
        _WALKER.append(Walker())
    return _WALKER[0].fingerprint(text)


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count() / BITS


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` in hexadecimal for every document; a null text counts as empty."""
    return map_texts(
        text_rows(docs), lambda texts: {"fingerprint": [fingerprint(t).hex() for t in texts]}, "fingerprint string"
    )


def near_duplicates(prints: DataFrame, likeness_least: float = 0.97) -> DataFrame:
    """``(doc_id, group_id)``: documents joined by chains of fingerprints at least ``likeness_least`` alike.

    The fingerprint's bits are random samples, so each band of neighbouring
    bits is one too. There are more bands than bits that may differ, so two
    near fingerprints agree in a whole band; those that do are compared on all
    bits. A document without near ones is its own group, an empty table gives
    an empty result.
    """
    most = int(BITS * (1 - likeness_least) + 1e-9)
    bands = next((n for n in (4, 8, 16, 32, 64) if n > most), None)
    if bands is None:
        raise ValueError("fingerprints must agree in three quarters of their bits")
    digits = BITS // 4 // bands
    words = [F.conv(F.substring("fingerprint", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]
    pairs = [words[i].bitwiseOR(F.shiftleft(words[i + 1], 32)).alias(f"w{i // 2}") for i in range(0, len(words), 2)]
    nodes = materialize(prints.select("fingerprint").distinct().select("fingerprint", F.struct(*pairs).alias("node")), "edit-nodes")
    bits = (F.conv(F.substring("fingerprint", 1 + i * digits, digits), 16, 10).cast("decimal(20, 0)") for i in range(bands))
    keys = F.array(*(F.xxhash64(F.lit(i), band) for i, band in enumerate(bits)))
    several = nodes.select(F.explode(keys).alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = nodes.select(F.explode(keys).alias("key"), "node").join(several.select("key"), "key")

    def near(a, b):
        return sum((F.bit_count(a[f"w{i}"].bitwiseXOR(b[f"w{i}"])) for i in range(len(pairs))), F.lit(0)) <= most

    groups = near_groups(materialize(shared, "edit-keys"), near)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    named = materialize(named, "edit-groups")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(named, "fingerprint")
    smallest = least.groupBy("component").agg(F.min("least").alias("group_id"))
    group_of = named.join(smallest, "component").select("fingerprint", "group_id")
    return prints.join(group_of, "fingerprint").select("doc_id", "group_id")


def with_following(rows: DataFrame, per_range: int = 10_000) -> DataFrame:
    """``(piece, spare, doc_id, text)`` placed so that each text's follower in descending ``doc_id`` comes next.

    The ids are cut into ranges. The first row of every range is also sent, as
    ``spare``, to the end of the range before it (that of the first range to
    the last), so every text moves once and no task needs the whole order.
    """
    count = rows.count()
    pieces = max(1, count // per_range)
    cuts = rows.approxQuantile("doc_id", [i / pieces for i in range(1, pieces)], 0.25 / pieces) if pieces > 1 else []
    piece = F.lit(0)
    if cuts:
        cuts = sorted(set(cuts), reverse=True)
        above = F.array(*map(F.lit, cuts))
        piece = F.size(F.filter(above, lambda cut: F.col("doc_id") < cut))
    placed = rows.withColumn("piece", piece)
    heads = [(r.piece, r.head) for r in placed.groupBy("piece").agg(F.max("doc_id").alias("head")).collect()]
    heads.sort()
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]  # one row per range
    spare = rows.sparkSession.createDataFrame(before, "doc_id long, piece int")
    again = rows.join(F.broadcast(spare), "doc_id").select("piece", F.lit(True).alias("spare"), "doc_id", "text")
    both = placed.select("piece", F.lit(False).alias("spare"), "doc_id", "text").unionByName(again)
    return both.repartitionByRange(pieces, "piece").sortWithinPartitions("piece", "spare", F.desc("doc_id"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy replaces the last half of the characters by as many from
    the start of the next document in descending ``doc_id`` (the first follows
    the last). Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    the likeness to the edited copy and to the next document. A null text
    counts as empty, a lone document follows itself, repeated rows follow each
    other, rows without an id are left out.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            out = []
            for piece, spare, doc_id, text in frame.itertuples(index=False):
                own = fingerprint(text)
                if held is not None and held[0] == piece:
                    _, last_id, last_text, last_print = held
                    half = len(last_text) // 2
                    edited = last_text[: len(last_text) - half] + text[:half]
                    other = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = likeness(last_print, other), likeness(last_print, own)
                    out.append((last_id, len(last_text), digest, last_print.hex(), other.hex(), *near))
                held = None if spare else (piece, doc_id, text, own)
            yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_following(text_rows(docs)).mapInPandas(compare, schema)
