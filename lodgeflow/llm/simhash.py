"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Two fingerprints that differ in at most three bits differ in at most one bit
in one of their two halves. Each half is therefore indexed with each of its
bits left out in turn (and once whole): two halves that differ in one bit
agree when that bit is left out. Documents that share such a variant are
compared on all 64 bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgeflow.llm.components import near_groups
from lodgeflow.llm.texts import map_texts, text_rows, words
from lodgeflow.session import materialize

HASH_SEED = 42
HALF = 32


def fingerprint(text: str, size: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(found) - size + 1)
    stops = (ends[size - 1 :] if len(found) >= size else ends[-1:]) - 1
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 100_000):
        spans = zip(starts[at : min(last, at + 100_000)].tolist(), stops[at : at + 100_000].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, print)`` for every document."""
    return map_texts(text_rows(docs), lambda texts: {"print": [fingerprint(t, size) for t in texts]}, "print long")


def half_variants(prints: DataFrame) -> DataFrame:
    """``(key, node)``: both halves of every print, whole and with each one bit left out."""
    keys = []
    for side, shift in enumerate((HALF, 0)):
        half = F.shiftrightunsigned("print", shift).bitwiseAND((1 << HALF) - 1)
        for bit in range(HALF + 1):
            kept = half.bitwiseAND(((1 << HALF) - 1) & ~(1 << bit))
            keys.append(kept.bitwiseOR((side * (HALF + 1) + bit) << HALF))
    return prints.select(F.explode(F.array(*keys)).alias("key"), F.col("print").alias("node"))


def near_duplicates(docs: DataFrame, size: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, print, component_id)``: documents joined by chains of near-equal fingerprints.

    ``component_id`` is the smallest ``doc_id`` of the group, a lone document's
    own. Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows stay in the result; rows without an id are left out; an empty
    table gives an empty result. ``max_bits`` may be 0 to 3. The fingerprints
    grow with the documents, so no join broadcasts them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("halves with one bit left out find up to three differing bits")
    prints = materialize(fingerprints(docs, size), "prints")
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "print-classes")
    # A fingerprint has 66 variants, so even a small table of them is dealt to all tasks first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = near_groups(half_variants(classes.repartition(tasks, "print")), lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    groups = materialize(
        classes.join(groups.withColumnRenamed("node", "print").hint("merge"), "print", "left").select(
            "print", "first_id", F.coalesce("component", "print").alias("component")
        ),
        "print-groups",
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "component").select("print", "component_id")
    return prints.join(named.hint("merge"), "print").select("doc_id", "print", "component_id")


def keep_one(docs: DataFrame, size: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: the smallest ``doc_id`` of each group stays."""
    groups = near_duplicates(docs, size, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
