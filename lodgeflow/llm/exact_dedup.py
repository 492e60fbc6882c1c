"""Exact duplicates by an exchange of compressed fingerprints.

Each input partition sorts the 64-bit fingerprints of its texts and sends every
range of them, Golomb-coded, to the range's owner. Owners answer with one bit
per fingerprint: seen elsewhere or not. Only texts that may have a copy travel
whole, and are then compared byte by byte. Tasks pick them out by a filter of
fixed size over the fingerprints in question; the few others it lets through are
texts of their own and change nothing.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgeflow.llm.texts import map_texts, text_rows
from lodgeflow.session import materialize

#: Fingerprints an owner compares at once, about.
OWNED = 2_000_000
#: Most bits of the filter that picks out texts, a power of two, and odd numbers that spread fingerprints over it.
FILTER_BITS = 1 << 25
SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned numbers as gaps: quotients in unary, then remainders of fixed width.

    The first eight bytes hold the first value, the next five the count and the width.
    """
    if not len(values):
        return b""
    gaps = np.diff(values)
    width = max(0, int(np.log2(max(1.0, float(gaps.mean())))) if len(gaps) else 0)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = int(values[0]).to_bytes(8, "little") + len(values).to_bytes(4, "little") + bytes([width])
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    if not coded:
        return np.zeros(0, np.uint64)
    count, width = int.from_bytes(coded[8:12], "little") - 1, coded[12]
    tail = (count * width + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(coded[13 : len(coded) - tail], np.uint8)))
    bits = np.unpackbits(np.frombuffer(coded[len(coded) - tail :], np.uint8), count=count * width)
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(width)
    gaps += (bits.reshape(count, width).astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    first = np.array([int.from_bytes(coded[:8], "little")], np.uint64)
    return np.cumsum(np.concatenate((first, gaps)), dtype=np.uint64)


def text_prints(docs: DataFrame) -> DataFrame:
    """``(doc_id, print, text_sha256)`` of every text with A-Z lower-cased."""

    def digests(texts: list[str]) -> dict:
        plain = [text.encode().lower() for text in texts]
        return {
            "print": np.array([xxh64_intdigest(text) for text in plain], np.uint64).view(np.int64),
            "text_sha256": [hashlib.sha256(text).hexdigest() for text in plain],
        }

    return map_texts(text_rows(docs), digests, "print long, text_sha256 string")


def _unsigned(prints: pd.Series) -> np.ndarray:
    return np.unique(prints.to_numpy(np.int64).view(np.uint64))


def _owner(values: np.ndarray, owners: int) -> np.ndarray:
    """Owners hold equal ranges of the fingerprints, in ascending order."""
    return ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def mark_suspects(prints: DataFrame) -> DataFrame:
    """``prints(part, print, …)`` with ``suspect``: whether another row may have the same text."""
    owners = 1 + prints.count() // OWNED
    session = prints.sparkSession
    owners = max(owners, int(session.conf.get("spark.sql.shuffle.partitions")))

    def send(frame: pd.DataFrame) -> pd.DataFrame:
        values = _unsigned(frame["print"])
        to = _owner(values, owners)
        found, starts = np.unique(to, return_index=True)
        coded = [golomb_encode(piece) for piece in np.split(values, starts[1:])]
        return pd.DataFrame({"part": frame["part"].iloc[0], "owner": found, "coded": coded})

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        sent = [golomb_decode(coded) for coded in frame["coded"]]
        values, seen = np.unique(np.concatenate(sent), return_counts=True)
        twice = values[seen > 1]
        bits = [np.packbits(np.isin(piece, twice)).tobytes() for piece in sent]
        return pd.DataFrame({"part": frame["part"], "owner": frame["owner"], "size": [len(p) for p in sent], "bits": bits})

    def mark(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("owner")
        bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(answers["bits"], answers["size"])]
        values = _unsigned(frame["print"])
        elsewhere = set(values[np.concatenate(bits).astype(bool)].view(np.int64).tolist())
        frame["suspect"] = frame["print"].isin(elsewhere) | frame["print"].duplicated(keep=False)
        return frame

    sent = prints.select("part", "print").groupBy("part").applyInPandas(send, "part int, owner long, coded binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "part int, owner long, size long, bits binary")
    schema = ", ".join(f"{name} {kind}" for name, kind in prints.dtypes) + ", suspect boolean"
    return prints.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(mark, schema)


def filter_places(prints: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each fingerprint, a row for each."""
    shift = np.uint64(64 - (bits.bit_length() - 1))
    return np.stack([(prints.view(np.uint64) * np.uint64(odd) >> shift).astype(np.int64) for odd in SPREAD], axis=1)


def pick_suspects(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """The rows of ``rows(doc_id, text)`` whose text may have one of ``prints(print)``."""
    bits = min(FILTER_BITS, 1 << max(10, (16 * prints.count()).bit_length()))

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places = np.unique(filter_places(frame["print"].to_numpy(np.int64), bits))
            yield pd.DataFrame({"word": places >> 6, "bit": np.int64(1) << (places & 63)})

    marks = prints.mapInPandas(mark, "word long, bit long").groupBy("word").agg(F.expr("bit_or(bit)").alias("bits"))
    found = marks.toPandas()  # at most one row per 64 bits of the filter
    words = np.zeros(bits // 64, np.int64)
    words[found["word"]] = found["bits"]

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = np.array([xxh64_intdigest(text.encode().lower()) for text in frame["text"]], np.uint64)
            places = filter_places(own, bits)
            yield frame[(words[places >> 6] >> (places & 63) & 1).all(axis=1)]

    return rows.mapInPandas(pick, "doc_id long, text string")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the
    largest ``doc_id`` stays. A null text counts as empty; repeated rows count
    as copies of each other; rows without an id are left out; an empty table
    gives an empty result.
    """
    part = F.spark_partition_id()
    rows = text_rows(docs)
    prints = materialize(text_prints(rows).withColumn("part", part), "text-prints")
    marked = materialize(mark_suspects(prints), "suspects")
    suspects = marked.where("suspect").select("doc_id", "text_sha256")

    # Equal texts are combined before they travel, so a text with very many
    # copies is sent once per task and not once per copy.
    plain = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    whole = pick_suspects(rows, marked.where("suspect").select("print")).select("doc_id", plain.alias("plain"))
    classes = whole.groupBy("plain").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    classes = classes.select(F.sha2("plain", 256).alias("text_sha256"), "keep_id", "group_size")

    alone = marked.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    grouped = suspects.join(classes, "text_sha256").select(*alone.columns)
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
