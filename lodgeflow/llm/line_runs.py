"""Deletes passages that repeat earlier ones, wherever in a line they begin or end.

A window is any run of ``min_words`` words. A word is repeated if a window
around it occurs earlier, so passages are found to the word. Comparing all
windows would multiply the data; winnowing does with few of them. Each window
is marked by its short run of words of smallest hash, and neighbouring windows
with the same mark make one span. Equal windows have equal marks, which makes
missing a repeat impossible: marks that occur once rule their spans out, equal
spans repeat as a whole, and only the first copies of different spans with the
same mark are compared window by window.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import map_texts, text_rows
from lodgeflow.session import materialize

WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: An odd number and its inverse modulo 2**64, for hashes of runs.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@functools.cache
def powers(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**digits`` powers of the base and of its inverse."""
    return tuple(np.cumprod(np.full(2**digits, base, np.uint64)) for base in (BASE, INVERSE))


class Runs:
    """Hashes of any run of a row of numbers."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.size = len(numbers)
        up, self.back = powers(max(16, self.size.bit_length()))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(numbers * up[: self.size], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


def word_runs(text: str) -> Runs:
    """The text as a row of one hash a word, spread over all 64 bits."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False, append=False))
    hashes = Runs(data + np.uint64(1)).hashes(edges[::2], edges[1::2])
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return Runs(hashes ^ hashes >> np.uint64(31))


def marked_spans(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(mark, span, start, end)`` of every span of windows: two hashes and its words, ``end`` excluded."""
    runs = word_runs(text)
    short = max(1, min_words // 4)
    if runs.size < min_words:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    places = np.arange(runs.size - short + 1)
    hashes = runs.hashes(places, places + short)
    least, width, size = hashes, min_words - short + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # A span ends where a smaller hash comes in or the first smallest one drops out.
    changes = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    starts = np.append(0, np.flatnonzero(changes) + 1)
    ends = np.append(starts[1:], len(least)) + min_words - 1
    return least[starts].view(np.int64), runs.hashes(starts, ends).view(np.int64), starts, ends


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, start, end)``: runs of words that repeat an earlier passage of at least ``min_words`` words.

    Earlier means a smaller ``doc_id``, or further up in the same text. White
    space between words does not count. Runs of one document may overlap;
    together they hold every repeated word.
    """

    def mark(texts: list[str]) -> dict:
        return dict(zip(names, map(list, zip(*(marked_spans(text, min_words) for text in texts)))))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, text, marks, starts, ends in frame.itertuples(index=False):
                runs = word_runs(text)
                sizes = ends - starts - min_words + 1
                at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                inside = at + min_words <= runs.size
                at, marks = at[inside], np.repeat(marks, sizes)[inside]
                found.append((np.full(len(at), doc_id), marks, runs.hashes(at, at + min_words).view(np.int64), at))
            columns = map(np.concatenate, zip(*found))
            yield pd.DataFrame(dict(zip(("doc_id", "mark", "window", "start"), columns)))

    names = ("mark", "span", "start", "end")
    rows = text_rows(docs)
    spans = map_texts(rows, mark, "mark array<long>, span array<long>, start array<int>, end array<int>")
    spans = materialize(spans.select("doc_id", F.inline(F.arrays_zip(*names))), "spans")
    shared = spans.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    shared = materialize(shared, "shared-marks")  # plain rows on both sides let a join split very common marks
    spans = materialize(spans.join(shared, "mark", "left_semi"), "spans")

    first = spans.groupBy("mark", "span").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
    first = materialize(first, "first-spans")
    whole = later(spans, first.where("n > 1"), "span").select("doc_id", "start", "end")

    differing = first.groupBy("mark").agg(F.count("*").alias("spans")).where("spans > 1").select("mark")
    differing = materialize(differing, "shared-marks")
    picked = first.join(differing, "mark", "left_semi").select("mark", "first.*").groupBy("doc_id")
    picked = picked.agg(F.collect_list(F.struct("mark", "start", "end")).alias("picked"))
    picked = rows.join(picked, "doc_id").select("doc_id", "text", "picked.mark", "picked.start", "picked.end")
    windows = materialize(picked.mapInPandas(compare, "doc_id long, mark long, window long, start int"), "windows")
    first = windows.groupBy("mark", "window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    part = later(windows, materialize(first.where("n > 1"), "first-windows"), "window").select("doc_id", "start", (F.col("start") + min_words).alias("end"))
    return whole.unionByName(part)


def later(rows: DataFrame, first: DataFrame, kind: str) -> DataFrame:
    """The rows that have an equal one before them."""
    first = first.select("mark", kind, F.col("first.doc_id").alias("from_id"), F.col("first.start").alias("from_start"))
    return rows.join(first, ["mark", kind]).where("doc_id != from_id or start != from_start")


def without_runs(text: str, starts: np.ndarray, ends: np.ndarray, min_words: int) -> str:
    """The text without the given runs of words.

    Where whole lines go, nothing of them stays. Else one of the two gaps
    around a run stays, a line break rather than a space. A single word that
    a run takes from one more line agrees by chance: it stays with its line
    if the run has ``min_words`` words without it.
    """

    def gap(word: int) -> str:
        """What lies between a word and the one before it."""
        return text[words[word][1] : words[word + 1][0]]

    text = f"\n{text}\n"
    words = [(0, 0), *(word.span() for word in WORD.finditer(text)), (len(text), len(text))]
    depth = np.zeros(len(words) - 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(depth) - 1), 1)
    np.add.at(depth, np.minimum(ends, len(depth) - 1), -1)
    gone = np.cumsum(depth)[:-1] > 0
    if gone.all():
        return ""
    kept, at = [], 0
    for start, end in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist():
        if end - start > min_words and "\n" in gap(end - 1) and "\n" not in gap(end):
            end -= 1
        if end - start > min_words and "\n" in gap(start + 1) and "\n" not in gap(start):
            start += 1
        before, after = gap(start), gap(end)
        if "\n" in before and "\n" in after:
            between = before[: before.rindex("\n") + 1] + after[after.index("\n") + 1 :]
        else:
            between = after if "\n" in after else before
        kept += text[at : words[start][1]], between
        at = words[end + 1][0]
    return "".join([*kept, text[at:]])[1:-1]


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents without their repeated passages, all columns kept.

    The first copy of a passage stays. ``n_chars``, if there, is counted anew
    where words went. A text that only repeats others becomes empty; null and
    empty texts, and rows without an id, stay as they are. Rows with the same
    id are taken for copies of one document and lose the same words. Columns may
    have any names; an empty table stays empty.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(text, starts, ends)
        return pd.Series([None if t is None else without_runs(t, s, e, min_words) for t, s, e in rows], dtype=object)

    runs = repeated_runs(docs, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    found, row = F.col("runs").isNotNull(), F.col("row")
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(runs, "doc_id", "left")
    joined = joined.withColumn("kept", cut(F.when(found, row["text"]), "runs.start", "runs.end"))
    changed = {"text": F.when(found, F.col("kept")).otherwise(row["text"])}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(found, F.length("kept").cast(kind)).otherwise(row["n_chars"])
    return joined.select(*(changed.get(c, row[c]).alias(c) for c in docs.columns))
