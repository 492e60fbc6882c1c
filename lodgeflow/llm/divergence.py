"""How the sources of a language differ in their words.

Counting words is the costly part. Within a task, the words of many texts are
packed by length: up to eight bytes fill one unsigned number and up to sixteen
two, so they are sorted digit by digit and counted as runs without making a
string of any. Longer words are sorted as bytes, in groups of similar length.
Each distinct word of a source leaves a task as one row.

A source's word has a probability in billionths, smoothed by two occurrences.
The distance of two probabilities p and q is ``(p - q)^2 / (p + q)``, rounded
down, so all results are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import materialize

BILLION = 1_000_000_000
#: Characters whose words are sorted at once, and distinct words a task holds before it hands them on.
PIECE_CHARS = 8_000_000
HELD_WORDS = 3_000_000
#: Cells of the table of words and sources that are compared at once.
CELLS = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True
#: Keeps the first bytes of eight, by their number.
_FIRST = np.array([0, *((1 << 64) - (1 << 64 - 8 * n) for n in range(1, 9))], np.uint64)


def find_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts with A-Z lower-cased; start, length and text number of each word.

    A word is a run of letters; every character beyond ASCII counts as one.
    """
    coded = [text.encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n" * 16, np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in coded])
    return data, starts, ends - starts, np.searchsorted(text_ends, starts, side="right")


def pack_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> list[np.ndarray]:
    """Words of at most ``width`` bytes as sortable columns: one or two numbers, or one of byte strings."""
    if width <= 16:
        eight = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
        return [
            eight[starts + at].astype(np.uint64) & _FIRST[np.clip(lengths - at, 0, 8)] for at in range(0, width, 8)
        ]
    cells = np.arange(width)
    letters = data[np.minimum(starts[:, None] + cells, len(data) - 1)]
    letters[cells >= lengths[:, None]] = 0
    return [letters.view(f"S{width}").ravel()]


def unpack_words(columns: list[np.ndarray]) -> list[bytes]:
    if columns[0].dtype.kind == "S":
        return columns[0].tolist()
    whole = np.stack(columns, axis=1).astype(">u8")
    return whole.view(f"S{8 * len(columns)}").ravel().tolist()


def sorted_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of the words; numbers are sorted by 16 bits at a time, lowest first."""
    if columns[0].dtype.kind == "S":
        return np.argsort(columns[0], kind="stable")
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 64, 16):
            digit = (column >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def run_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def count_runs(columns: list[np.ndarray], groups: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> tuple:
    """Adds up ``counts`` and ``docs`` of equal words and groups; within a word, groups must ascend."""
    order = sorted_order(columns)
    columns, groups = [column[order] for column in columns], groups[order]
    first = np.flatnonzero(run_starts([*columns, groups]))
    if not len(first):
        return columns, groups, counts, docs
    sums = (np.add.reduceat(values[order], first) for values in (counts, docs))
    return [column[first] for column in columns], groups[first], *sums


def count_words(texts: list[str], groups: np.ndarray) -> dict[int, tuple]:
    """Per length class, the distinct words of each group with their occurrences and texts.

    ``groups`` numbers the group of each text and must ascend.
    """
    data, starts, lengths, owner = find_words(texts)
    widths = np.maximum(8, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    found = {}
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        columns, text = pack_words(data, starts[chosen], lengths[chosen], width), owner[chosen]
        order = sorted_order(columns)
        columns, text = [column[order] for column in columns], text[order]
        fresh = run_starts([*columns, text]).astype(np.int64)
        first = np.flatnonzero(run_starts([*columns, groups[text]]))
        sizes = np.diff(np.append(first, len(text)))
        found[width] = [column[first] for column in columns], groups[text[first]], sizes, np.add.reduceat(fresh, first)
    return found


def merge_counts(parts: list[dict[int, tuple]]) -> dict[int, tuple]:
    """Adds up the counts of several pieces of text."""
    merged = {}
    for width in sorted({width for part in parts for width in part}):
        *words, groups, counts, docs = (
            np.concatenate(column) for column in zip(*((*p[width][0], *p[width][1:]) for p in parts if width in p))
        )
        by_group = np.argsort(groups, kind="stable")
        merged[width] = count_runs([w[by_group] for w in words], groups[by_group], counts[by_group], docs[by_group])
    return merged


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, word, n, docs)``: occurrences of each word and how many texts hold it.

    A word may have several rows, one or more from each task.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names: dict[tuple[str, str], int] = {}
        parts, held = [], 0
        for frame in frames:
            number = [names.setdefault(name, len(names)) for name in zip(frame["lang"], frame["source"])]
            frame = frame.assign(number=number)
            for _, piece in frame.groupby(frame["text"].str.len().cumsum() // PIECE_CHARS, sort=False):
                piece = piece.sort_values("number", kind="stable")
                parts.append(count_words(piece["text"].tolist(), piece["number"].to_numpy()))
                held += sum(len(found[1]) for found in parts[-1].values())
                if held > HELD_WORDS:
                    parts = [merge_counts(parts)]
                    held = sum(len(found[1]) for found in parts[0].values())
                    if held > HELD_WORDS / 2:
                        yield from rows(parts[0], list(names))
                        parts, held = [], 0
        if parts:
            yield from rows(merge_counts(parts), list(names))

    def rows(merged: dict[int, tuple], names: list[tuple[str, str]]) -> Iterator[pd.DataFrame]:
        langs, sources = (np.array(part, object) for part in zip(*names))
        for columns, groups, counts, texts in merged.values():
            for at in range(0, len(groups), 200_000):
                cut = slice(at, at + 200_000)
                yield pd.DataFrame(
                    {
                        "lang": langs[groups[cut]],
                        "source": sources[groups[cut]],
                        "word": unpack_words([column[cut] for column in columns]),
                        "n": counts[cut],
                        "docs": texts[cut],
                    }
                )

    schema = "lang string, source string, word binary, n long, docs long"
    return docs.select("lang", "source", "text").mapInPandas(run, schema)


def probability(n: Column, total: Column, kinds: Column) -> Column:
    """A word's share in billionths; decimals hold the product whatever the counts."""
    wide = "decimal(38, 0)"
    return F.call_function("div", (n + 2).cast(wide) * BILLION, (total + 2 * kinds).cast(wide)).cast("long") + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(words: DataFrame, groups: list[tuple[str, str, int]]) -> DataFrame:
    """``(lang, source, item, value)``: the distance of every two sources over all words of their language.

    ``words(lang, source, p)`` holds one row per word, with arrays of its sources
    and their probabilities. ``groups`` lists each language's sources with the
    probability of a word they lack; the result has a row for any two of them.
    """
    places: dict[str, dict[str, int]] = {}
    bases: dict[str, list[int]] = {}
    for lang, source, base in groups:
        places.setdefault(lang, {})[source] = len(places.get(lang, ()))
        bases.setdefault(lang, []).append(base)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros((len(base), len(base)), np.int64) for lang, base in bases.items()}
        for frame in frames:
            for lang, part in frame.groupby("lang", sort=False):
                base, place = np.array(bases[lang], np.int64), places[lang]
                at_once = max(1, CELLS // len(base))
                for at in range(0, len(part), at_once):
                    found = part.iloc[at : at + at_once]
                    table = np.tile(base, (len(found), 1))
                    row = np.repeat(np.arange(len(found)), found["p"].str.len())
                    column = [place[name] for names in found["source"] for name in names]
                    table[row, column] = np.concatenate(found["p"].to_list())
                    for i in range(len(base)):
                        apart = table - table[:, i : i + 1]
                        sums[lang][i] += (apart * apart // (table + table[:, i : i + 1])).sum(axis=0)
        for lang, total in sums.items():
            names = np.array(list(places[lang]), object)
            i, j = np.nonzero(total)
            yield pd.DataFrame({"lang": lang, "source": names[i], "item": names[j], "value": total[i, j]})

    schema = "lang string, source string, item string, value long"
    return words.mapInPandas(run, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source of a language differs from the others.

    Only words found in at least ``least_docs`` documents of the language
    count. Part ``pair`` has a row for every other source of the language and
    their distance over all these words. Part ``term`` has the ``top`` words
    that the source uses more than its language does, with their distances.
    Ranks go by falling value, then by the item's bytes.

    A null text, language or source reads as empty text; repeated rows count
    as documents of their own; an empty table gives an empty result. A source
    without words still appears in the pairs.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = word_counts(rows).groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    known = Window.partitionBy("lang", "word")
    kept = counted.withColumn("docs", F.sum("docs").over(known)).where(F.col("docs") >= least_docs)
    kept = materialize(kept.select("lang", "source", F.col("word").cast("string").alias("item"), "n"), "kept-words")

    whole = kept.groupBy("lang", "item").agg(F.sum("n").alias("lang_n"))
    langs = whole.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("kinds"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "lang_total", "kinds"]), "word-totals")

    rated = kept.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("kinds")))
    rated = materialize(rated, "word-shares")
    terms = (
        rated.join(whole, ["lang", "item"])
        .withColumn("q", probability(F.col("lang_n"), F.col("lang_total"), F.col("kinds")))
        .where("p > q")
        .select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))
    )

    base = F.when(F.col("kinds") > 0, probability(F.lit(0), F.col("total"), F.col("kinds"))).otherwise(1)
    listed = [tuple(row) for row in groups.select("lang", "source", base).collect()]
    found = rated.groupBy("lang", "item").agg(F.collect_list(F.struct("source", "p")).alias("found"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item")
    sums = pair_sums(found.select("lang", "found.source", "found.p"), listed)
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ("lang", "source", "part", "item", "value", "rank")
    terms = terms.withColumns({"rank": best, "part": F.lit("term")}).where(F.col("rank") <= top)
    return pairs.withColumns({"rank": best, "part": F.lit("pair")}).select(*columns).unionByName(terms.select(*columns))
