"""Benchmark passages in documents, found through an index of the documents.

The documents of a task are cut into shards, and each shard gets an FM-index
over its words: the words that precede all suffixes in sorted order, kept as a
wavelet matrix that counts any word up to any place. A phrase is looked up from
its last word to its first; each step narrows the range of suffixes that begin
with the words read so far. Only every eighth suffix keeps its position; the
others are found by stepping back to one that does.

Words that no phrase contains end a run of words. Only runs long enough to hold
a phrase are indexed, so an index stays small however large the vocabulary of
the documents is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import text_rows
from lodgeflow.session import materialize

#: Benchmark characters that are looked up at once.
BLOCK_CHARS = 4_000_000
#: Characters of text that are split into words at once, and indexed words that fill a shard.
PIECE_CHARS = 4_000_000
SHARD_WORDS = 1_500_000
#: Every so many places keep their position in the index.
SAMPLED = 8

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_PLAIN = bytes(b if _WORD[b] else 32 for b in range(256))
#: Stands between texts; no word contains it.
_END = b"\x00"


def phrase_words(text: str) -> list[bytes]:
    """Words of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return text.encode().lower().translate(_PLAIN).split()


class Bits:
    """A row of bits that counts its ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class Wavelet:
    """A sequence of numbers that counts each of them before any place, one bit of the numbers at a time."""

    def __init__(self, values: np.ndarray, kinds: int) -> None:
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))
        every = np.arange(kinds)
        self.first = self._follow(every, np.zeros(kinds, np.int64))

    def _follow(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(value >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before ``at``."""
        return self._follow(value, at) - self.first[value]

    def value_and_count(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at each place and how often it occurs before."""
        value = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits[at], bits.ones(at)
            value |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return value, at - self.first[value]


def sort_suffixes(text: np.ndarray, kinds: int) -> np.ndarray:
    """The places of ``text`` in the order of what follows up to the next 0; equal ones by place.

    ``text`` ends with 0. Sorts by the first few words, then by twice as many
    until no two suffixes are alike.
    """
    width = max(1, (kinds - 1).bit_length())
    step = max(1, 62 // width)
    key, inside = np.zeros(len(text), np.int64), np.ones(len(text), bool)
    for ahead in range(step):
        symbols = np.zeros(len(text), np.int64)
        symbols[: len(text) - ahead] = text[ahead:]
        inside &= symbols > 0
        key = key << width | np.where(inside, symbols, 0)
    order = np.argsort(key, kind="stable")
    fresh = ~inside[order]
    fresh[0] = True
    fresh[1:] |= np.diff(key[order]) != 0
    while True:
        group = np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
        alone = fresh & np.append(fresh[1:], True)
        open_slots = np.flatnonzero(~alone)
        if not len(open_slots):
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = group
        places = order[open_slots]
        key = rank[places] * len(text) + rank[places + step]
        inner = np.argsort(key, kind="stable")
        order[open_slots] = places[inner]
        fresh[open_slots] = np.diff(key[inner], prepend=-1) != 0
        step *= 2


class PhraseIndex:
    """An FM-index over runs of word numbers, each followed by 0."""

    def __init__(self, text: np.ndarray, kinds: int) -> None:
        order = sort_suffixes(text, kinds)
        before = text[order - 1]
        self.size = len(text)
        self.preceding = Wavelet(before, kinds)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=kinds))))
        kept = (order % SAMPLED == 0) | (before == 0)
        self.kept, self.places = Bits(kept), order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, filled with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(phrases.T):
            going = np.flatnonzero((column > 0) & (high > low))
            word = column[going]
            low[going] = self.smaller[word] + self.preceding.count(word, low[going])
            high[going] = self.smaller[word] + self.preceding.count(word, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of suffixes, given by their number in sorted order."""
        out, open_rows, back = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_rows):
            known = self.kept[rows]
            out[open_rows[known]] = self.places[self.kept.ones(rows[known])] + back
            word, count = self.preceding.value_and_count(rows[~known])
            rows, open_rows, back = self.smaller[word] + count, open_rows[~known], back + 1
        return out


class Phrases:
    """All windows of ``size`` words of some benchmark items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in phrase_words(text)]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                windows.setdefault(tuple(words[at : at + size]), set()).add(name)
        self.kinds = len(self.numbers) + 1
        self.lengths = np.array([len(window) for window in windows], np.int64)
        self.table = np.zeros((len(windows), size), np.int64)
        for row, window in enumerate(windows):
            self.table[row, size - len(window) :] = window
        self.items = [sorted(names) for names in windows.values()]

    def runs(self, texts: list[str]) -> Iterator[tuple[int, list[np.ndarray], list[int]]]:
        """For each text its number of words, and the runs worth indexing with their first words' places."""
        numbers, least = self.numbers, self.lengths.min()
        joined = (b" %s " % _END).join(text.encode().lower().translate(_PLAIN) for text in texts)
        words = joined.split()
        codes = np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))
        ends = np.flatnonzero(np.fromiter(map(_END.__eq__, words), bool, len(words)))
        edges = np.flatnonzero(np.diff(codes > 0, prepend=False, append=False))
        firsts, lasts = edges[::2], edges[1::2]
        long_enough = lasts - firsts >= least
        firsts, lasts = firsts[long_enough], lasts[long_enough]
        begin = 0
        for end in [*ends.tolist(), len(words)]:
            own = slice(*np.searchsorted(firsts, (begin, end)))
            yield end - begin, [codes[a:b] for a, b in zip(firsts[own], lasts[own])], (firsts[own] - begin).tolist()
            begin = end + 1


def search_shard(phrases: Phrases, runs: list[np.ndarray], docs: list[int], places: list[int]) -> dict[int, tuple]:
    """Per document number, the merged spans of words that phrases cover and the items these belong to."""
    if not runs:
        return {}
    text = np.concatenate([part for run in runs for part in (run, [0])]).astype(np.int64)
    index = PhraseIndex(text, phrases.kinds)
    low, high = index.search(phrases.table)
    found = np.flatnonzero(high > low)
    if not len(found):
        return {}
    sizes = (high - low)[found]
    window = np.repeat(found, sizes)
    at = index.locate(np.arange(sizes.sum()) + np.repeat(low[found] - np.cumsum(sizes) + sizes, sizes))
    cover = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + phrases.lengths[window], minlength=len(text) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))

    run_starts = np.cumsum([0, *(len(run) + 1 for run in runs[:-1])])
    owner, shift = np.array(docs), np.array(places) - run_starts
    out: dict[int, tuple[list, set]] = {}
    for first, past in edges.reshape(-1, 2).tolist():
        run = np.searchsorted(run_starts, first, side="right") - 1
        out.setdefault(int(owner[run]), ([], set()))[0].append((first + int(shift[run]), past + int(shift[run])))
    of_doc = owner[np.searchsorted(run_starts, at, side="right") - 1]
    for doc, row in np.unique(np.stack([of_doc, window], axis=1), axis=0).tolist():
        out[doc][1].update(phrases.items[row])
    return out


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(past, merged[-1][1]))
        else:
            merged.append((first, past))
    return merged


def search_block(rows: DataFrame, phrases: Phrases, keep_text: bool) -> DataFrame:
    """``rows`` with the spans and items that ``phrases`` add; ``n_words`` is counted on the way."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts, runs, docs, places, size = [], [], [], [], [], 0
        for frame in frames:
            for _, piece in frame.groupby(frame["text"].str.len().cumsum() // PIECE_CHARS, sort=False):
                for n_words, found, firsts in phrases.runs(piece["text"].tolist()):
                    docs.extend([len(counts)] * len(found))
                    counts.append(n_words)
                    runs.extend(found)
                    places.extend(firsts)
                    size += sum(map(len, found))
                held.append(piece if keep_text else piece.drop(columns="text"))
                if size >= SHARD_WORDS or keep_text or len(counts) > 200_000:
                    yield answer(held, counts, search_shard(phrases, runs, docs, places))
                    held, counts, runs, docs, places, size = [], [], [], [], [], 0
        if held:
            yield answer(held, counts, search_shard(phrases, runs, docs, places))

    def answer(held: list[pd.DataFrame], counts: list[int], found: dict[int, tuple]) -> pd.DataFrame:
        out = pd.concat(held, ignore_index=True).assign(n_words=counts)
        spans, items = out["spans"].tolist(), out["items"].tolist()
        for doc, (new_spans, new_items) in found.items():
            spans[doc] = [list(span) for span in merge_spans([*map(tuple, spans[doc]), *new_spans])]
            items[doc] = sorted({*items[doc], *new_items})
        out["spans"], out["items"] = pd.Series(spans, dtype=object), pd.Series(items, dtype=object)
        return out[names]

    names = ["doc_id", *(["text"] if keep_text else []), "n_words", "spans", "items"]
    kinds = {"doc_id": "long", "text": "string", "n_words": "long", "spans": "array<array<long>>", "items": "array<string>"}
    return rows.mapInPandas(run, ", ".join(f"{name} {kinds[name]}" for name in names))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: what each document repeats of ``benchmark(item_id, text)``.

    ``spans`` are pairs of the first word and the word after the last, counted
    from 0, of all passages to remove: every place where ``size`` words of an
    item follow each other, or a whole shorter item. ``items`` are the ids of
    those items as text. A null text has no words, a null item id reads as
    empty; repeated rows each count; documents without an id are left out; an
    empty benchmark leaves every document clean.

    The benchmark is looked up in blocks of bounded size, each against all
    documents.
    """
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    empty = F.array().cast("array<string>")
    rows = text_rows(docs).withColumns({"spans": F.array().cast("array<array<long>>"), "items": empty})
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        phrases = Phrases([tuple(row) for row in part.collect()], size)
        if not len(phrases.lengths):
            phrases.lengths = np.array([size])
        last = number == blocks - 1
        rows = search_block(rows, phrases, keep_text=not last)
        if not last:
            rows = materialize(rows, "leaks").drop("n_words")
    return rows
