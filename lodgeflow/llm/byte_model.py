"""Language-model scoring by partial matching over a trie of byte contexts.

A byte is predicted from the bytes before it: first from the longest context,
and if the byte never followed that context, from the next shorter one, and so
on down to an even spread over all unseen bytes. Leaving a context costs an
escape, estimated from how many different bytes followed it; bytes that the
longer context would have predicted are left out of the shorter one.

The trie and the word counts may outgrow any machine, so they are divided among
owners. Documents are packed into packets of bounded size; each packet sends its
distinct words and byte sequences to their owners as compressed blocks, receives
counts and code lengths in the same order, and is then scored in one piece. An
owner holds all sequences with the same last two bytes of context. What lies
above them in the trie, the counts of byte pairs, is small and known to all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.texts import text_rows, words
from lodgeflow.session import materialize

PACKET_BYTES = 24_000_000
LINES_AT_ONCE = 1000
SYMBOLS = 256
WORDS, CODES, PAIRS = range(3)  # what a block holds


def pack(docs: DataFrame, train: Column) -> DataFrame:
    """``(packet, doc_ids, trained, lines)``: documents in packets of about ``PACKET_BYTES``.

    ``lines`` is compressed and holds the words of one text per line.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, flags, lines, size = [], [], [], 0
        for frame in frames:
            for doc_id, text, trained in frame.itertuples(index=False):
                line = b" ".join(words(text))
                ids.append(doc_id)
                flags.append(trained)
                lines.append(line)
                size += len(line)
                if size >= PACKET_BYTES:
                    yield packet(ids, flags, lines)
                    ids, flags, lines, size = [], [], [], 0
        if ids:
            yield packet(ids, flags, lines)

    def packet(ids, flags, lines) -> pd.DataFrame:
        return pd.DataFrame(
            {"doc_ids": [ids], "trained": [flags], "lines": [zlib.compress(b"\n".join(lines), 1)]}
        )

    rows = text_rows(docs).withColumn("trained", F.coalesce(train, F.lit(False)))
    packed = rows.mapInPandas(run, "doc_ids array<long>, trained array<boolean>, lines binary")
    return materialize(packed.withColumn("packet", F.monotonically_increasing_id()), "packets")


def sequences(lines: tuple[bytes, ...], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lines and their ends, each with the ``order`` bytes before it as one number.

    The nearest byte before it comes first, the byte itself last. Also the
    position of each line's first. A line break ends a line and fills the
    context before its start.
    """
    gap = b"\n" * order
    data = np.frombuffer(gap + (b"\n" + gap).join(lines) + b"\n", np.uint8)
    codes = np.zeros(len(data) - order, np.int64)
    for back in (*range(1, order + 1), 0):
        codes = codes << 8 | data[order - back : len(data) - back]
    sizes = np.array([len(line) + 1 for line in lines])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    keep = np.arange(sizes.sum()) + np.repeat(np.arange(len(lines)) * order, sizes)
    return codes[keep], starts


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(counts[order], first)


def squeeze(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def unsqueeze(block: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zlib.decompress(block), kind)


def packet_blocks(packets: DataFrame, order: int, owners: int) -> DataFrame:
    """``(packet, owner, kind, keys, counts)``: the distinct words and byte sequences of each packet by owner.

    Counts are those in the packet's training lines and may be 0. A third kind
    of block, without an owner, counts the packet's pairs of neighbouring bytes.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packet, trained, packed in frame.itertuples(index=False):
                lines = zlib.decompress(packed).split(b"\n")
                names, parts = Counter(), []
                for flag in (True, False):
                    for part in batched((x for x, t in zip(lines, trained) if t == flag), LINES_AT_ONCE):
                        found = b" ".join(part).split()
                        names.update(found if flag else dict.fromkeys(found, 0))
                        codes, counts = np.unique(sequences(part, order)[0], return_counts=True)
                        parts.append((codes, counts * flag))
                codes, counts = add_up(*map(np.concatenate, zip(*parts)))
                pair = codes >> 8 * order << 8 | codes & 255
                pairs = np.bincount(pair, counts, SYMBOLS**2).astype(np.int64)
                rows = [(packet, -1, PAIRS, b"", squeeze(pairs))]

                near = codes >> 8 * (order - 1)  # the last two bytes of context, spread over the owners
                owner = (near * 40503 & 0xFFFF) * owners >> 16
                for number, chosen in pieces(owner, owners):
                    rows.append((packet, number, CODES, squeeze(np.diff(codes[chosen], prepend=0)), squeeze(counts[chosen])))
                words, counts = list(names), np.fromiter(names.values(), np.int64, len(names))
                owner = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % owners
                for number, chosen in pieces(owner, owners):
                    own = b"\n".join([words[i] for i in chosen.tolist()])
                    rows.append((packet, number, WORDS, zlib.compress(own, 1), squeeze(counts[chosen])))
                yield pd.DataFrame(rows, columns=["packet", "owner", "kind", "keys", "counts"])

    schema = "packet long, owner long, kind int, keys binary, counts binary"
    return packets.select("packet", "trained", "lines").mapInPandas(run, schema)


def pieces(owner: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each owner's items, in ascending order."""
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(owners + 1))
    for number, (first, past) in enumerate(zip(ends, ends[1:])):
        if past > first:
            yield number, order[first:past]


class Level:
    """The part of the trie with contexts of one length: what followed each context, and what it leaves to shorter ones.

    Keys hold the context, then the byte. ``shorter`` is the level below.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: Level | None = None) -> None:
        self.keys, self.counts = keys, counts
        self.contexts, first = np.unique(keys >> 8, return_index=True)
        self.kinds = np.diff(np.append(first, len(keys)))
        self.total = np.add.reduceat(counts, first) if len(keys) else counts
        self.rest = self.rest_kinds = np.zeros(len(first), np.int64)
        if shorter is not None and len(keys):
            known = np.add.reduceat(shorter.counts[np.searchsorted(shorter.keys, shortened(keys))], first)
            below = np.searchsorted(shorter.contexts, self.contexts >> 8)
            self.rest = shorter.total[below] - known
            self.rest_kinds = shorter.kinds[below] - self.kinds


def shortened(keys: np.ndarray) -> np.ndarray:
    """The keys without the farthest byte of their contexts."""
    return keys >> 16 << 8 | keys & 255


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among the sorted ``keys``, and whether it is there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def code_lengths(codes: np.ndarray, counts: np.ndarray, order: int, pairs: np.ndarray) -> np.ndarray:
    """Log10 of the chance of each sequence's last byte given the bytes before it.

    ``codes`` are distinct and ascending, and hold all sequences that share
    their last two bytes of context; those with a count are the trie. ``pairs``
    counts all pairs of neighbouring bytes.
    """
    tables = [(codes[counts > 0], counts[counts > 0])]
    for _ in range(order - 2):
        keys, n = tables[-1]
        tables.append(add_up(shortened(keys), n))
    single = pairs.reshape(SYMBOLS, SYMBOLS).sum(axis=0)
    levels = [Level(np.flatnonzero(single), single[single > 0])]
    for keys, n in [(np.flatnonzero(pairs), pairs[pairs > 0]), *reversed(tables)]:
        levels.append(Level(keys, n, levels[-1]))

    values, going = np.zeros(len(codes)), np.arange(len(codes))
    # What a longer context has left of this one: the weight of the bytes it never saw, and half their number.
    spread, fresh, entered = np.zeros(len(codes)), np.zeros(len(codes)), np.zeros(len(codes), bool)
    for size in range(order, -1, -1):
        level = levels[size]
        context = codes[going] >> 8 * (order - size + 1)
        at, seen = look_up(level.keys, context << 8 | codes[going] & 255)
        place, known = look_up(level.contexts, context)
        if len(level.contexts):
            spread = np.where(entered, spread, level.total[place])
            fresh = np.where(entered, fresh, level.kinds[place] / 2)
            here = known & (fresh > 0)
            gain = np.where(seen, level.counts[at] - 0.5, fresh)
            values[going[here]] += np.log10(gain[here] / spread[here])
            spread, fresh = level.rest[place].astype(float), level.rest_kinds[place] / 2
        going, spread, fresh, entered = going[~seen], spread[~seen], fresh[~seen], known[~seen]
    values[going] -= np.log10(SYMBOLS - len(levels[0].keys))
    return values


def settle(blocks: DataFrame, order: int, pairs: np.ndarray) -> DataFrame:
    """``(packet, kind, keys, values, total, kinds)``: each block with the answers of its owner, in the same order.

    Words get their count in all training lines; ``total`` and ``kinds`` add up
    the owner's words once.
    """

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(values=b"", total=0, kinds=0)
        counts = [unsqueeze(block) for block in frame["counts"]]
        if frame["kind"].iloc[0] == CODES:
            keys = [np.cumsum(unsqueeze(block)) for block in frame["keys"]]
            codes, n = add_up(np.concatenate(keys), np.concatenate(counts))
            values = code_lengths(codes, n, order, pairs)
            frame["values"] = [squeeze(values[np.searchsorted(codes, own)]) for own in keys]
        else:
            whole = Counter()
            for block, own in zip(frame["keys"], counts):
                for word, n in zip(zlib.decompress(block).split(b"\n"), own.tolist()):
                    whole[word] += n
            frame["values"] = [
                squeeze(np.array([whole[word] for word in zlib.decompress(block).split(b"\n")], np.int64))
                for block in frame["keys"]
            ]
            frame.loc[frame.index[0], ["total", "kinds"]] = sum(whole.values()), sum(n > 0 for n in whole.values())
        return frame[["packet", "kind", "keys", "values", "total", "kinds"]]

    schema = "packet long, kind int, keys binary, values binary, total long, kinds long"
    return blocks.where(F.col("kind") != PAIRS).groupBy("kind", "owner").applyInPandas(answer, schema)


def count_pairs(blocks: DataFrame) -> np.ndarray:
    """How often each pair of neighbouring bytes occurs in the training lines."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**2, np.int64)
        for frame in frames:
            for block in frame["counts"]:
                total += unsqueeze(block)
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    sums = blocks.where(F.col("kind") == PAIRS).select("counts").mapInPandas(run, "pair long, n long")
    found = sums.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # at most 65,536 rows
    return np.bincount(found["pair"], found["n"], SYMBOLS**2).astype(np.int64)


def score_texts(docs: DataFrame, train: Column, order: int = 5) -> DataFrame:
    """Score every text with a byte model learnt from the rows where ``train`` holds.

    A text is its words with A-Z lower-cased, one space between them, and an
    end. Columns: ``doc_id``; ``n_tokens`` (words and the end); ``n_known``
    (tokens seen in training); ``train_tokens``; ``base_score``, the log10
    probability by smoothed word counts; ``score``, the same by the byte model.
    A null text counts as empty and holds the end alone; repeated rows count
    each time; rows without an id are left out. With nothing to learn from,
    all bytes are equally likely; an empty table gives an empty result.
    ``order`` is the longest context in bytes, 2 to 6.
    """
    if not 2 <= order <= 6:
        raise ValueError("contexts hold two to six bytes")
    packets = pack(docs, train)
    count, ends = packets.agg(F.count("*"), F.sum(F.size(F.filter("trained", lambda t: t)))).first()
    owners = max(int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // 4)
    blocks = materialize(packet_blocks(packets, order, owners), "packet-blocks")
    answers = materialize(settle(blocks, order, count_pairs(blocks)), "packet-answers")
    total, kinds = answers.agg(F.sum("total"), F.sum("kinds")).first()
    ends = ends or 0
    total, kinds = (total or 0) + ends, (kinds or 0) + (ends > 0)

    def weigh(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (total + 0.5 * (kinds + 1)))

    def score(packet: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if packet.empty:
            return pd.DataFrame(columns=names)
        row = packet.iloc[0]
        lines = zlib.decompress(row["lines"]).split(b"\n")
        count_of: dict[bytes, int] = {}
        codes, lengths = [], []
        for kind, keys, values in answers[["kind", "keys", "values"]].itertuples(index=False):
            if kind == WORDS:
                count_of.update(zip(zlib.decompress(keys).split(b"\n"), unsqueeze(values).tolist()))
            else:
                codes.append(np.cumsum(unsqueeze(keys)))
                lengths.append(unsqueeze(values, np.float64))
        index, lengths = pd.Index(np.concatenate(codes)), np.concatenate(lengths)
        out = []
        for part in batched(lines, LINES_AT_ONCE):
            found = [line.split() for line in part]
            sizes = np.array([len(line) + 1 for line in found])
            counts = np.array([c for line in found for c in (*map(count_of.__getitem__, line), ends)])
            firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            codes, starts = sequences(part, order)
            out.append(
                pd.DataFrame(
                    {
                        "n_tokens": sizes,
                        "n_known": np.add.reduceat(counts > 0, firsts, dtype=np.int64),
                        "base_score": np.add.reduceat(weigh(counts), firsts),
                        "score": np.add.reduceat(lengths[index.get_indexer(codes)], starts),
                    }
                )
            )
        return pd.concat(out).assign(doc_id=row["doc_ids"], train_tokens=total)[names]

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return packets.groupBy("packet").cogroup(answers.groupBy("packet")).applyInPandas(score, schema)
