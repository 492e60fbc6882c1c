"""Byte-level BPE with a rank queue made of a hierarchical bitmap.

Merging a piece of text takes the adjacent pair of lowest rank again and
again. Pairs wait in one bucket per rank; a bitmap of two levels marks the
ranks whose bucket is filled, so the next rank is found with two
find-first-set steps, however long the piece. A merge leaves pairs behind that
no longer exist; they are skipped when their turn comes. The cost of a piece
grows with its length, not with its square.
"""

from __future__ import annotations

import base64
import hashlib
import struct

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lodgeflow.llm.texts import map_texts, text_rows

#: How texts are split into pieces before merging; it belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000
CACHED_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ranks, which are also the ids, from a file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int], blocks: list[int]) -> list[int]:
    """The token ids of one piece.

    ``buckets`` holds the positions that wait at each rank, ``blocks`` one
    256-bit word per 256 ranks that marks the filled buckets, and ``top`` one
    bit per word that is not zero. ``blocks`` is all zero before and after.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size, rank_of = len(piece), ranks.get
    after = list(range(1, size + 2))  # the token that starts at i ends at after[i]
    before = list(range(-1, size))  # and follows the token that starts at before[i]
    waiting = [rank_of(piece[i : i + 2]) for i in range(size - 1)]  # rank of the pair that starts at i
    waiting.append(None)
    buckets: dict[int, list[int]] = {}
    top = 0
    for i, rank in enumerate(waiting):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                top |= 1 << (rank >> 8)
                blocks[rank >> 8] |= 1 << (rank & 255)
    while top:
        block = (top & -top).bit_length() - 1
        bits = blocks[block]
        lowest = block << 8 | (bits & -bits).bit_length() - 1
        blocks[block] = bits = bits & (bits - 1)
        if not bits:
            top &= top - 1
        places = buckets.pop(lowest)
        if len(places) > 1:
            places.sort()
        for i in places:
            if waiting[i] != lowest:
                continue  # an earlier merge took part of this pair
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = waiting[i] = None
            before[end] = i
            if end < size and (rank := rank_of(piece[i : after[end]])) is not None:
                waiting[i] = rank
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    top |= 1 << (rank >> 8)
                    blocks[rank >> 8] |= 1 << (rank & 255)
            left = before[i]
            if left >= 0:
                waiting[left] = rank = rank_of(piece[left:end])
                if rank is not None:
                    if rank in buckets:
                        buckets[rank].append(left)
                    else:
                        buckets[rank] = [left]
                        top |= 1 << (rank >> 8)
                        blocks[rank >> 8] |= 1 << (rank & 255)
    out, i = [], 0
    while i < size:
        out.append(ranks[piece[i : after[i]]])
        i = after[i]
    return out


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Pieces of text to their ids, packed as little-endian 32-bit numbers.

    Remembers short pieces up to a fixed number; all pieces are merged alike.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.blocks = [0] * (max(ranks.values(), default=0) // 256 + 1)
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = pack(merge(piece.encode(), self.ranks, self.blocks))
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str, ranks: Broadcast) -> Encoder:
    """The worker's encoder of this vocabulary; it outlives the task, and so do the pieces it remembers."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(ranks.value)
    return _ENCODERS[name]


def _each_text(docs: DataFrame, ranks: dict[bytes, int], derive, schema: str) -> DataFrame:
    """Apply ``derive(encoder, texts)`` on the executors; the ranks travel once to each."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = hashlib.sha256(b"".join(sorted(ranks, key=ranks.get))).hexdigest()

    def run(texts: list[str]) -> dict:
        return derive(_encoder(name, shared), texts)

    return map_texts(text_rows(docs), run, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text; an empty or null text has none."""
    return _each_text(
        docs, ranks, lambda e, texts: {"ids": [np.frombuffer(e.encode(t), "<u4").astype(np.int32) for t in texts]}, "ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, text)`` back from ``(doc_id, ids)``."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(frames):
        for frame in frames:
            texts = [b"".join(map(tokens.value.__getitem__, ids)).decode() for ids in frame["ids"]]
            yield frame[["doc_id"]].assign(text=texts)

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (the decoded bytes). A null
    text counts as empty; repeated rows are each encoded; rows without an id
    are left out.
    """

    def digests(encoder: Encoder, texts: list[str]) -> dict:
        packed = [encoder.encode(text) for text in texts]
        return {
            "n_tokens": [len(ids) // 4 for ids in packed],
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed],
            "decoded_sha256": [hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in packed],
        }

    return _each_text(docs, ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
