"""Harmonic packing of documents into token sequences of fixed capacity.

A piece of length n belongs to class k = capacity // n, and a sequence of class
k takes k pieces: they always fit, so each task fills its own sequences as the
documents pass, without knowing any other length. A class wastes at most one
part in k + 1. Where that is too much, a document is cut at capacity // (k + 1),
a length that fills the next class almost completely, and its rest goes on in a
smaller class. The few sequences still open at a task's end are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerspark.llm.tokens import encoder

CAPACITY = 2048
WASTE = 1 / 16

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def cut(tokens: int, capacity: int = CAPACITY, waste: float = WASTE) -> Iterator[tuple[int, int]]:
    """(class, length) of the pieces of a document, in its order."""
    for _ in range(tokens // capacity):
        yield 1, capacity
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if capacity - k * rest <= waste * capacity:
            yield k, rest
            return
        yield k + 1, capacity // (k + 1)
        rest -= capacity // (k + 1)


class Packer:
    """Sequences that one task fills; finished ones come back as lists of pieces."""

    def __init__(self, capacity: int = CAPACITY):
        self._capacity = capacity
        self._open: dict[int, list[tuple]] = {}

    def add(self, k: int, piece: tuple) -> list[tuple] | None:
        """Put a piece (its length comes last) into its class; the sequence, if that fills it."""
        pieces = self._open.setdefault(k, [])
        pieces.append(piece)
        return self._open.pop(k) if len(pieces) == k else None

    def close(self) -> list[list[tuple]]:
        """The open sequences, joined where they fit together, largest first."""
        closed: list[tuple[int, list[tuple]]] = []
        for pieces in sorted(self._open.values(), key=lambda own: -sum(p[-1] for p in own)):
            size = sum(p[-1] for p in pieces)
            for i, (used, others) in enumerate(closed):
                if used + size <= self._capacity:
                    closed[i] = (used + size, others + pieces)
                    break
            else:
                closed.append((size, pieces))
        self._open = {}
        return [pieces for _, pieces in closed]


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, waste: float = WASTE, with_ids: bool = False
) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most `capacity` tokens.

    Each text is encoded whole and ended with an end-of-text id. Returns doc_id, start
    (ids of the document before the piece), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset (place in the sequence,
    without gaps from 0); with `with_ids` also ids, the piece's ids in that binary form.

    The work is one pass over the documents without a shuffle. A repeated attempt of a
    task reads the same rows and gives the same sequences. Null and empty texts are one
    id. Repeated rows and null ids are packed like any others; other columns are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = encoder(vocabulary).encode, Packer(capacity)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, tokens, ids, length in pieces:
                own = (doc_id, start, length, zlib.crc32(ids), tokens, sequence, offset)
                rows.append((*own, ids) if with_ids else own)
                offset += length
            sequence += 1

        def taken() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[*(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids])
            rows.clear()
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids, start = encode(text), 0
                for k, length in cut(len(ids) // 4, capacity, waste):
                    piece = (doc_id, start, len(ids) // 4, ids[4 * start : 4 * (start + length)], length)
                    if full := packer.add(k, piece):
                        place(full)
                    start += length
            yield taken()
        for pieces in packer.close():
            place(pieces)
        yield taken()

    return documents.select("doc_id", "text").mapInPandas(pack, PIECES + ", ids binary" * with_ids)
