"""Passages that occur more than once in a corpus, found by seed and extension.

A window is `length` words in a row; a passage is repeated where its windows
occur elsewhere, in another document or in the same one.

1. Seeds. Winnowing (Schleimer et al., 2003) gives each window one of the
   shorter word runs in it, the one with the least hash. Equal windows have
   equal seeds, and neighbouring windows mostly share one: a tenth as many
   rows as words.
2. Documents are joined on their seeds. Where the whole stretch of windows
   around a seed is equal too, it is a repeat as it stands.
3. Other seeds that recur are extended, left and right: the windows that hold
   the seed are compared one by one. Occurrences meet in counts of equal
   windows, never in pairs, so a passage found in a million documents costs a
   million rows.
4. Repeated windows that touch or overlap join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.skew import join_counted
from ledgerspark.session import materialize

LENGTH = 35
_ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_TEXT = ["doc_id", "text_key"]  # the hash of the text spreads and tells apart rows without an id of their own


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words, which end at spaces, tabs, line breaks, vertical tabs and form feeds."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * _ONE + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= _TWO
    return mixed ^ (mixed >> np.uint64(29))


def _slide(values: np.ndarray, size: int, join) -> np.ndarray:
    """`join` over every run of `size` values, by doubling; runs may overlap while they are joined."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = join(values[:-step], values[step:])
        reach += step
    return values


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words."""
    return _slide(hashes, size, _chain) if hashes.size >= size else np.empty(0, np.uint64)


def seeds_of(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with a common seed: first window, number of windows, seed, hash of all their words."""
    windows = window_hashes(hashes, length)
    if not windows.size:
        return (np.empty(0, np.int32),) * 2 + (windows.view(np.int64),) * 2
    size = max(1, length // 3)
    runs = window_hashes(hashes, size)
    # the last of equal runs, so that the choice depends on the window's words alone
    own = _slide(np.arange(runs.size), length - size + 1, lambda a, b: np.where(runs[b] <= runs[a], b, a))
    first = np.flatnonzero(np.diff(own, prepend=-1))
    last = np.append(first[1:], own.size) - 1
    # first and last window overlap or touch, so together they name all words between
    around = _chain(windows[first], windows[last])
    return first.astype(np.int32), (last - first + 1).astype(np.int32), runs[own[first]].view(np.int64), around.view(np.int64)


def _repeat_rows(batch: pa.RecordBatch, counts: list[int]) -> list[pa.Array]:
    """The document columns of a batch, each row as often as `counts` says."""
    rows = pa.array(np.repeat(np.arange(len(counts)), counts))
    return [batch.column(name).take(rows) for name in _TEXT]


def _seeds(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds_of(word_hashes(text.as_py()), length) for text in batch.column("text")]
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                names = [*_TEXT, "start", "windows", "seed", "around"]
                yield pa.RecordBatch.from_arrays(_repeat_rows(batch, [len(f[0]) for f in found]) + columns, names)

    return texts.mapInArrow(find, "doc_id long, text_key long, start int, windows int, seed long, around long")


def _extend(texts: DataFrame, open_seeds: DataFrame, length: int) -> DataFrame:
    """Every window around the given seeds."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text, seeds in zip(batch.column("text"), batch.column("seeds"), strict=True):
                hashes = window_hashes(word_hashes(text.as_py()), length).view(np.int64)
                start, many, seed, n = (seeds.values.field(i).to_numpy() for i in range(4))
                which = np.repeat(np.arange(start.size), many)
                at = start[which] + np.arange(which.size) - np.repeat(np.cumsum(many) - many, many)
                found.append((at.astype(np.int32), hashes[at], seed[which], n[which]))
                counts.append(which.size)
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(_repeat_rows(batch, counts) + columns, [*_TEXT, "start", "window", "seed", "n"])

    wanted = open_seeds.groupBy(*_TEXT).agg(F.collect_list(F.struct("start", "windows", "seed", "n")).alias("seeds"))
    joined = _join_texts(texts, wanted, "inner").select(*_TEXT, "text", "seeds")
    return joined.mapInArrow(windows, "doc_id long, text_key long, start int, window long, seed long, n long")


def _join_texts(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Texts with what was found in them; a null id equals a null id."""
    right = found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same = texts["doc_id"].eqNullSafe(right["_id"]) & (texts["text_key"] == right["_key"])
    # what is found grows with the corpus, so it is never broadcast
    return texts.join(right.hint("merge"), same, how).drop("_id", "_key")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def repeated_windows(documents: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Stretches of repeated windows: doc_id, text_key (hash of the text), start (first word) and windows.

    `folder` is a fresh shared folder for intermediate tables. Null and empty
    texts, and texts under `length` words, have no windows. Repeated rows repeat
    each other.
    """
    texts = _keyed(documents)
    seeds = materialize(_seeds(texts, length), f"{folder}/seeds")
    same = ["seed", "around", "windows"]
    # one occurrence stands for equal ones; those with the least text_key have equal texts, so any of their places will do
    least = lambda name: F.min_by(name, "text_key").alias(name)
    stretches = seeds.groupBy(*same).agg(F.count("*").alias("n"), least("doc_id"), least("start"), F.min("text_key").alias("text_key"))
    stretches = materialize(stretches, f"{folder}/stretches")
    whole = join_counted(seeds, stretches.where("n > 1").select(*same, "n"), same, "n").select(*_TEXT, "start", "windows")

    # seeds found in different surroundings; a seed always in the same ones is settled
    differing = stretches.groupBy("seed").agg(F.count("*").alias("places")).where("places > 1")
    differing = materialize(differing, f"{folder}/differing")
    windows = materialize(_extend(texts, join_counted(stretches, differing, ["seed"], "places"), length), f"{folder}/windows")
    equal = windows.groupBy("seed", "window").agg(F.sum("n").alias("found"), F.count("*").alias("rows")).where("found > 1")
    equal = materialize(equal, f"{folder}/equal")
    single = join_counted(windows.where("n = 1"), equal, ["seed", "window"], "rows")
    return whole.union(single.select(*_TEXT, "start", F.lit(1).alias("windows")))


def remove_repeats(documents: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Each document without the words of its repeated passages.

    Every occurrence is removed, the first one included. Returns one row for each
    row of `documents`: doc_id, n_words, n_removed, repeats (maximal repeats as
    first word and word behind the last) and text, the words kept, joined by one
    space. Null texts come back empty; other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id"), batch.column("text"), batch.column("found"), strict=True):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                cover = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    start, windows = (found.values.field(i).to_numpy() for i in range(2))
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + windows + length - 1, -1)
                gone = np.cumsum(cover) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                kept = [word for word, out in zip(words, gone.tolist(), strict=False) if not out] if edges.size else words
                spans = [{"start": a, "stop": b} for a, b in edges.tolist()]
                rows.append((doc_id.as_py(), len(words), len(words) - len(kept), spans, b" ".join(kept).decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "n_words", "n_removed", "repeats", "text"]
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.string()]
    found = repeated_windows(documents, folder, length).groupBy(*_TEXT)
    found = found.agg(F.collect_set(F.struct("start", "windows")).alias("found"))
    return (
        _join_texts(_keyed(documents), found, "left")
        .select("doc_id", "text", "found")
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,stop:int>>, text string")
    )
