"""Token ids in compressed files: patched frame-of-reference blocks.

A file holds the ids of consecutive documents, cut into blocks of `BLOCK` ids.
A block stores its minimum, the differences to it packed at the bit width that
`SHARE` of them need, and a list of exceptions for the larger ones. Behind the
blocks follow an index of block starts and the documents' ids and lengths:

    blocks | index | documents | footer

    block      minimum u32, width u8, exceptions u16, packed low bits,
               exception positions u16 each, exception high bits u32 each
    index      start of each block, u64 each
    documents  doc_id i64, null flag u8, length u64 each
    footer     ids u64, blocks u64, documents u64, magic

All numbers are little-endian. Files are read and written through Arrow's file
systems, so a folder may be local and shared or in an object store.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tokens import encoder
from ledgerspark.session import materialize

BLOCK = 4096
SHARE = 0.95
#: Tasks that read files; more files share them.
READERS = 10_000
MAGIC = b"PFORIDS1"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("length", "<u8")])
_FOOTER = np.dtype([("ids", "<u8"), ("blocks", "<u8"), ("documents", "<u8"), ("magic", "S8")])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the place in it; Spark's names for S3 are known to Arrow as s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def encode_block(ids: np.ndarray) -> bytes:
    """One block of up to `BLOCK` ids."""
    least = ids.min()
    rest = ids - least
    width = int(np.quantile(rest, SHARE, method="higher")).bit_length()
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    at = np.flatnonzero(high)
    head = np.array([(least, width, at.size)], _HEAD)
    return b"".join(
        [head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), at.astype("<u2").tobytes(), high[at].astype("<u4").tobytes()]
    )


def decode_block(data: bytes, count: int) -> np.ndarray:
    """The `count` ids of a block."""
    head = np.frombuffer(data, _HEAD, 1)[0]
    width, exceptions, at = int(head["width"]), int(head["exceptions"]), _HEAD.itemsize
    packed = np.frombuffer(data, np.uint8, (count * width + 7) // 8, at)
    bits = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    filled = np.zeros((count, 32), np.uint8)
    filled[:, :width] = bits
    ids = np.packbits(filled, axis=1, bitorder="little").view("<u4").ravel()
    at += packed.size
    places = np.frombuffer(data, "<u2", exceptions, at)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions) << np.uint32(width)
    return ids + head["least"]


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents (doc_id, ids as 32-bit numbers) to a new file; how many, and how many ids."""
    system, place = file_system(path)
    system.create_dir(place.rpartition("/")[0])
    starts, lengths, held, total, at = [], [], bytearray(), 0, 0
    with system.open_output_stream(place, compression=None) as out:

        def write(size: int) -> None:
            nonlocal at
            block = encode_block(np.frombuffer(bytes(held[:size]), "<u4"))
            starts.append(at)
            at += len(block)
            out.write(block)
            del held[:size]

        for doc_id, ids in documents:
            lengths.append((doc_id or 0, doc_id is None, len(ids) // 4))
            total += len(ids) // 4
            held += ids
            while len(held) >= 4 * BLOCK:
                write(4 * BLOCK)
        if held:
            write(len(held))
        out.write(np.array(starts, "<u8").tobytes() + np.array(lengths, _DOCUMENT).tobytes())
        out.write(np.array([(total, len(starts), len(lengths), MAGIC)], _FOOTER).tobytes())
    return len(lengths), total


class TokenFile:
    """Random access to the ids of one file; reads only the blocks that are asked for."""

    def __init__(self, path: str):
        system, place = file_system(path)
        self._file = system.open_input_file(place)
        size = self._file.size()
        footer = np.frombuffer(self._file.read_at(_FOOTER.itemsize, size - _FOOTER.itemsize), _FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.size, blocks, documents = (int(footer[k]) for k in ("ids", "blocks", "documents"))
        tables = 8 * blocks + _DOCUMENT.itemsize * documents
        index = self._file.read_at(tables, end := size - _FOOTER.itemsize - tables)
        self._starts = np.append(np.frombuffer(index, "<u8", blocks), np.uint64(end))
        self.documents = np.frombuffer(index, _DOCUMENT, documents, 8 * blocks)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` up to `stop`."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        if start >= stop:
            return np.empty(0, "<u4")
        at = self._starts[first : last + 1].astype(np.int64)
        data = self._file.read_at(int(at[-1] - at[0]), int(at[0]))
        blocks = [
            decode_block(data[a - at[0] : b - at[0]], min(BLOCK, self.size - BLOCK * (first + i)))
            for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True))
        ]
        return np.concatenate(blocks)[start - BLOCK * first : stop - BLOCK * first]


def write_token_files(documents: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encode whole texts and write their ids in ascending doc_id order, a file for each task.

    Returns the list of files: file, part (their order), documents, tokens and start (ids in
    all files before). A file name is new for each attempt of a task and only finished
    attempts are listed, so lost executors leave no doubtful file in the list. Null and empty
    texts are one end-of-text id. A null doc_id comes first; rows with the same doc_id
    stand together in any order.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        rows = (
            (None if pd.isna(doc_id) else int(doc_id), encode(text))
            for batch in batches
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)
        )
        path = f"{folder}/ids/{uuid.uuid4().hex}.pfor"
        count, tokens = write_file(path, rows)
        if count:
            yield pd.DataFrame([(path, TaskContext.get().partitionId(), count, tokens)])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(
        ordered.mapInPandas(write, "file string, part long, documents long, tokens long"), f"{folder}/files"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the listed files: doc_id, start, n_tokens and ids_crc32 of the ids read back."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"], strict=True):
                source = TokenFile(file)
                ends = np.cumsum(source.documents["length"].astype(np.int64))
                for some in np.array_split(np.arange(ends.size), ends.size // 2000 + 1):
                    begins = ends[some] - source.documents["length"][some].astype(np.int64)
                    ids = source.read(int(begins[0]), int(ends[some[-1]]))
                    crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins - begins[0], ends[some] - begins[0], strict=True)]
                    doc_ids = pd.array(source.documents["doc_id"][some], dtype="Int64")
                    doc_ids[source.documents["null"][some] == 1] = pd.NA
                    yield pd.DataFrame(
                        {"doc_id": doc_ids, "start": begins + start, "n_tokens": ends[some] - begins, "ids_crc32": crcs}
                    )

    # the list is short, so only a stated number of partitions spreads it
    spread = files.select("file", "start").repartition(max(1, min(files.count(), READERS)))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
