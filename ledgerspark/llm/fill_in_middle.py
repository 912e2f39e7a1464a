"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into units, each a word with the white space before it. Two
hashed cut points give prefix, middle and suffix; a share of the texts is
reordered so that a model learns to write the middle last:

    plain  the text
    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

The sections travel as pieces of `CHUNK` units, keyed by document and place in
the output. A shuffle by document and a sort by place inside each partition
bring them in order, so a task streams pieces and never holds a whole text.
Sorting the same partitions again, by the places that the markers tell,
restores the original text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 512
MARKERS = ("<P>", "<M>", "<S>")  # in the order of the original text
LAYOUTS = {"psm": ("<P>", "<S>", "<M>"), "spm": ("<S>", "<P>", "<M>")}
#: Repeated on each piece of a document; `copy` tells repeated rows apart.
DOCUMENT = ["doc_id", "copy", "n", "form", "prefix_chars", "middle_chars"]
_DOCUMENT_TYPES = "doc_id long, copy binary, n long, form string, prefix_chars long, middle_chars long"


def unit_ends(text: str) -> np.ndarray:
    """Code point offsets at which the units of a text end."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def cut_text(doc_id: int | None, text: str, seed: int, percent: int, spm_percent: int) -> tuple[tuple, list[str]]:
    """(units, form, characters of prefix and of middle) and the pieces of the output in order."""
    ends = np.insert(unit_ends(text), 0, 0)
    n = ends.size - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, use, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))

    def pieces(first: int, last: int) -> list[str]:
        return [text[ends[i] : ends[min(i + CHUNK, last)]] for i in range(first, last, CHUNK)]

    if not text or use % 100 >= percent or any(marker in text for marker in MARKERS):
        return (n, "plain", None, None), pieces(0, n) or [""]
    a, b = sorted((one % (n + 1), two % (n + 1)))
    form = "spm" if order % 100 < spm_percent else "psm"
    sections = {"<P>": (0, a), "<M>": (a, b), "<S>": (b, n)}
    out = [piece for marker in LAYOUTS[form] for piece in (marker, *pieces(*sections[marker]))]
    return (n, form, int(ends[a]), int(ends[b] - ends[a])), out


def ordered_pieces(documents: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Pieces of all output texts: those of a document stand together in one partition, in order.

    `percent` of the texts are reordered, `spm_percent` of these with the suffix
    first. Texts that hold a marker stay plain. Columns other than doc_id and
    text are ignored. A null text counts as empty and is one empty piece; a null
    doc_id is hashed as an empty one; repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            ids = batch["doc_id"].astype("Int64")
            for doc_id, key, text in zip(ids, batch["text_key"], batch["text"], strict=True):
                doc_id = None if doc_id is pd.NA else int(doc_id)
                facts, pieces = cut_text(doc_id, text or "", seed, percent, spm_percent)
                copy = uuid.uuid4().bytes
                rows += [(doc_id, copy, *facts, key, place, piece) for place, piece in enumerate(pieces)]
                if len(rows) > 5000:
                    yield _frame(rows, [*DOCUMENT, "text_key", "place", "piece"])
                    rows = []
            yield _frame(rows, [*DOCUMENT, "text_key", "place", "piece"])

    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    pieces = keyed.mapInPandas(cut, f"{_DOCUMENT_TYPES}, text_key long, place long, piece string")
    # the text's hash spreads rows that share an id or have none
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("copy", "place").drop("text_key")


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    numbers = {c: "Int64" for c in ("doc_id", "n", "prefix_chars", "middle_chars") if c in columns}
    return pd.DataFrame(rows, columns=columns).astype(numbers)


def assemble_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output text, from `ordered_pieces`."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        facts, held = None, []
        for batch in batches:
            done = []
            for *row, _, piece in batch[[*DOCUMENT, "place", "piece"]].itertuples(index=False):
                if facts and row[1] != facts[1]:
                    done.append((*facts, "".join(held)))
                    held = []
                facts = row
                held.append(piece)
            yield _frame(done, [*DOCUMENT, "output"])
        if facts:
            yield _frame([(*facts, "".join(held))], [*DOCUMENT, "output"])

    return pieces.mapInPandas(join, f"{_DOCUMENT_TYPES}, output string").drop("copy")


def digest_texts(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each output text and of the text restored from it, from `ordered_pieces`.

    The restored text is read from output and form alone. Both digests grow piece
    by piece, so memory does not depend on the length of a text.
    """

    def digest_output(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pieces without markers, each with its section; behind them a row with the digest."""
        columns = [*DOCUMENT, "section", "place", "piece", "output_sha256"]
        facts, digest, section = None, hashlib.sha256(), 0
        for batch in batches:
            out = []
            for *row, place, piece in batch[[*DOCUMENT, "place", "piece"]].itertuples(index=False):
                if facts and row[1] != facts[1]:
                    out.append((*facts, len(MARKERS), 0, None, digest.hexdigest()))
                    digest, section = hashlib.sha256(), 0
                facts = row
                digest.update(piece.encode())
                if row[3] != "plain" and piece in MARKERS:
                    section = MARKERS.index(piece)
                else:
                    out.append((*row, section, place, piece, None))
            yield _frame(out, columns)
        if facts:
            yield _frame([(*facts, len(MARKERS), 0, None, digest.hexdigest())], columns)

    def digest_restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = hashlib.sha256()
        for batch in batches:
            out = []
            for *row, piece, output in batch[[*DOCUMENT, "piece", "output_sha256"]].itertuples(index=False):
                if isinstance(output, str):
                    out.append((*row, output, digest.hexdigest()))
                    digest = hashlib.sha256()
                else:
                    digest.update(piece.encode())
            yield _frame(out, [*DOCUMENT, "output_sha256", "restored_sha256"])

    marked = pieces.mapInPandas(
        digest_output, f"{_DOCUMENT_TYPES}, section int, place long, piece string, output_sha256 string"
    )
    # a document is still whole in its partition, so restoring needs a sort but no shuffle
    restored = marked.sortWithinPartitions("copy", "section", "place")
    return restored.mapInPandas(digest_restored, f"{_DOCUMENT_TYPES}, output_sha256 string, restored_sha256 string").drop("copy")
