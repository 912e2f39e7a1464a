"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte
the two are linked, and these places cut a text into groups. How often an id
pair is linked in the whole corpus tells how well one id stands for the other.

Of two tokens that end together, one's bytes end with the other's. So the two
vocabularies alone name the pairs that can ever be linked, a few hundred
thousand however large the corpus is. A minimal perfect hash numbers them:

1. Each task counts links in one dense vector, and the vectors are added up in
   a tree.
2. A second pass aligns the documents again and looks up the counts. A look-up
   verifies its pair against the stored one.

Neither tokenizer joins a word to a space behind it, so texts are cut
there and each process aligns a word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.perfect_hash import PerfectHash

#: Words that one process remembers.
MEMORY = 700_000
#: Counts in one slice of a vector, and vectors added up in one step.
SLICE, FAN = 1 << 14, 64
SPACE = "\u2581"
#: A space, other white space, and all up to the next space that follows a word.
_WORD = re.compile(r" [ \t-\r]*[^ \t-\r]*(?:[\t-\r][ \t-\r]*[^ \t-\r]*)*")
#: Texts with other white space, or with the mark that stands for a space in pieces, are not cut.
_WHOLE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u2581\u3000]")


def byte_characters() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and the pairs that can be linked."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=pieces)
        decode, vocabulary = byte_characters(), self._a.get_vocab()
        self.a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a[i] = bytes(decode[c] for c in token)
        self.b = [self._piece(i) for i in range(self._b.get_piece_size())]
        self.lengths = [np.array(list(map(len, tokens))) for tokens in (self.a, self.b)]
        self._space = self._b.piece_to_id(SPACE)
        self.pairs = PerfectHash(self._possible_pairs())

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_control(i) or self._b.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()

    def _possible_pairs(self) -> np.ndarray:
        """Pairs in which the bytes of one token end with those of the other."""
        found = set()
        for flip, (long, short) in enumerate([(self.a, self.b), (self.b, self.a)]):
            by_bytes: dict[bytes, list[int]] = {}
            for i, token in enumerate(short):
                by_bytes.setdefault(token, []).append(i)
            for i, token in enumerate(long):
                for start in range(len(token)):
                    for j in by_bytes.get(token[start:], ()):
                        found.add(j << 32 | i if flip else i << 32 | j)
        return np.array(sorted(found), np.int64)

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all words in a row and how many each word has. Words begin with a space.

        Words that the tokens of either side do not spell byte by byte have none.
        """
        spelled = [word.encode() for word in words]
        sizes = np.fromiter(map(len, spelled), np.int64, len(words))
        # the piece tokenizer puts a space before everything it encodes but an empty text
        pieces = [ids or [self._space] for ids in self._b.encode([word[1:] for word in words], num_threads=1)]
        sides = [self._byte_level_ids(words, sizes), _flat(pieces)]
        right = np.logical_and(*(self._spells(*side, spelled, sizes) for side in zip((self.a, self.b), self.lengths, sides, strict=True)))
        (a, n_a), (b, n_b) = sides
        return (a[np.repeat(right, n_a)], n_a * right), (b[np.repeat(right, n_b)], n_b * right)

    def _byte_level_ids(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one text of all words, cut where the words end: faster than many short texts."""
        (text,) = self._a.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids, word_ends = np.array(text.ids, np.int64), np.cumsum(sizes)
        ends = np.cumsum(self.lengths[0][ids])
        last = np.searchsorted(ends, word_ends)
        if ends[-1] == word_ends[-1] and (ends[last] == word_ends).all():
            return ids, np.diff(last, prepend=-1)
        return _flat([text.ids for text in self._a.encode_batch_fast(words, add_special_tokens=False)])

    @staticmethod
    def _spells(
        tokens: list[bytes], lengths: np.ndarray, side: tuple[np.ndarray, np.ndarray], spelled: list[bytes], sizes: np.ndarray
    ) -> np.ndarray:
        """Whether the tokens of each word have its bytes."""
        ids, counts = side
        owner = np.repeat(np.arange(len(spelled)), counts)
        right = np.bincount(owner, lengths[ids], len(spelled)) == sizes
        # words of the right size stand at the same places on both sides
        found = np.frombuffer(b"".join(map(tokens.__getitem__, ids[right[owner]].tolist())), np.uint8)
        wanted = np.frombuffer(b"".join(compress(spelled, right.tolist())), np.uint8)
        wrong = np.searchsorted(np.cumsum(sizes[right]), np.flatnonzero(found != wanted), "right")
        right[np.flatnonzero(right)[wrong]] = False
        return right


@lru_cache(maxsize=2)
def vocabularies(byte_level: str, pieces: str) -> Vocabularies:
    """Both vocabularies, read once in each process."""
    return Vocabularies(byte_level, pieces)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each word has."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))


class Aligner:
    """Aligns texts word by word; a process aligns a word once and then looks it up.

    `facts` has a row for each known word: tokens of both sides and links. `groups`
    has its groups as text. `pairs` and `owners` are the places of all links in the
    list of pairs and the words that they belong to.
    """

    def __init__(self, vocabularies: Vocabularies):
        self._vocabularies = v = vocabularies
        # an id as text, with what may stand behind it
        self._shown = np.array([f"{i}{mark}" for mark in ",|;\n" for i in range(max(len(v.a), len(v.b)))], object)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self.facts, self.groups = np.empty((0, 3), np.int64), []
        self.pairs = self.owners = np.empty(0, np.int64)

    def words(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of the words of each text, valid until the next call; none where the text has no tokens."""
        split = [[] if not t else [" " + t] if _WHOLE.search(t) else _WORD.findall(" " + t) for t in texts]
        found = [list(map(self._known.get, words)) for words in split]
        new = {word for words, numbers in zip(split, found, strict=True) for word, number in zip(words, numbers, strict=True) if number is None}
        if new and len(self._known) + len(new) > MEMORY:
            self._forget()
            new = {word for words in split for word in words}
        if new:
            self._learn(list(new))
            found = [list(map(self._known.get, words)) for words in split]
        numbered = [np.array(numbers, np.int64) for numbers in found]
        return [numbers if self.facts[numbers, 0].all() else numbers[:0] for numbers in numbered]

    def _learn(self, words: list[str]) -> None:
        v, first = self._vocabularies, len(self.groups)
        self._known.update(zip(words, range(first, first + len(words)), strict=True))
        (a, n_a), (b, n_b) = v.encode(words)
        # both sides spell the same bytes, so all words can be aligned as one text
        end_a, end_b = np.cumsum(v.lengths[0][a]), np.cumsum(v.lengths[1][b])
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        owner = np.repeat(np.arange(len(words)), n_a)[last_a]
        pairs = v.pairs.places(a[last_a] << 32 | b[last_b])
        links = np.bincount(owner, minlength=len(words))
        self.facts = np.concatenate([self.facts, np.stack([n_a, n_b, links], axis=1)])
        self.pairs, self.owners = np.append(self.pairs, pairs), np.append(self.owners, owner + first)

        # groups as text: tokens of a before those of b, group by group
        width = self._shown.size // 4
        before_b = np.concatenate([[0], last_b + 1])[np.searchsorted(last_a, np.arange(a.size))]
        before_a = (last_a + 1)[np.searchsorted(last_b, np.arange(b.size))]
        behind_a, behind_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
        behind_a[last_a] = 1
        behind_b[last_b] = np.where(np.diff(owner, append=-1) == 0, 2, 3)
        shown = np.empty(a.size + b.size, object)
        shown[np.arange(a.size) + before_b] = self._shown[behind_a * width + a]
        shown[np.arange(b.size) + before_a] = self._shown[behind_b * width + b]
        groups = iter("".join(shown.tolist()).split("\n"))
        self.groups += [next(groups) if n else "" for n in links.tolist()]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each known word, the sum of a value that each pair has."""
        return np.bincount(self.owners, values[self.pairs], len(self.groups)).astype(np.int64)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each process, which keeps its words from task to task."""
    return Aligner(vocabularies(byte_level, pieces))


def _count_links(texts: DataFrame, names: tuple[str, str]) -> np.ndarray:
    """How often each pair is linked in all texts.

    The driver receives one vector as long as the list of possible pairs, which
    depends on the vocabularies and not on the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, size, found = aligner(*names), vocabularies(*names).pairs.keys.size, None
        for batch in batches:
            for part in _parts(batch):
                words = np.concatenate(known.words(part["text"].tolist()))
                times = np.bincount(words, minlength=len(known.groups))
                some = np.bincount(known.pairs, times[known.owners], size)
                found = some if found is None else found + some
        if found is not None:
            cuts = range(0, found.size, SLICE)
            rows = [(i, TaskContext.get().partitionId(), found[i : i + SLICE].astype(np.int64).tobytes()) for i in cuts]
            yield pd.DataFrame(rows, columns=["slice", "node", "counts"])

    def add(vectors: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in vectors["counts"])
        return pd.DataFrame([(vectors["slice"][0], vectors["node"][0] // FAN, total.tobytes())])

    schema = "slice long, node long, counts binary"
    sums = texts.select("text").mapInPandas(count, schema)
    for _ in range(3):  # three steps add up the vectors of FAN ** 3 tasks, and more with a wider last step
        sums = sums.groupBy("slice", F.floor(F.col("node") / FAN).alias("parent")).applyInPandas(add, schema)
    total = np.zeros(vocabularies(*names).pairs.keys.size, np.int64)
    for row in sums.collect():
        some = np.frombuffer(row["counts"], np.int64)
        total[row["slice"] : row["slice"] + some.size] += some
    return total


def _parts(batch: pd.DataFrame, rows: int = 500) -> Iterator[pd.DataFrame]:
    """A batch in small parts, which bounds what is held besides it."""
    return (batch.iloc[i : i + rows] for i in range(0, len(batch), rows))


def align_documents(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document cut by both tokenizers, aligned, and rated by corpus-wide counts.

    `byte_level` and `pieces` are the paths of the two vocabularies. Returns
    doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most
    frequent of its piece id, ties included), count_sum (frequencies of all links)
    and groups as text, such as `a1,a2|b1;a3|b2,b3`. Null and empty texts, and texts
    that the tokens of either side do not spell byte by byte, have no tokens:
    zeros and empty groups. Repeated rows count as often as they occur. Columns
    other than doc_id and text are ignored.
    """
    names = (byte_level, pieces)
    counts = _count_links(documents, names)
    partner = vocabularies(*names).pairs.keys & 0xFFFFFFFF
    highest = np.zeros(partner.max() + 1, np.int64)
    np.maximum.at(highest, partner, counts)
    # two numbers for each possible pair, however large the corpus is
    rated = documents.sparkSession.sparkContext.broadcast((counts == highest[partner], counts))
    numbers = ["n_a", "n_b", "n_links", "n_best", "count_sum"]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = aligner(*names)
        for batch in batches:
            for part in _parts(batch):
                found, rows = known.words(part["text"].tolist()), []
                facts = np.column_stack([known.facts, *map(known.sums, rated.value)])
                for words in found:
                    groups = ";".join([known.groups[word] for word in words.tolist()])
                    rows.append((*facts[words].sum(0), groups))
                yield pd.DataFrame(rows, columns=[*numbers, "groups"]).assign(doc_id=part["doc_id"].astype("Int64").to_numpy())

    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        look_up, "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups string"
    )
    # one token of each side ends at a common end, so a group holds one link
    return found.withColumn("n_groups", F.col("n_links")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
