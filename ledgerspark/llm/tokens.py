"""Token ids of whole texts from a vocabulary file of the tokenizers library.

The word vocabulary never joins characters across white space: its normaliser
and its split pattern work within a run of other characters. So the ids of a
text are those of its white-space separated pieces in a row, and each process
encodes a piece once and then looks it up. Nor does it join letters and the
punctuation behind them, so a word is encoded once for all its endings.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1
#: Pieces remembered by one process; beyond that it starts afresh.
MEMORY = 700_000
#: Punctuation split off a word: all of ASCII but the apostrophe of contractions and the brackets of special tokens.
ENDING = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"


def vocabulary_path(folder: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file; its folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_and_ending(piece: str) -> tuple[str, str]:
    """Two parts with the same ids as the piece; the second is often empty."""
    word = piece.rstrip(ENDING)
    if not word[-1:].isalpha():
        return piece, ""
    ending = piece[len(word) :]
    # the vocabulary is lower case; beyond ASCII that depends on how accents are written
    return (word.lower() if word.isascii() and word.isalpha() else word), ending


class TextEncoder:
    """Encodes texts without added special tokens and ends each with an end-of-text id."""

    def __init__(self, path: str, end: int = END_OF_TEXT, memory: int = MEMORY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._end = np.array([end], "<u4").tobytes()
        self._memory = memory
        self._known: dict[bytes, bytes] = {}
        self._words: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; null counts as empty."""
        pieces = (text or "").encode().split()
        found = list(map(self._known.get, pieces))
        new = {piece for piece, ids in zip(pieces, found, strict=True) if ids is None}
        if new:
            self._learn(list(new))
            known = self._known
            found = [known[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]
        return b"".join(found) + self._end

    def _learn(self, pieces: list[bytes]) -> None:
        if len(self._known) > self._memory:
            self._known.clear()
            self._words = {"": b""}
        words, parts = self._words, [word_and_ending(piece.decode()) for piece in pieces]
        unseen = list({part for pair in parts for part in pair if part not in words})
        words.update(zip(unseen, self._encode_words(unseen), strict=True))
        self._known.update((piece, words[word] + words[ending]) for piece, (word, ending) in zip(pieces, parts, strict=True))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. A word of letters is not split further, so it goes straight to the model once it is normalised."""
        letters = [word for word in words if word.isalpha() and not word.isascii()]
        normal = self._tokenizer.normalizer.normalize_str(" ".join(letters))
        parts = [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        # a letter that is normalised to a letter and an accent splits its word after all
        ready = dict(zip(letters, parts, strict=True)) if len(parts) == len(letters) else {}
        ready.update((word, word) for word in words if word.isascii() and word.isalpha() and word.islower())
        rest = [word for word in words if word not in ready]
        found = {word: [token.id for token in self._model.tokenize(part)] for word, part in ready.items()}
        encoded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found.update((word, text.ids) for word, text in zip(rest, encoded, strict=True))
        data = np.fromiter(chain.from_iterable(map(found.__getitem__, words)), "<u4").tobytes()
        ends = accumulate((4 * len(found[word]) for word in words), initial=0)
        return [data[start:end] for start, end in pairwise(ends)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each process and vocabulary."""
    return TextEncoder(path)
