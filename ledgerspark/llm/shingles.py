"""Word shingles of a text as a set of 64-bit hashes.

Texts are lower-cased in A-Z only and cut into words at spaces, tabs, line
breaks, vertical tabs and form feeds. A shingle is a run of `width` words. A
text with fewer words is one shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FOLD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; bytes.lower and bytes.split know ASCII only."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes (uint64) of a whole text."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    folded = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        folded ^= hashes[i : len(words) - width + 1 + i]
        folded *= _FOLD
        folded ^= folded >> _HALF
    return np.unique(folded)


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    common = np.intersect1d(a, b, assume_unique=True).size
    return common, a.size + b.size - common
