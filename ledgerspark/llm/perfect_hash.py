"""Minimal perfect hashing: n distinct numbers map to 0 .. n - 1.

Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key
Sets" (2017). Each level hashes the keys that are left into slots; keys alone
in a slot stay there, the others go on to the next level.
"""

from __future__ import annotations

import numpy as np

_SPREAD = 1.5  # slots for each key of a level


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Places of distinct non-negative keys; `keys` holds them in that order, so that a look-up can be verified."""

    def __init__(self, keys: np.ndarray):
        self._levels, placed, count = [], [], 0
        left = np.asarray(keys, np.int64)
        while left.size:
            slots = int(left.size * _SPREAD) + 1
            at = (_mix(left, len(self._levels)) % np.uint64(slots)).astype(np.int64)
            alone = np.bincount(at, minlength=slots) == 1
            ranks = np.where(alone, np.cumsum(alone) - 1 + count, -1)
            stays = alone[at]
            placed.append(left[stays][np.argsort(at[stays])])
            count += placed[-1].size
            left = left[~stays]
            self._levels.append(ranks.astype(np.int32))
        self.keys = np.concatenate(placed) if placed else np.empty(0, np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key. Raises KeyError for a key that was not given."""
        keys = np.asarray(keys, np.int64)
        found = np.full(keys.size, -1, np.int64)
        left = np.arange(keys.size)
        for level, ranks in enumerate(self._levels):
            found[left] = ranks[(_mix(keys[left], level) % np.uint64(ranks.size)).astype(np.int64)]
            left = left[found[left] < 0]
        if left.size or (self.keys[found] != keys).any():
            raise KeyError("unknown key")
        return found
