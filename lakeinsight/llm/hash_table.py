"""A hash table for whole numpy arrays of keys."""

from __future__ import annotations

import numpy as np


class HashTable:
    """64-bit keys with small numbers, in open addressing; looked up and filled for whole arrays."""

    def __init__(self, size: int):
        self.bits = max(10, int(2 * size - 1).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
        self.used, self.reach = 0, 1

    def _slot(self, keys: np.ndarray, step: int) -> np.ndarray:
        return ((keys >> np.uint64(64 - self.bits)).astype(np.int64) + step) & ((1 << self.bits) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for those not in the table."""
        at = self._slot(keys, 0)
        out = np.where(self.keys[at] == keys, self.values[at], -1)
        left = np.flatnonzero((out < 0) & (self.values[at] >= 0))
        for step in range(1, self.reach):
            if not len(left):
                break
            at = self._slot(keys[left], step)
            same = self.keys[at] == keys[left]
            out[left[same]] = self.values[at[same]]
            left = left[~same & (self.values[at] >= 0)]
        return out

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the table."""
        self.used, step = self.used + len(keys), 0
        while len(keys):
            at = self._slot(keys, step)
            free = self.values[at] < 0
            _, first = np.unique(at, return_index=True)
            won = np.zeros(len(keys), dtype=bool)
            won[first] = True
            won &= free
            self.keys[at[won]], self.values[at[won]] = keys[won], values[won]
            keys, values, step = keys[~won], values[~won], step + 1
        self.reach = max(self.reach, step + 1)
