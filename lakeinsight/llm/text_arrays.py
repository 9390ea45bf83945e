"""Texts as numpy arrays: code points of many texts in one array, character tables, and hashes of text spans.

A batch of texts is handled as one flat array of code points, so that the cost of numpy calls is shared by
all texts of the batch. ``flat_chunks`` bounds the size of these arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

#: A large odd number; it has an inverse modulo 2**64, which span hashes need.
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def code_points(text: str) -> np.ndarray:
    """The code points of a text as uint32."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def flat_chunks(texts: Sequence[str], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters together; a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        if (s := chr(c)).isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


@cache
def white_space() -> np.ndarray:
    """For each code point whether ``str.split`` divides words there."""
    return np.fromiter((chr(c).isspace() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse, ``size`` or more of each."""
    if len(_POWERS[0]) < size:
        for i, x in enumerate((BASE, _INVERSE)):
            powers = np.full(1 << (size - 1).bit_length(), x, dtype=np.uint64)
            powers[0] = 1
            _POWERS[i] = np.cumprod(powers, out=powers)
    return _POWERS


class SpanHashes:
    """64-bit hashes of the spans ``codes[start:end]``, equal for equal spans wherever they stand.

    Each code point gets a scrambled value; a span's hash is the polynomial of its values, taken from
    running sums, so the cost does not depend on the spans' lengths or overlaps.
    """

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * up[:len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of some spans of ``codes``, for a single use of :class:`SpanHashes`."""
    return SpanHashes(codes).of(starts, ends)
