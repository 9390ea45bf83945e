"""Words of many texts at once, as places in one array of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd


class Words(NamedTuple):
    """The words of some texts in order: ``data[starts[i]:ends[i]]`` is a word of the text numbered ``owner[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def words_of(texts: Sequence[str], in_word: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes that ``in_word`` (256 truth values) admits; ``lower`` turns A-Z to lower case first.

    ``in_word`` must treat all bytes from 128 on alike, as they are parts of characters, and refuse the newline.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(bytearray(b"\n".join([*parts, b""])), dtype=np.uint8)
    if lower:
        data[(data >= 65) & (data <= 90)] += 32
    inside = np.concatenate([[False], in_word[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    first = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    return Words(data, starts, ends, np.searchsorted(first, starts, side="right") - 1)


def word_names(words: Words) -> np.ndarray:
    """A number for each word, the same for equal words only."""
    data = words.data.tobytes()
    each = np.empty(len(words.starts), dtype=object)
    each[:] = [data[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)]
    return pd.factorize(each)[0].astype(np.int64)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, the same for equal pairs only. Both must be below 2**31."""
    return np.unique(left << 31 | right, return_inverse=True)[1].astype(np.int64)
