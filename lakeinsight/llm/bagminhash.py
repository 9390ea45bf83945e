"""BagMinHash signatures of word shingles, for many texts at once.

A text is a bag of shingles (runs of ``width`` words), each weighted by how often it occurs. The probability
that two signatures agree in a register is the weighted Jaccard similarity of their bags: shared occurrences
over all occurrences.

Weights are discretised into unit levels. The levels of a shingle form a hierarchy of blocks (0, 1, 2-3,
4-7, ...), and each block has a Poisson process of points in ascending order, drawn from a generator that is
seeded by shingle and block alone. A point belongs to one level of its block and one register; points at
levels the shingle does not reach are skipped. A register keeps its first point. A process stops as soon as
it has passed the largest register of its text, so most shingles draw a single point.
"""

from __future__ import annotations

import numpy as np

from lakeinsight.llm.text_arrays import code_points, mix, span_hashes, white_space

_STEP, _PICK, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x5851F42D4C957F2D), np.uint64(0xFFFFFFFF)


def shingles(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bags of shingles of all texts: (text number, shingle hash, occurrences), sorted by text and hash.

    Words are divided by white space. A text of one to ``width - 1`` words has one shingle, all its words;
    a text without words has none.
    """
    codes = code_points("\n".join(texts) + "\n")
    gap = white_space()[codes]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate(([0], edge))
    first, last = edge[::2], edge[1::2]  # the texts end in white space, so edges come in pairs
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    text_of = np.searchsorted(ends, first, side="right")
    words = span_hashes(codes, first, last)
    many = np.bincount(text_of, minlength=len(texts))
    begin = np.cumsum(many) - many
    place = np.arange(len(words)) - begin[text_of]
    start = np.flatnonzero(place <= np.maximum(many[text_of] - width, 0))
    hashed = np.zeros(len(start), dtype=np.uint64)
    for k in range(width):
        at = np.minimum(start + k, len(words) - 1)
        inside = (start + k < len(words)) & (text_of[at] == text_of[start])
        hashed = np.where(inside, mix(hashed * np.uint64(31) + words[at] + np.uint64(k)), hashed)
    owner = text_of[start]
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashed[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, hashed: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """A row of ``registers`` 64-bit values per text; equal values stand for the same point of the same process.

    ``owner``, ``hashed`` and ``counts`` are what :func:`shingles` returns. Texts without shingles get zeros.
    """
    block = np.zeros(len(owner), dtype=np.int64)
    low, parts = np.zeros(len(owner), dtype=np.int64), [(owner, hashed, counts, block)]
    size = 1
    while (deep := counts > size).any():  # block b > 0 holds the levels 2**(b-1) to 2**b - 1
        low = np.full(int(deep.sum()), len(parts), dtype=np.int64)
        parts.append((owner[deep], hashed[deep], counts[deep], low))
        size *= 2
    owner, hashed, counts, block = (np.concatenate(x) for x in zip(*parts, strict=True))
    span = np.where(block > 0, np.left_shift(1, np.maximum(block - 1, 0)), 1)
    floor = np.where(block > 0, span, 0)
    seed = mix(hashed ^ mix(block.astype(np.uint64) + np.uint64(0xA5A5)))
    at = np.zeros(len(owner))
    best = np.full(texts * registers, np.inf)
    mark = np.zeros(texts * registers, dtype=np.uint64)
    limit = np.full(texts, np.inf)
    drawn, draw = 0, 1
    while len(owner):  # twice as many points of each process at a time
        step = np.arange(drawn + 1, drawn + draw + 1, dtype=np.uint64) * _STEP
        state = mix(seed[:, None] + step)
        wait = np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        points = at[:, None] - np.cumsum(wait, axis=1) / (span * registers)[:, None]
        row, column = np.nonzero(points < limit[owner][:, None])
        time, state = points[row, column], state[row, column]
        pick = mix(state ^ _PICK)
        level = floor[row] + ((pick >> np.uint64(40)).astype(np.int64) & (span[row] - 1))
        slot = owner[row] * registers + ((pick & _LOW) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        hit = level < counts[row]
        slot, time, state = slot[hit], time[hit], state[hit]
        np.minimum.at(best, slot, time)
        won = best[slot] == time
        mark[slot[won]] = state[won]
        limit = best.reshape(texts, registers).max(axis=1)
        live = points[:, -1] < limit[owner]
        at = points[live, -1]
        owner, counts, span, floor, seed = owner[live], counts[live], span[live], floor[live], seed[live]
        drawn, draw = drawn + draw, min(2 * draw, 1024)
    return mark.reshape(texts, registers)
