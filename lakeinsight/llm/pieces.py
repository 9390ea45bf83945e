"""SentencePiece encoding and decoding with byte-pair models, in numpy batches.

Text is divided into words that no piece crosses. Words of equal length are encoded together by a Viterbi pass:
for each position, the hashes of all substrings that end there are looked up among those of the model's
pieces, and the pass keeps a backpointer to the piece that ends there on the best path.

What makes a path right under a byte-pair model is that every two neighbouring pieces stay apart when they are
merged by themselves. Such a path exists for each prefix of a word and is the only one, so the pass has one
admissible piece for each position, and the result is that of merging the whole word step by step. Pairs of
pieces once tested are remembered.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.hash_table import HashTable
from lakeinsight.llm.stored import free_memory, python_ready
from lakeinsight.llm.text_arrays import SpanHashes, code_points, flat_chunks, mix, span_hashes

SPACE = "▁"
_MARK = "\x1f"


@dataclass(frozen=True)
class PieceModel:
    """Ids, scores and last merge of the pieces that merging can make, ids of the 256 byte pieces, and every piece's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: list[int]
    surface: list[bytes]


def load_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file (on the driver). It must be a byte-pair model with byte pieces and no text rewriting."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    kind, text = model.trainer_spec, model.normalizer_spec
    if kind.model_type != kind.BPE or not kind.byte_fallback or text.precompiled_charsmap or text.remove_extra_whitespaces \
            or not text.add_dummy_prefix or any(p.type == p.USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path} is not a byte-pair model with byte pieces, a leading space and unchanged text")
    ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
    if any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError(f"{path} has pieces that go over the end of a word")
    scores = {p: model.pieces[i].score for p, i in ids.items()}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == p.BYTE]
    surface = [p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in model.pieces]
    for value, i in enumerate(byte_ids):
        surface[i] = bytes([value])
    surface[kind.unk_id] = kind.unk_surface.encode()
    halves = {}
    for p in sorted(ids, key=len):
        parts = merge(p, scores, without=p)
        if len(parts) == 2 and all(len(x) == 1 or x in halves and scores[x] > scores[p] for x in parts):
            halves[p] = (parts[0], parts[1])
    return PieceModel(ids, scores, halves, byte_ids, surface)


def merge(text: str, scores: dict[str, float], without: str = "") -> list[str]:
    """Byte-pair merging of one text: always the best-scored neighbours, the first of equals; never into ``without``."""
    parts: list[str] = list(text)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap = [(-scores[w], i, w) for i in range(len(parts) - 1) if (w := parts[i] + parts[i + 1]) in scores and w != without]
    heapq.heapify(heap)
    while heap:
        _, i, whole = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != whole:
            continue
        parts[i], parts[j], after[i] = whole, "", after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(parts) and (w := parts[a] + parts[b]) in scores and w != without:
                heapq.heappush(heap, (-scores[w], a, w))
    return [p for p in parts if p]


class Encoder:
    """Encodes and decodes texts; keeps the words and pairs of pieces that it has met, up to ``words`` words."""

    def __init__(self, model: PieceModel, words: int = 300_000, longest: int = 64):
        self.model, self.words, self.longest = model, words, longest
        names = list(model.ids)
        lengths = np.array([len(n) for n in names])
        ends = np.cumsum(lengths)
        keys = span_hashes(code_points("".join(names)), ends - lengths, ends)
        self.names, self.ids = names, np.array(list(model.ids.values()))
        self.table = HashTable(len(names))
        self.table.put(keys, np.arange(len(names)))
        self.widest = int(lengths.max())
        self.pairs = HashTable(1 << 20)
        self.bytes = np.frombuffer(b"".join(model.surface), dtype=np.uint8)
        self.byte_size = np.array([len(s) for s in model.surface])
        self.byte_start = np.cumsum(self.byte_size) - self.byte_size
        self.forget()

    def forget(self) -> None:
        """Let go of the words; pairs of pieces stay, as they cost more to find and less to keep."""
        self.known: dict[str, int] = defaultdict(count(1).__next__, {"": 0})  # words are numbered as they are met
        self.flat, self.start, self.size = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the model's own library gives them."""
        if len(self.known) > self.words:
            self.forget()
        before = len(self.known)
        words = [np.fromiter(map(self.known.__getitem__, w), np.int32, len(w)) for w in map(self._split, texts)]
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        return [_gather(self.flat, self.start[w], self.size[w]) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids; bytes that are no UTF-8 become replacement characters."""
        text = _gather(self.bytes, self.byte_start[ids], self.byte_size[ids]).tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def _split(self, text: str) -> list[str]:
        """Words with the spaces before them. Line ends are words too, if no piece holds one."""
        if not text:
            return []
        text = (" " + text).replace(SPACE, " ")
        if _MARK in text or "  " in text:
            words, start = [], 0
            for i in range(1, len(text)):
                if text[i] == " " != text[i - 1]:
                    words.append(text[start:i])
                    start = i
            return [*words, text[start:]]
        return text.replace("\n", f"{_MARK}\n{_MARK}").replace(" ", f"{_MARK} ").split(_MARK)

    def _learn(self, words: list[str]) -> None:
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        words = [words[i] for i in order]
        found, sizes, first = [self.flat], [], 0
        while first < len(words):
            size, last = len(words[first]), first + 1
            while last < len(words) and len(words[last]) == size and last - first < 1 << 14:
                last += 1
            if size > self.longest:
                ids = [self._as_ids(merge(w.replace(" ", SPACE), self.model.scores)) for w in words[first:last]]
                found += ids
                sizes.append([len(i) for i in ids])
            else:
                ids, many = self._viterbi([w.replace(" ", SPACE) for w in words[first:last]], size)
                found.append(ids)
                sizes.append(many)
            first = last
        sizes = np.concatenate(sizes).astype(np.int64)
        place = np.argsort(order)
        self.start = np.concatenate((self.start, (len(self.flat) + np.cumsum(sizes) - sizes)[place]))
        self.size = np.concatenate((self.size, sizes[place]))
        self.flat = np.concatenate(found).astype(np.int32)

    def _as_ids(self, parts: list[str]) -> np.ndarray:
        ids = self.model.ids
        return np.array([i for p in parts for i in ([ids[p]] if p in ids else [self.model.byte_ids[b] for b in p.encode("utf-8", "replace")])])

    def _viterbi(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of ``size`` characters, one after another, and how many each has. ``piece[:, i]`` is the piece that ends the best path to position i."""
        spans = SpanHashes(code_points("".join(words)))
        row = np.arange(len(words)) * size
        unknown = len(self.names)
        piece = np.full((len(words), size + 1), -1)
        back = np.zeros((len(words), size + 1), np.int64)
        for end in range(1, size + 1):
            open_ = np.arange(len(words))
            for start in range(end - 1, max(0, end - self.widest) - 1, -1):
                at = self.table.get(spans.of(row[open_] + start, row[open_] + end))
                fits = np.flatnonzero(at >= 0)
                fits = fits[self._apart(piece[open_[fits], start], at[fits])] if start else fits
                piece[open_[fits], end], back[open_[fits], end] = at[fits], start
                open_ = np.delete(open_, fits)
                if not len(open_):
                    break
            piece[open_, end], back[open_, end] = unknown, end - 1  # a character without a piece
        ids, end = np.full((len(words), size), -1), np.full(len(words), size)
        every = np.arange(len(words))
        for at in range(size - 1, -1, -1):
            live = end > 0
            ids[live, at] = piece[every[live], end[live]]
            end[live] = back[every[live], end[live]]
        used = ids >= 0
        many, flat = used.sum(axis=1), self.ids[np.minimum(ids[used], unknown - 1)]
        rare = np.flatnonzero((ids == unknown).any(axis=1))
        if len(rare):
            parts = np.split(flat, np.cumsum(many)[:-1])
            for i in rare:
                parts[i] = self._as_ids(self._path(words[i], piece[i], back[i]))
                many[i] = len(parts[i])
            flat = np.concatenate(parts)
        return flat, many

    def _path(self, word: str, piece: np.ndarray, back: np.ndarray) -> list[str]:
        end, path = len(word), []
        while end:
            path.append(word[back[end]:end])
            end = back[end]
        return path[::-1]

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the pieces stay two pieces when they are merged by themselves."""
        count = len(self.names)
        pairs = left * count + right
        apart = self.pairs.get(keys := mix(pairs))
        apart[left == count] = 1  # nothing merges with a character without a piece
        if len(new := np.unique(pairs[apart < 0])):
            if self.pairs.used + len(new) > 1 << 20:
                self.pairs = HashTable(1 << 20)
            known = self.pairs.get(mix(new)) >= 0
            new = new[~known]
            self.pairs.put(mix(new), np.array([self._stay(self.names[p // count], self.names[p % count]) for p in new.tolist()], dtype=np.int32))
            return self._apart(left, right)
        return apart == 1

    def _stay(self, left: str, right: str) -> bool:
        """Whether no merge joins an end of ``left`` to a beginning of ``right`` before they are complete."""
        scores, halves = self.model.scores, self.model.halves
        if not ((len(left) == 1 or left in halves) and (len(right) == 1 or right in halves)):
            return merge(left + right, scores) == [left, right]
        heads, bound = [], float("-inf")
        while True:  # beginnings of the right piece, each with the score of the merge that ends it
            heads.append((right, bound))
            if right not in halves:
                break
            right, bound = halves[right][0], scores[right]
        bound = float("-inf")
        while True:
            for head, until in heads:
                score = scores.get(left + head)
                if score is not None and score > bound and score >= until:
                    return False
            if left not in halves:
                return True
            left, bound = halves[left][1], scores[left]


def _gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The spans of ``flat`` one after another."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def token_ids(docs: DataFrame, model_path: str, text_col: str = "text") -> Column:
    """A struct (ids, restored): the ids of each row's whole text (null: none), and whether they decode to it.

    ``restored`` is false for the few texts that the encoding itself changes: those that hold U+2581, which
    stands for a space. The model is read on the driver and broadcast (a few MB for any vocabulary).
    """
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        free_memory()
        texts = ids = same = some = None
        encoder = Encoder(shared.value)
        for texts in batches:
            texts, ids, same = texts.fillna("").tolist(), [], []
            for a, b in flat_chunks(texts, 1 << 21):
                some = encoder.encode(texts[a:b])
                same += [encoder.decode(i) == t for i, t in zip(some, texts[a:b], strict=True)]
                ids += some
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": pd.Series(same, dtype=bool)})
        del encoder, texts, ids, same, some  # workers live on and serve other stages
        free_memory()

    return encode(F.col(text_col))
