"""Token counts of texts under a byte-level BPE tokenizer, without encoding most of the text.

Such a tokenizer cuts text into pre-tokens (mostly words) and encodes each by itself, so a text's count is the sum
of the lengths of its pre-tokens. Lengths are looked up in two tiers: a hash table of the corpus's frequent
pre-tokens, broadcast to all tasks, and a cache that each worker fills by encoding what the first tier misses.
Pre-tokens themselves are never shuffled; only each chunk's few most frequent ones are counted together.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.hash_table import HashTable
from lakeinsight.llm.stored import python_ready
from lakeinsight.llm.text_arrays import code_points, span_hashes

OTHER, LETTER, NUMBER, SPACE, END = range(5)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
#: Between letters, a space always begins a pre-token.
_SAFE_CUT = re.compile("[a-zA-Z] [a-zA-Z]")


@cache
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def pre_tokens(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of several texts in one array; ``ends`` are the places between texts.

    A pre-token is a run of letters, of numbers or of other signs, with a space before it if there is one; an
    English contraction ('s 't 'm 'd 're 've 'll); or white space up to the next pre-token.
    """
    kind = character_classes()[codes]
    kind[ends] = END
    start = np.ones(len(codes), dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == END)
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quote = np.flatnonzero((codes == 39) & start & (kind != END))
    one = codes[np.minimum(quote + 1, len(codes) - 1)]
    two = codes[np.minimum(quote + 2, len(codes) - 1)]
    inside = kind[np.minimum(quote + 1, len(codes) - 1)] == LETTER
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = inside & np.isin(one * np.int64(1 << 21) + two, [(ord(a) << 21) + ord(b) for a, b in ("re", "ve", "ll")])
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    at = np.flatnonzero(start)
    stop = np.append(at[1:], len(codes))
    token = kind[at] != END
    return at[token], stop[token]


def _chunks(texts: list[str], limit: int = 1 << 21) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts joined to strings of about ``limit`` characters, with the length and the text number of each part.

    Longer texts are cut where a pre-token begins in any case.
    """
    parts, owner, size = [], [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            found = _SAFE_CUT.search(text, start + limit) if len(text) - start > limit else None
            stop = found.start() + 1 if found else len(text)
            parts.append(text[start:stop])
            owner.append(i)
            size, start = size + stop - start + 1, stop
            if size >= limit:
                yield "\n".join(parts) + "\n", np.array([len(p) for p in parts]), np.array(owner)
                parts, owner, size = [], [], 0
    if parts:
        yield "\n".join(parts) + "\n", np.array([len(p) for p in parts]), np.array(owner)


def _cut(texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The pre-tokens of all texts, in chunks: the chunk's string, their starts, ends, hashes and text numbers."""
    for joined, lengths, owner in _chunks(texts):
        codes, joints = code_points(joined), np.cumsum(lengths + 1) - 1
        start, stop = pre_tokens(codes, joints)
        yield joined, start, stop, span_hashes(codes, start, stop), owner[np.searchsorted(joints, start)]


def token_counter(docs: DataFrame, tokenizer_path: str, text_col: str = "text", frequent: int = 50_000,
                  from_chunk: int = 1000, cached: int = 500_000) -> Column:
    """The number of tokens of each row's whole text, as the tokenizer file's own library counts them (null: 0).

    No begin, end or other special tokens are added. Texts that hold the string of a special token are encoded
    whole, since it is one token there. ``frequent`` bounds the broadcast table, ``from_chunk`` what each chunk
    of two million characters puts forward for it, ``cached`` the entries of a worker's cache.
    """
    from tokenizers import Tokenizer

    python_ready(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    tokenizer = Tokenizer.from_str(spec)
    _check(tokenizer)

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for joined, start, stop, keys, _ in _cut(batch["text"].tolist()):
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                top = np.argsort(-n, kind="stable")[:from_chunk]
                yield pd.DataFrame({"word": [joined[start[i]:stop[i]] for i in first[top]], "n": n[top]})

    words = [r[0] for r in docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
             .mapInPandas(common, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(frequent).collect()]
    table = HashTable(max(len(words), 1))
    if words:
        size = np.array([len(w) for w in words])
        keys = span_hashes(code_points("".join(words)), np.cumsum(size) - size, np.cumsum(size))
        table.put(keys, _lengths(tokenizer, words))
    shared = docs.sparkSession.sparkContext.broadcast((spec, table))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spec, table = shared.value
        tokenizer, own = Tokenizer.from_str(spec), HashTable(cached)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        for texts in batches:
            texts = texts.fillna("").tolist()
            total = np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts):
                if any(s in text for s in special):
                    total[i], texts[i] = len(tokenizer.encode(text, add_special_tokens=False)), ""
            for joined, start, stop, keys, owner in _cut(texts):
                n = table.get(keys)
                rest = np.flatnonzero(n < 0)
                n[rest] = own.get(keys[rest])
                rest = rest[n[rest] < 0]
                if len(rest):
                    new, first, which = np.unique(keys[rest], return_index=True, return_inverse=True)
                    found = _lengths(tokenizer, [joined[start[i]:stop[i]] for i in rest[first]])
                    n[rest] = found[which]
                    if own.used + len(new) > cached:
                        own = HashTable(cached)
                    if len(new) <= cached:
                        own.put(new, found)
                total += np.bincount(owner, weights=n, minlength=len(texts)).astype(np.int64)
            yield pd.Series(total)

    return count(F.col(text_col))


def _lengths(tokenizer, words: list[str]) -> np.ndarray:
    """Tokens of each pre-token."""
    out = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).word_ids
    return np.bincount(np.array(out, dtype=np.int64), minlength=len(words)).astype(np.int32)


def _check(tokenizer) -> None:
    """Refuse tokenizers that cut text in another way."""
    probe = "It's  a\n\n test, isn't it?! we'll've 12 apples"
    codes = code_points(probe + "\n")
    start, stop = pre_tokens(codes, np.array([len(probe)]))
    got = tokenizer.pre_tokenizer.pre_tokenize_str(probe) if tokenizer.pre_tokenizer else []
    if tokenizer.normalizer is not None or [s for _, s in got] != list(zip(start.tolist(), stop.tolist(), strict=True)):
        raise ValueError("the tokenizer does not cut text as byte-level BPE tokenizers do")
