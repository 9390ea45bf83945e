"""Draw the documents that look most like a target set, by importance resampling over hashed word n-grams.

A document's features are its runs of one to three words. Their CRC-32 puts them into a fixed number of buckets. The
shares of the buckets in the target texts and in the corpus give each bucket a gain, and a document weighs as
much as the gains of its features together. Adding Gumbel noise and taking the highest scores draws documents
without replacement in proportion to their weights.

The CRCs are computed for many features at once: distinct features of equal length form a matrix of bytes, and all
their CRCs take in one column after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored
from lakeinsight.llm.text_arrays import flat_chunks
from lakeinsight.llm.words import Words, word_names, words_of

#: Letters and digits of ASCII, and all bytes of other characters.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Columns that are taken in at a time from features longer than that.
_WIDTH = 64


@cache
def crc_table() -> np.ndarray:
    """The change of a CRC-32 by each byte (polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


def take_in(crc: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The running CRCs of many rows after the bytes of a matrix, column by column."""
    table = crc_table()
    for column in columns.T:
        crc = table[(crc ^ column) & 0xFF] ^ crc >> 8
    return crc


def crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``; spans of equal length share a matrix.

    Spans longer than a matrix is wide take in full widths first, together with all others that have one left.
    """
    state = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    at, left = starts.copy(), sizes.copy()
    while len(long := np.flatnonzero(left > _WIDTH)):
        state[long] = take_in(state[long], data[at[long, None] + np.arange(_WIDTH)])
        at[long] += _WIDTH
        left[long] -= _WIDTH
    order = np.argsort(left.astype(np.uint8), kind="stable")  # small integers sort fastest
    for rows in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
        if len(rows):
            state[rows] = take_in(state[rows], data[at[rows, None] + np.arange(left[rows[0]])])
    return state ^ np.uint32(0xFFFFFFFF)


def feature_buckets(words: Words, buckets: int, longest: int = 3, step: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(owner, bucket) of all runs of one to ``longest`` words, for ``step`` first words at a time."""
    keep = IN_WORD[words.data]
    keep[words.ends] = True
    spaced = words.data.copy()
    spaced[words.ends] = 32
    spaced = spaced[keep]  # all words, each followed by one space
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    for low in range(0, len(starts), step):
        part = slice(low, low + step + longest - 1)  # with the words that the last runs go on to
        own, start, end = words.owner[part], starts[part], starts[part] + sizes[part]
        names = word_names(Words(words.data, words.starts[part], words.ends[part], own))
        key, most = np.zeros(len(names), dtype=np.int64), int(names.max()) + 1
        for n in range(longest):
            first = min(step, len(names) - n)
            if first <= 0:
                break
            key = key[:first] * most + names[n:n + first]
            whole = np.flatnonzero(own[:first] == own[n:n + first])
            _, where, which = np.unique(key[whole], return_index=True, return_inverse=True)
            at = whole[where]
            yield own[whole], (crcs(spaced, start[at], end[at + n] - start[at]) % np.uint32(buckets))[which]


def text_buckets(texts: list[str], buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The buckets of each text's features, repeats included, and each text's number of words."""
    words = words_of(texts, IN_WORD, lower=True)
    found = list(feature_buckets(words, buckets)) or [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
    owner, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    bucket = bucket[np.argsort(owner, kind="stable")].astype(np.min_scalar_type(buckets - 1))
    return np.split(bucket, ends[:-1]), np.bincount(words.owner, minlength=len(texts))


def featured(table: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """(id, n_words, n_features, buckets): each row's features as an array of unsigned integers in bytes."""
    python_ready(table.sparkSession)

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for a, b in flat_chunks(texts.tolist()):
                found, words = text_buckets(texts.iloc[a:b].tolist(), buckets)
                out += [(int(w), len(f), f.tobytes()) for f, w in zip(found, words, strict=True)]
            yield pd.DataFrame(out, columns=["n_words", "n_features", "buckets"])

    return table.select(F.col(id_col).alias("id"), features(F.coalesce(F.col(text_col), F.lit(""))).alias("f")).select("id", "f.*")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table lie in each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in batch["buckets"]:
                total += np.bincount(np.frombuffer(found, dtype=kind), minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in features.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]  # one row a bucket
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down; counts are raised by 1."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             percent: int = 5, least_words: int = 20, buckets: int = 10000, seed: int = 42) -> DataFrame:
    """A row per row of ``docs``: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).

    ``percent`` of the documents with at least ``least_words`` words are drawn, the highest scores first, of equal
    scores the smaller id (null ids last). Null texts count as empty: no features and weight 0. The noise
    depends on ``seed`` and the id alone, so reruns draw the same documents; rows that share an id share their
    noise, and a null id counts as an empty one. An empty target weighs documents by how rare their features are.
    """
    features = stored(featured(docs, id_col, text_col, buckets), "features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(featured(target.withColumn("_id", F.lit(0)), "_id", target_col, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("long")
    def weigh(found: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(f, dtype=kind)].sum()) for f in found], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    able = F.col("n_words") >= least_words
    scored = features.withColumn("weight", weigh("buckets")).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("id")]
    # Parts hold successive ranges of the order, so a row's place is its place in its part and the sizes of the parts before.
    ranged = stored(scored.select("id", "n_features", "weight", "score", able.alias("able")).repartitionByRange(*order)
                    .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "scores")
    part = F.shiftright("place", 33).alias("part")
    parts = ranged.groupBy(part).agg(F.count("*").alias("n"), F.count_if("able").alias("able_rows"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                          F.sum("able_rows").over(Window.partitionBy(F.lit(1))).alias("able_rows"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ranged.withColumn("part", part).join(before, "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(rank <= F.floor(F.col("able_rows") * percent / 100), rank).alias("rank"))
