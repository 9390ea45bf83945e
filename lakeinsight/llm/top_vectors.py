"""Exact top-k search by inner product with MaxScore.

A query's terms are the dimensions, a dimension's posting list holds that component of every vector of a shard, and
a term's score bound is the most it can add. The terms with the largest bounds are essential: their postings
are traversed for all vectors. The others are only probed for vectors that can still reach the k-th best score
known. Shards are searched apart and their results merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored


def max_score(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, floor: int, check: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (columns of ``postings``) that score at least ``floor``, and their scores.

    ``low`` and ``high`` are each dimension's least and greatest component.
    """
    worst, best = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(worst - best)  # widest first
    rest = np.append(np.cumsum(best[order][::-1])[::-1], 0)  # the most that terms from here on can add
    spare = np.cumsum((best - worst)[order][::-1])[::-1]
    essential = int(np.searchsorted(-spare, -(floor - worst.sum()), side="right")) if floor > worst.sum() else len(order)
    score = np.zeros(postings.shape[1], np.int64)
    for term in order[:essential]:
        score += query[term] * postings[term]
    left = np.flatnonzero(score + rest[essential] >= floor)
    score = score[left]
    for i in range(essential, len(order), check):
        terms = order[i:i + check]
        score = score + query[terms] @ postings[np.ix_(terms, left)]
        can = score + rest[min(i + check, len(order))] >= floor
        left, score = left[can], score[can]
    return left, score


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a shard for each query, without the query's own id; of equal scores, smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(vectors[order].T)
    low, high = postings.min(axis=1), postings.max(axis=1)
    first = queries @ postings[:, :64 * k]
    first[query_ids[:, None] == ids[None, :64 * k]] = np.iinfo(np.int64).min
    floors = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), np.iinfo(np.int64).min)
    out = []
    for number, query, floor in zip(query_ids, queries, floors, strict=True):
        floor = max(int(floor), int(np.minimum(query * low, query * high).sum()))  # all reach the least possible score
        found, score = max_score(query, postings, low, high, floor)
        other = ids[found] != number
        found, score = found[other], score[other]
        top = np.argsort(-score, kind="stable")[:k]
        out.append(pd.DataFrame({"query_id": number, "vec_id": ids[found[top]], "score": score[top]}))
    return pd.concat(out)


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query, over all vectors.

    Both tables have ``id`` (long) and ``vector`` (array of long). Vectors of another length than the query's are
    no candidates; neither are rows with the query's id. Queries meet vectors block by block, so the work grows with
    queries times vectors, but no task holds more than about ``shard_rows`` and ``query_rows`` of them.
    """
    python_ready(vectors.sparkSession)
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, shard_rows), (queries, query_rows)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    left = queries.select(size, part(blocks).alias("block"), every(shards).alias("shard"), "id", "vector")
    right = vectors.select(size, every(blocks).alias("block"), part(shards).alias("shard"), "id", "vector")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_shard(asked["id"].to_numpy(), np.stack(asked["vector"]), held["id"].to_numpy(), np.stack(held["vector"]), k)

    key = ["size", "block", "shard"]
    found = stored(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long"), "found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector) with components ``floor(scale * x)``; vectors that are null, empty or not finite throughout are left out."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & fine).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
