"""Nearest-neighbour joins by cosine similarity.

Exact search brings a few queries to the points: they go to all tasks, and each
task scores the points it reads, so that stored vectors are not shuffled. Many
queries are cut into blocks, as are the points, and each task compares one
block of queries with one block of points. Only each query's top k leaves a
task — scored pairs never become rows — and a final ranking keeps the overall
top k.

Approximate search (IVF) clusters the points with MLlib KMeans, sends each
query to its ``nprobe`` nearest clusters, and runs the same kernel inside each
cluster; queries left with fewer than k candidates are answered exactly.

The kernel finds with a single-precision matrix product which points can still
be among a query's k best, and scores only those in double precision.

Ranking: scores are computed in double precision; scores equal after rounding
to 6 decimals tie, and ties go to the smaller point id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeinsight.session import ship_package

HIT_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("_key", T.DoubleType()),
])


def _unit_rows(vectors) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors as float64 rows scaled to unit length; also return which rows are usable."""
    if len(vectors) == 0:
        return np.zeros((0, 0)), np.zeros(0, dtype=bool)
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])
    norms = np.linalg.norm(mat, axis=1)
    ok = norms > 0
    mat[ok] = mat[ok] / norms[ok, None]
    return mat, ok


def top_k_block(qids: np.ndarray, qmat: np.ndarray, pids: np.ndarray, pmat: np.ndarray, k: int,
                exclude_self: bool, cells: int = 1 << 22) -> pd.DataFrame:
    """Top k points of one point block for each query of one query block."""
    found = [pd.DataFrame({"query_id": [], "point_id": [], "score": [], "_key": []}).astype({"query_id": "int64", "point_id": "int64"})]
    step, kk = max(1, cells // max(1, len(pids))), min(k, len(pids))
    for start in range(0, len(qids) if kk else 0, step):
        qi = qids[start:start + step]
        scores = qmat[start:start + step] @ pmat.T
        keys = np.round(scores, 6)
        if exclude_self:
            keys[qi[:, None] == pids[None, :]] = -np.inf
        best = np.argpartition(-keys, kk - 1, axis=1)[:, :kk]
        least = np.take_along_axis(keys, best, axis=1).min(axis=1)
        for r in np.flatnonzero((keys >= least[:, None]).sum(axis=1) > kk):  # ties for the last places
            tied = np.flatnonzero(keys[r] >= least[r])
            best[r] = tied[np.lexsort((pids[tied], -keys[r, tied]))[:kk]]
        key = np.take_along_axis(keys, best, axis=1).ravel()
        out = pd.DataFrame({"query_id": np.repeat(qi, kk), "point_id": pids[best.ravel()],
                            "score": np.take_along_axis(scores, best, axis=1).ravel(), "_key": key})
        found.append(out[np.isfinite(key)])
    return pd.concat(found, ignore_index=True)


def vector_rows(table: pa.Table, id_column: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of a table's vectors, without those that are null or have no direction."""
    if table["vector"].null_count:  # a filter copies all vectors
        table = table.filter(pc.is_valid(table["vector"]))
    if table.num_rows == 0:
        return np.zeros(0, dtype=np.int64), np.zeros((0, 0), dtype=np.float32)
    if len(pc.unique(pc.list_value_length(table["vector"]))) > 1:
        raise ValueError("vectors of different lengths cannot be compared")
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table["vector"].chunks]
    matrix = (parts[0] if len(parts) == 1 else np.concatenate(parts)).reshape(table.num_rows, -1)
    ids, length = table[id_column].to_numpy(), _lengths(matrix)
    usable = np.isfinite(length) & (length > 0)
    return (ids, matrix) if usable.all() else (ids[usable], matrix[usable])


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def _ranges(n: int, first: int, most: int) -> Iterator[slice]:
    """Slices of ``n`` rows, each twice as long as the one before, up to ``most``."""
    start, step = 0, first
    while start < n:
        yield slice(start, min(n, start + step))
        start, step = start + step, min(most, 2 * step)


def nearest_rows(qids: np.ndarray, queries: np.ndarray, pids: np.ndarray, points: np.ndarray, k: int, exclude_self: bool,
                 rows: int = 2048, columns: int = 512) -> pa.Table:
    """The k nearest points of each query, as rows of ``HIT_SCHEMA``.

    Points are visited by rising id, so a later one counts only if its rounded score is higher than the k-th so far.
    They are put in order and scaled ``columns`` at a time, so that no second copy of them is held.
    """
    order = np.argsort(pids, kind="stable")
    pids, p_length, q_length = pids[order], _lengths(points)[order], _lengths(queries)
    slack = 4 * (points.shape[1] + 8) * 2.0 ** -24  # more than single precision can be off
    few, found = 4 * k + 16, []
    scratch = np.empty(rows * columns, dtype=np.float32)
    for some in _ranges(len(qids) if len(pids) else 0, rows, rows):
        exact, ids = queries[some] / q_length[some, None], qids[some]
        unit = exact.astype(np.float32)
        n = len(ids)
        # Each query's best points so far: rounded score in millionths, position and score.
        key, position, score = np.full((n, k), _NONE), np.full((n, k), len(pids)), np.zeros((n, k))
        for part in _ranges(len(pids), 256, columns):
            least = ((key[:, -1] + 0.5) / 1e6 - slack).astype(np.float32)
            width = part.stop - part.start
            p_unit = (points[order[part]] / p_length[part, None]).astype(np.float32)
            near = np.matmul(unit, p_unit.T, out=scratch[:n * width].reshape(n, width)) >= least[:, None]
            full = np.zeros(0, dtype=np.int64)
            if np.count_nonzero(near) > few * n // 4:
                full = np.flatnonzero(np.count_nonzero(near, axis=1) > few)
                near[full] = False
            r, c = np.divmod(np.flatnonzero(near), width)
            value = np.empty(len(r))
            for pairs in _ranges(len(r), columns, 4 * columns):
                i, j = r[pairs], part.start + c[pairs]
                value[pairs] = np.einsum("ij,ij->i", exact[i], points[order[j]] / p_length[j, None])
            if len(full):  # many points are near these queries: score all points of this part
                scores = exact[full] @ (points[order[part]] / p_length[part, None]).T
                better = scores.max(axis=1) * 1e6 > key[full, -1] + 0.4  # others only have points that tie with their k-th
                full, scores = full[better], scores[better]
                ranks = np.rint(scores * 1e6) * width - np.arange(width)
                if exclude_self:
                    ranks[ids[full][:, None] == pids[part]] = -np.inf
                kk = min(k, width)
                best = np.argpartition(-ranks, kk - 1, axis=1)[:, :kk]
                r, c = np.concatenate([r, np.repeat(full, kk)]), np.concatenate([c, best.ravel()])
                value = np.concatenate([value, np.take_along_axis(scores, best, axis=1).ravel()])
            c = c + part.start
            if exclude_self:
                other = ids[r] != pids[c]
                r, c, value = r[other], c[other], value[other]
            if len(r):
                changed = np.unique(r)
                r = np.concatenate([r, np.repeat(changed, k)])
                c, value = np.concatenate([c, position[changed].ravel()]), np.concatenate([value, score[changed].ravel()])
                keys = np.concatenate([np.rint(value[:len(r) - k * len(changed)] * 1e6).astype(np.int64), key[changed].ravel()])
                ranked = np.lexsort((c, -keys, r))
                top = ranked[np.searchsorted(r[ranked], changed)[:, None] + np.arange(k)]
                key[changed], position[changed], score[changed] = keys[top], c[top], value[top]
        r, c = np.nonzero(key > _NONE)
        found.append((ids[r], pids[position[r, c]], score[r, c], key[r, c] / 1e6))
    columns_found = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], [], []]
    return pa.table([pa.array(x, type=t) for x, t in zip(columns_found, _HIT_TYPES.types, strict=True)], schema=_HIT_TYPES)


#: Below any score, in millionths.
_NONE = np.int64(-(10 ** 12))
_HIT_TYPES = pa.schema([("query_id", pa.int64()), ("point_id", pa.int64()), ("score", pa.float64()), ("_key", pa.float64())])


def _kernel(k: int, exclude_self: bool):
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        pids, matrix = vector_rows(points, "point_id")
        # The vectors of a batch are read in place; those of the whole table would be copied.
        batches = (pa.Table.from_batches([batch]) for batch in queries.to_batches())
        return pa.concat_tables([_HIT_TYPES.empty_table(), *(nearest_rows(*vector_rows(b, "query_id"), pids, matrix, k, exclude_self) for b in batches)])
    return run


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("_key").desc(), F.col("point_id").asc())
    return (hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "point_id", "score"))


def knn_exact(queries: DataFrame, points: DataFrame, k: int, exclude_self: bool = False,
              block_rows: int = 32768, query_id: str = "query_id", point_id: str = "point_id",
              vector: str = "vector", n_queries: int | None = None) -> DataFrame:
    """Top k points for every query: (query_id, rank, point_id, score).

    Up to ``block_rows`` queries go to all tasks, and each task scores the points it reads against them. More queries are
    compared with the points block by block. ``n_queries``, where known, saves counting them; the queries are then computed
    once.
    """
    ship_package(queries.sparkSession)
    q = queries.select(F.col(query_id).cast("bigint").alias("query_id"), F.col(vector).alias("vector"))
    p = points.select(F.col(point_id).cast("bigint").alias("point_id"), F.col(vector).alias("vector"))
    n = q.count() if n_queries is None else n_queries
    if n > block_rows:
        return rank_hits(_compare_blocks(q, n, p, k, exclude_self, 4 * block_rows), k)
    return rank_hits(p.mapInArrow(_search(*vector_rows(q.toArrow(), "query_id"), k, exclude_self), HIT_SCHEMA), k)


def _compare_blocks(q: DataFrame, n_queries: int, p: DataFrame, k: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """Each query's k best points of every block of about ``block_rows`` points, a task for each pair of blocks.

    Both sides are cut finer where there would be fewer pairs than the cluster can work on.
    """
    least = math.ceil(math.sqrt(6 * q.sparkSession.sparkContext.defaultParallelism))
    q_blocks, p_blocks = (max(least, math.ceil(n / block_rows)) for n in (n_queries, p.count()))

    def dealt(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        # More partitions than pairs, so that few hold two of them.
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own), copies).repartition(4 * q_blocks * p_blocks, "_q", "_p")

    left, right = dealt(q, "query_id", "_q", q_blocks, "_p", p_blocks), dealt(p, "point_id", "_p", p_blocks, "_q", q_blocks)
    return left.groupBy("_q", "_p").cogroup(right.groupBy("_q", "_p")).applyInArrow(_kernel(k, exclude_self), HIT_SCHEMA)


def _search(ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool):
    """A task's part of a search: the k best of its points for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            found = nearest_rows(ids, queries, *vector_rows(pa.Table.from_batches([batch]), "point_id"), k, exclude_self).to_pandas()
            best = found if best is None else best_hits([best, found], k)
        if best is not None:
            yield pa.RecordBatch.from_pandas(best, schema=_HIT_TYPES, preserve_index=False)

    return run


def best_hits(hits: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The k best of several lists of hits for each query."""
    ranked = pd.concat(hits, ignore_index=True).sort_values(["query_id", "_key", "point_id"], ascending=[True, False, True])
    return ranked.groupby("query_id", sort=False).head(k)


def joined_batches(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Batches put together until they have ``rows`` rows."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def unit_vectors(points: DataFrame) -> DataFrame:
    """Each ``vector`` scaled to length 1, as the ``features`` that MLlib reads."""
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    given = points.select(array_to_vector("vector").alias("given"))
    return Normalizer(inputCol="given", outputCol="features").transform(given).select("features")


def knn_ivf(queries: DataFrame, points: DataFrame, k: int, exclude_self: bool = False,
            clusters: int | None = None, nprobe: int = 6, block_rows: int = 16384, seed: int = 7,
            train_rows: int = 200_000) -> DataFrame:
    """Approximate top k via KMeans cells; queries short of k candidates fall back to exact search.

    Input columns: queries (query_id, vector), points (point_id, vector).
    """
    from pyspark.ml.clustering import KMeans

    ship_package(queries.sparkSession)
    p = points.select(F.col("point_id").cast("bigint").alias("point_id"), F.col("vector").alias("vector"))
    q = queries.select(F.col("query_id").cast("bigint").alias("query_id"), F.col("vector").alias("vector"))
    n_p = p.count()
    if clusters is None:
        clusters = max(1, int(round(math.sqrt(n_p) / 2)))
    usable_points = p.where(F.exists("vector", lambda x: x != 0))
    # Cell centres are learnt from a bounded sample (every point is still assigned and searched);
    # the sample only shapes the cells, never which rows are answered.
    fraction = min(1.0, train_rows / max(n_p, 1))
    train = usable_points.sample(fraction=fraction, seed=seed) if fraction < 1.0 else usable_points
    model = KMeans(k=clusters, seed=seed, maxIter=10, initSteps=2).fit(unit_vectors(train))
    centers = np.vstack([c / (np.linalg.norm(c) or 1.0) for c in model.clusterCenters()])
    probe = min(nprobe, len(centers))

    def nearest(m: int):
        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def assign(vectors: pd.Series) -> pd.Series:
            cells = []
            for part in _ranges(len(vectors), 1024, 1024):
                mat, _ = _unit_rows(vectors.iloc[part].tolist())
                cells += np.argsort(-(mat @ centers.T), axis=1)[:, :m].tolist()
            return pd.Series(cells, dtype=object)
        return assign

    p_cells = p.select("*", F.element_at(nearest(1)("vector"), 1).cast("int").alias("_cell"))
    q_cells = q.select("*", F.explode(nearest(probe)("vector")).alias("_cell"))

    def blocks(cells: DataFrame, name: str) -> DataFrame:
        return cells.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    # A cell may hold any number of points and be near any number of queries: both are cut into blocks.
    sizes = blocks(p_cells, "_np").join(blocks(q_cells, "_nq"), "_cell")

    def dealt(cells: DataFrame, key: str, own: str, blocks: str, other: str, others: str) -> DataFrame:
        return cells.join(F.broadcast(sizes), "_cell").select(key, "vector", "_cell", F.pmod(F.xxhash64(key), F.col(blocks)).cast("int").alias(own),
                                                 F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    keys = ["_cell", "_q", "_p"]
    hits = (dealt(q_cells, "query_id", "_q", "_nq", "_p", "_np").groupBy(*keys)
            .cogroup(dealt(p_cells, "point_id", "_p", "_np", "_q", "_nq").groupBy(*keys))
            .applyInArrow(_kernel(k, exclude_self), HIT_SCHEMA)).dropDuplicates(["query_id", "point_id"])
    ranked = rank_hits(hits, k)
    usable = usable_points.count()
    want = min(k, usable - 1 if exclude_self else usable)
    complete_ids = (ranked.groupBy("query_id").agg(F.count(F.lit(1)).alias("_got"))
                    .where(F.col("_got") >= want).select("query_id"))
    short = q.join(complete_ids, "query_id", "left_anti")
    exact = knn_exact(short, p, k, exclude_self)
    return ranked.join(complete_ids, "query_id", "left_semi").unionByName(exact)
