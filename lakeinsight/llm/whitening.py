"""Whiten embeddings by their leading principal components, found by Chebyshev-filtered subspace iteration.

The covariance matrix V is never formed. Each pass over the stored vectors multiplies it with a thin matrix Q: a
task centres its vectors x and adds up ``(x - mean) (x - mean)^T Q``, and Spark sums the tasks' matrices row by row. A
polynomial in V that is small between the bounds of the unwanted eigenvalues, built by the Chebyshev recurrence, turns Q
towards the wanted ones. After each such filter, QR and Rayleigh-Ritz give components with error bounds, until
these certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored

Apply = Callable[[np.ndarray], np.ndarray]


class Components(NamedTuple):
    """Eigenvectors (columns) by falling eigenvalue, and the bound of each one's error."""

    values: np.ndarray
    vectors: np.ndarray
    errors: np.ndarray


def lower_bound(apply: Apply, dims: int, rng: np.random.Generator, steps: int = 10) -> float:
    """A lower bound of the eigenvalues of a positive operator, from a few Lanczos steps."""
    basis, alpha, beta = [np.linalg.qr(rng.standard_normal((dims, 1)))[0]], [], []
    for _ in range(min(steps, dims)):
        w = apply(basis[-1])
        alpha.append(float((basis[-1] * w).sum()))
        q = np.hstack(basis)
        w -= q @ (q.T @ w)
        w -= q @ (q.T @ w)
        beta.append(float(np.linalg.norm(w)))
        if beta[-1] <= 1e-12 * max(alpha):
            break
        basis.append(w / beta[-1])
    return max(0.0, float(np.linalg.eigvalsh(np.diag(alpha) + np.diag(beta[:len(alpha) - 1], 1) + np.diag(beta[:len(alpha) - 1], -1))[0]) - beta[-1])


def chebyshev_filter(apply: Apply, q: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A polynomial of the operator times ``q`` that damps all eigenvalues from ``low`` to ``high``; near 1 at ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    scale = first = half / (top - centre)
    last, now = q, (apply(q) - centre * q) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        last, now = now, (apply(now) - centre * now) * (2 * following / half) - scale * following * last
        scale = following
    return now


def leading_components(apply: Apply, dims: int, k: int, spare: int = 28, degree: int = 8, cycles: int = 60,
                       close: float = 1e-12, seed: int = 7) -> Components:
    """The ``k`` leading eigenvectors of a positive operator on ``dims`` dimensions, as exact as double precision allows.

    The subspace has ``spare`` dimensions more than wanted. Iteration ends when the residuals certify every component
    to ``close``, or when rounding keeps them from falling further, as between equal eigenvalues.
    """
    rng = np.random.default_rng(seed)
    size = min(dims, k + spare)
    q = np.linalg.qr(rng.standard_normal((dims, size)))[0]
    low, before = None, np.inf
    for _ in range(cycles):
        vq = apply(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * values, axis=0)[:k]
        gaps = np.abs(values[:, None] - values[None, :k] + np.diag(np.full(size, np.inf))[:, :k]).min(axis=0) if size > 1 else np.full(k, np.inf)
        errors = residual / np.maximum(gaps, np.finfo(float).tiny)
        worst = residual.max()
        if size == dims or errors.max() <= close or (worst <= 1e-11 * values[0] and worst > before / 2):
            break
        before = worst
        low = lower_bound(apply, dims, rng) if low is None else low
        high = max(values[-1], low * (1 + 1e-9) + 1e-300)
        q = np.linalg.qr(chebyshev_filter(apply, q, low, high, max(values[0], high * (1 + 1e-9)), degree))[0]
    q = q[:, :k] * np.where(q[np.abs(q[:, :k]).argmax(axis=0), np.arange(min(k, size))] < 0, -1, 1)
    return Components(np.maximum(values[:k], 0), q, errors)


class Whitening(NamedTuple):
    """What whitening needs: the number of vectors fitted, their exact sums per dimension, and the components.

    ``explained`` is each component's share of the whole variance, ``identity_error`` the largest entry by which the
    covariance of the whitened vectors differs from the identity matrix.
    """

    n: int
    sums: list[int]
    components: Components
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of an Arrow batch as a matrix of long integers."""
    return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, mean: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over tasks of ``part(centred vectors)``, a matrix whose size does not depend on their number."""
    size = part(np.zeros((1, len(mean)))).shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(_rows(batch) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size[0])), *map(pa.array, total.T)], names=names)

    names = ["row", *(f"c{i}" for i in range(size[1]))]
    sums = vectors.mapInArrow(add, ", ".join(f"{n} {'double' if n != 'row' else 'long'}" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names[1:]))
    out = np.zeros(size)
    for row in sums.collect():
        out[row["row"]] = row[1:]
    return out


def _exact_sums(vectors: DataFrame, dims: int) -> list[int]:
    """The sum of each dimension, added up in integers without a limit."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch)  # halves of 32 bits cannot overflow in a batch
                total += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))], names=["row", "total"])

    found = vectors.mapInArrow(add, "row long, total decimal(38,0)").groupBy("row").agg(F.sum("total").alias("total")).collect()
    return [int(r["total"]) for r in sorted(found, key=lambda r: r["row"])]


def scaled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, x) with ``x`` the components ``floor(scale * c)``; vectors that are null, empty or not finite throughout are left out."""
    c = F.transform(vector_col, lambda v: v.cast("double"))
    fine = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where((F.size(vector_col) > 0) & fine).select(F.col(id_col).alias("id"), F.transform(c, lambda v: F.floor(v * scale)).alias("x"))


def fit_whitening(vectors: DataFrame, k: int = 4) -> Whitening | None:
    """Fit the ``k`` leading components of the distinct vectors in column ``x`` (array of long), each counted once.

    All vectors must have one length. Components without variance are left out. An empty table gives None.
    """
    python_ready(vectors.sparkSession)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    dims = distinct.select(F.size("x")).first()[0]
    sums = _exact_sums(distinct, dims)
    mean = np.array([s / n for s in sums])
    trace = _summed(distinct, mean, lambda z: (z * z).sum(axis=0)[:, None]).sum() / n
    found = leading_components(lambda q: _summed(distinct, mean, lambda z: z.T @ (z @ q)) / n, dims, k)
    some = int((found.values > 1e-12 * trace).sum())
    found = Components(found.values[:some], found.vectors[:, :some], found.errors[:some])
    turn = found.vectors / np.sqrt(found.values)
    error = _summed(distinct, mean, lambda z: (z @ turn).T @ (z @ turn)) / n - np.eye(some) if some else np.zeros((1, 1))
    return Whitening(n, sums, found, found.values / (trace or 1.0), float(np.abs(error).max()))


def whitened(vector: Column, model: Whitening) -> Column:
    """The centred vector's coordinates on the components, each with variance 1, as an array of double."""
    mean, turn = model.mean, model.components.vectors / np.sqrt(model.components.values)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ turn) if len(vectors) else [], dtype=object)

    return project(vector)


def deviation(vector: Column, model: Whitening) -> Column:
    """The exact squared distance from the mean, times ``n`` squared; null where it does not fit a long integer."""
    whole = "decimal(38,0)"
    sums = F.array(*(F.lit(str(s)).cast(whole) for s in model.sums))
    away = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x.cast(whole), F.lit(model.n).cast("decimal(19,0)")), s).cast(whole))
    return F.aggregate(away, F.lit(0).cast(whole), lambda total, y: F.try_add(total, F.try_multiply(y, y)).cast(whole)).try_cast("long")


def whitened_rows(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), a row per vector and component, numbered from 1."""
    if model is None or not len(model.explained):
        return vectors.where("false").select("id", *(F.lit(0).cast(t).alias(c) for c, t in (("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                                                                                                  ("explained", "double"), ("identity_error", "double"))))
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    found = vectors.select("id", deviation(F.col("x"), model).alias("deviation"), F.posexplode(whitened(F.col("x"), model)).alias("at", "whitened"))
    return found.select("id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
