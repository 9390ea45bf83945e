"""Whitening against numpy's eigenvectors and exact integer arithmetic."""

import numpy as np
import pytest

from lakeinsight.llm.whitening import fit_whitening, leading_components, scaled_vectors, whitened_rows

SCHEMA = "vec_id long, embedding array<float>, x string, component int"  # the last two clash with names used inside


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_the_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(1, 0.2, 40) + 0.3).astype(np.float32).tolist()
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39]
    rows = table(spark, vectors + vectors[:50] + [vectors[0]] * 30 + odd)
    scaled = scaled_vectors(rows.repartition(7))
    found = whitened_rows(scaled, fit_whitening(scaled)).collect()
    x = np.floor(256 * np.array(vectors, dtype=float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(found) == 480 * 4 and {r.id for r in found} == set(range(480))
    got = np.zeros((480, 4))
    for r in found:
        got[r.id, r.component - 1] = r.whitened
        assert r.n == 400 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        if r.id < 400:
            assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.id], fit.sum(axis=0), strict=True))
    sign = np.sign((got[:400] * want).sum(axis=0))
    np.testing.assert_allclose(got[:400] * sign, want, atol=1e-9)


def test_close_and_equal_eigenvalues():
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.standard_normal((100, 100)))[0]
    values = np.concatenate([[50.0, 49.9, 49.8, 49.7], np.linspace(49, 1, 96)])
    found = leading_components(lambda y: (q * values) @ (q.T @ y), 100, 4)
    np.testing.assert_allclose(np.abs(found.vectors.T @ q[:, :4]), np.eye(4), atol=1e-10)
    equal = leading_components(lambda y: 3.0 * y, 100, 4)
    np.testing.assert_allclose(equal.values, 3.0)


def test_vectors_without_variance_and_huge_ones(spark):
    same = scaled_vectors(table(spark, [[1.0, 2.0]] * 3))
    assert whitened_rows(same, fit_whitening(same)).count() == 0
    line = scaled_vectors(table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0e15, 6.0e15]]))
    rows = whitened_rows(line, fit_whitening(line)).collect()
    assert {r.component for r in rows} == {1} and all(r.deviation is None for r in rows)
    none = scaled_vectors(table(spark, [None]))
    assert whitened_rows(none, fit_whitening(none)).count() == 0
