"""Vector collection rules and nearest-neighbour joins against brute force."""

import datetime as dt
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeinsight.operators import knn, vectors
from lakeinsight.operators.vectors import CollectionMismatch, Manifest

M = Manifest("m1", 4, "cosine")
T0 = dt.datetime(2025, 1, 1)


def _points(spark, rows):
    data = [(pid, doc, ch, 0, vec, (f"text {pid}", None, None, None, None, None), model, T0 + dt.timedelta(minutes=t), None)
            for pid, doc, ch, vec, model, t in rows]
    return spark.createDataFrame(data, vectors.POINT_SCHEMA)


def test_upsert_latest_write_wins_and_is_idempotent(spark, tmp_dir):
    writes = _points(spark, [(1, 1, 0, [1.0, 0.0, 0.0, 0.0], "m1", 0), (2, 1, 0, [0.0, 1.0, 0.0, 0.0], "m1", 5),
                             (3, 1, 1, [0.0, 0.0, 1.0, 0.0], "m1", 1), (4, 1, 1, [0.0, 0.0, 1.0, 0.0], "m1", 1)])
    first = sorted(vectors.index_upsert(spark, tmp_dir, writes, M).collect())
    assert [(r.chunk_index, r.point_id) for r in first] == [(0, 2), (1, 4)]
    again = sorted(vectors.index_upsert(spark, tmp_dir, writes.orderBy("point_id"), M).collect())
    assert again == first


def test_open_collection_creates_empty_and_refuses_mismatch(spark, tmp_dir):
    row = vectors.open_collection(spark, tmp_dir, M).first()
    assert (row.points, row.valid_points, row.dimension) == (0, 0, 4)
    with pytest.raises(CollectionMismatch):
        vectors.open_collection(spark, tmp_dir, Manifest("m1", 8))


def test_invalid_winner_hides_chunk(spark):
    pts = _points(spark, [(1, 1, 0, [1.0, 0.0, 0.0, 0.0], "m1", 0), (2, 1, 0, [0.0, 0.0, 0.0, 0.0], "m1", 5),
                          (3, 2, 0, [1.0, 1.0], "m1", 0), (4, 3, 0, [1.0, 0.0, 0.0, 1.0], "other", 0),
                          (5, 4, 0, [0.5, 0.5, 0.0, 0.0], "m1", 0)])
    assert [r.point_id for r in vectors.current_valid_points(pts, M).collect()] == [5]


def _brute(ids, mat, qids, qmat, k, exclude_self):
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    qunit = qmat / np.linalg.norm(qmat, axis=1, keepdims=True)
    out = []
    for qi, q in zip(qids, qunit):
        scores = unit @ q
        cand = [(-round(float(s), 6), int(i), float(s)) for i, s in zip(ids, scores) if not (exclude_self and i == qi)]
        cand.sort()
        out += [(int(qi), r + 1, c[1]) for r, c in enumerate(cand[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_exact_knn_matches_brute_force_with_ties(spark, block_rows):
    rng = np.random.default_rng(3)
    mat = rng.normal(size=(60, 5))
    mat[10] = mat[11]  # equal vectors tie
    mat[20] = mat[21] * 2.0  # same direction, equal score
    ids = np.arange(100, 160)
    df = spark.createDataFrame([(int(i), v.astype(np.float32).tolist()) for i, v in zip(ids, mat)],
                               "point_id bigint, vector array<float>")
    q = df.withColumnRenamed("point_id", "query_id")
    got = sorted((r.query_id, r.rank, r.point_id) for r in knn.knn_exact(q, df, 4, True, block_rows).collect())
    mat32 = mat.astype(np.float32).astype(np.float64)
    assert got == _brute(ids, mat32, ids, mat32, 4, True)


def test_many_queries_do_not_pass_through_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(4)
    mat, ids = rng.normal(size=(50, 6)).astype(np.float32), np.arange(50)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, mat)], "point_id bigint, vector array<float>")

    def refuse(*_):
        raise AssertionError("the queries were collected")

    with monkeypatch.context() as patched:
        for method in ("toPandas", "toArrow"):
            patched.setattr(type(df), method, refuse)
        found = knn.knn_exact(df.withColumnRenamed("point_id", "query_id"), df, 3, True, 20)
    mat = mat.astype(np.float64)
    assert sorted((r.query_id, r.rank, r.point_id) for r in found.collect()) == _brute(ids, mat, ids, mat, 3, True)


@pytest.mark.parametrize("distinct", [3, 200, 3000])
def test_nearest_rows_orders_ties_by_id_in_large_groups_of_copies(distinct):
    rng = np.random.default_rng(6)
    mat = rng.normal(size=(distinct, 12)).astype(np.float32)[rng.integers(0, distinct, 3000)]
    ids = rng.permutation(3000)
    found = knn.nearest_rows(ids[:300], mat[:300], ids, mat, 4, True).to_pandas()
    found["rank"] = found.sort_values(["_key", "point_id"], ascending=[False, True]).groupby("query_id").cumcount() + 1
    exact = mat.astype(np.float64)
    assert sorted(zip(found["query_id"], found["rank"], found["point_id"])) == _brute(ids, exact, ids[:300], exact[:300], 4, True)


def _vector_table(name, ids, mat, batch_rows):
    batches = []
    for start in range(0, len(ids), batch_rows):
        part = mat[start:start + batch_rows]
        vector = pa.ListArray.from_arrays(pa.array(np.arange(0, part.size + 1, part.shape[1]), pa.int32()), part.ravel())
        batches.append(pa.record_batch({name: pa.array(ids[start:start + batch_rows]), "vector": vector}))
    return pa.Table.from_batches(batches)


def test_comparing_blocks_holds_one_copy_of_the_points():
    rng = np.random.default_rng(8)
    mat = rng.normal(size=(60_000, 128)).astype(np.float32)
    ids = rng.permutation(len(mat))
    queries, points = _vector_table("query_id", ids[:200], mat[:200], 70), _vector_table("point_id", ids, mat, 10_000)
    tracemalloc.start()
    try:
        found = knn._kernel(2, True)(queries, points).to_pandas()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.6 * mat.nbytes
    assert found.groupby("query_id").size().tolist() == [2] * 200
    some = found[found["query_id"].isin(ids[68:72])].sort_values(["query_id", "_key", "point_id"], ascending=[True, False, True])
    exact = mat.astype(np.float64)
    want = _brute(ids, exact, ids[68:72], exact[68:72], 2, True)
    assert list(zip(some["query_id"], some["point_id"])) == [(q, p) for q, _, p in want]


def test_k_above_index_size_and_zero_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.5, 0.5])], "point_id bigint, vector array<float>")
    q = spark.createDataFrame([(9, [1.0, 0.0]), (8, [0.0, 0.0])], "query_id bigint, vector array<float>")
    got = sorted((r.query_id, r.rank, r.point_id) for r in knn.knn_exact(q, df, 5).collect())
    assert got == [(9, 1, 1), (9, 2, 3)]


def test_vectors_are_scaled_in_proportion_to_their_length(spark):
    vector = F.transform(F.sequence(F.lit(1), F.lit(8192)), lambda i: (i + F.col("id")).cast("double"))
    rows = spark.range(0, 200, 1, 4).select(vector.alias("vector"))
    started = time.perf_counter()
    features = [r.features.toArray() for r in knn.unit_vectors(rows).collect()]
    assert time.perf_counter() - started < 20  # seconds; where each entry adds up the whole vector, it takes minutes
    assert len(features) == 200 and np.allclose(np.linalg.norm(features, axis=1), 1)


def test_approximate_knn_recall(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(8, 16))
    mat = np.vstack([centers[i % 8] + 0.3 * rng.normal(size=16) for i in range(400)])
    df = spark.createDataFrame([(i, v.astype(np.float32).tolist()) for i, v in enumerate(mat)],
                               "point_id bigint, vector array<float>")
    q = df.withColumnRenamed("point_id", "query_id")
    exact = {(r.query_id, r.point_id) for r in knn.knn_exact(q, df, 4, True).collect()}
    approx = knn.knn_ivf(q, df, 4, True).collect()
    assert len(approx) == len(exact)
    recall = len(exact & {(r.query_id, r.point_id) for r in approx}) / len(exact)
    assert recall >= 0.9


def test_vector_oracles(spark, sf001):
    from lakeinsight.sources.tables import read_table
    from tests.oracle import assert_same
    pts = read_table(spark, sf001, "chunk_vectors")
    m = Manifest()
    assert_same(vectors.similarity_topk(pts, m), vectors.SIMILARITY_TOPK_SQL, sf001)
    assert_same(vectors.stuff_context(vectors.similarity_topk(pts, m), pts), vectors.STUFF_CONTEXT_SQL, sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_oracle(spark, data_root, tmp_dir, folder):
    import os

    from lakeinsight.sources.tables import table_path
    from tests.oracle import assert_same
    data_dir = os.path.join(data_root, folder)
    vectors.attach(spark, tmp_dir, table_path(data_dir, "chunk_vectors"), Manifest())
    assert_same(vectors.compact_collection(spark, tmp_dir, Manifest()), vectors.COMPACT_COLLECTION_SQL, data_dir)


def test_compaction_keeps_exactly_the_current_valid_points(spark, tmp_dir):
    base = _points(spark, [(1, 1, 0, [1.0, 0.0, 0.0, 0.0], "m1", 0), (2, 1, 1, [0.0, 1.0, 0.0, 0.0], "m1", 0),
                           (3, 2, 0, [0.0, 0.0, 1.0, 0.0], "m1", 0)])
    vectors.replace_points(spark, tmp_dir, base, M)
    # Later writes: chunk (1, 0) re-indexed, chunk (2, 0) replaced by a zero vector, a new chunk (3, 0).
    vectors.append_points(spark, tmp_dir, _points(spark, [(4, 1, 0, [0.5, 0.5, 0.0, 0.0], "m1", 5),
                                                          (5, 2, 0, [0.0, 0.0, 0.0, 0.0], "m1", 5)]), M)
    vectors.append_points(spark, tmp_dir, _points(spark, [(6, 3, 0, [0.0, 0.0, 0.0, 1.0], "m1", 6)]), M)
    before = {r.point_id for r in vectors.current_valid_points(vectors.read_points(spark, tmp_dir), M).collect()}
    report = vectors.compact_collection(spark, tmp_dir, M).first()
    assert tuple(report) == (3, 6, 3, 2, 1, 1)
    after = vectors.read_points(spark, tmp_dir)
    assert {r.point_id for r in after.collect()} == before == {2, 4, 6}
    assert vectors.open_collection(spark, tmp_dir, M).first().valid_points == 3
    again = vectors.compact_collection(spark, tmp_dir, M).first()
    assert tuple(again) == (1, 3, 3, 0, 0, 1)
    with pytest.raises(CollectionMismatch):
        vectors.compact_collection(spark, tmp_dir, Manifest("m2", 4))
