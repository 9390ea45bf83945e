"""The vector collection: points with a manifest of model, dimension and metric.

A collection is a versioned table (``lakeinsight.sources.versioned``); the
manifest is stored with the pointer. A version is a list of Parquet paths, so
an append adds a path without rewriting existing points, while an upsert or a
re-index writes a new single-path version and then switches to it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeinsight.operators import knn
from lakeinsight.operators.models import embed_column, materialize
from lakeinsight.sources import versioned

PAYLOAD_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("document_type", T.StringType()),
])

POINT_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("start_index", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("payload", PAYLOAD_TYPE),
    T.StructField("model", T.StringType()),
    T.StructField("indexed_at", T.TimestampNTZType()),
    T.StructField("revision", T.IntegerType()),
])
POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]


@dataclass(frozen=True)
class Manifest:
    model: str = "embed-large-v1"
    dimension: int = 128
    metric: str = "cosine"

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Manifest":
        return Manifest(**json.loads(text))


class CollectionMismatch(ValueError):
    """Opening a collection with another model or dimension than it was built with."""


def _paths(pointer: dict) -> list[str]:
    return json.loads(pointer["path"])


def _point(spark: SparkSession, root: str, paths: list[str], manifest: Manifest) -> None:
    versioned.point_to(spark, root, json.dumps(paths), manifest.to_json())


def attach(spark: SparkSession, root: str, points_path: str, manifest: Manifest) -> None:
    """Register an existing point dataset as the collection's current version, without copying."""
    _point(spark, root, [points_path], manifest)


def manifest_of(spark: SparkSession, root: str) -> Manifest | None:
    pointer = versioned.read_pointer(spark, root)
    return None if pointer is None else Manifest.from_json(pointer["meta"])


def read_points(spark: SparkSession, root: str) -> DataFrame | None:
    """All stored points (duplicates included), or None when the collection does not exist."""
    pointer = versioned.read_pointer(spark, root)
    if pointer is None:
        return None
    paths = _paths(pointer)
    if not paths:
        return spark.createDataFrame([], POINT_SCHEMA)
    return spark.read.schema(POINT_SCHEMA).parquet(*paths)


def conform_points(points: DataFrame) -> DataFrame:
    """Select the point columns in schema order; missing columns and payload fields become null."""
    have = set(points.columns)
    payload_fields = (set(points.schema["payload"].dataType.fieldNames()) if "payload" in have else set())
    cols = []
    for f in POINT_SCHEMA.fields:
        if f.name == "payload":
            cols.append(F.struct(*[
                (F.col(f"payload.{p.name}") if p.name in payload_fields else F.lit(None)).cast(p.dataType).alias(p.name)
                for p in PAYLOAD_TYPE.fields]).alias("payload"))
        elif f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return points.select(*cols)


def replace_points(spark: SparkSession, root: str, points: DataFrame, manifest: Manifest) -> None:
    """Write the points as a new version, then switch the collection to it."""
    path = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"
    conform_points(points).write.mode("errorifexists").parquet(path)
    _point(spark, root, [path], manifest)


def append_points(spark: SparkSession, root: str, points: DataFrame, manifest: Manifest) -> None:
    """Add a new file set to the current version; existing files are not touched."""
    pointer = versioned.read_pointer(spark, root)
    paths = _paths(pointer) if pointer else []
    path = f"{root.rstrip('/')}/appends/{uuid.uuid4().hex}"
    conform_points(points).write.mode("errorifexists").parquet(path)
    _point(spark, root, paths + [path], manifest)


def read_bucket_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Per-bucket folders of a bucketed collection (empty for an unbucketed one)."""
    pointer = versioned.read_pointer(spark, root)
    if pointer is None:
        return {}
    out = {}
    for path in _paths(pointer):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("bucket="):
            out[int(name.split("=", 1)[1])] = path
    return out


def replace_buckets(spark: SparkSession, root: str, points: DataFrame, touched: list[int], buckets: int,
                    manifest: Manifest) -> None:
    """Copy-on-write per doc-id bucket: write new folders for the touched buckets only, then switch.

    ``points`` must hold the complete new content of the touched buckets; the
    other buckets keep their folders, so a batch costs the size of the buckets
    it touches, not of the collection.
    """
    current = read_bucket_paths(spark, root)
    path = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"
    bucketed = conform_points(points).withColumn("bucket", doc_bucket(F.col("doc_id"), buckets))
    bucketed.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
    # A touched bucket left with no points gets no folder; the bucket ids are bounded by ``buckets``.
    with_bucket = T.StructType([*POINT_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
    written = spark.read.schema(with_bucket).parquet(path).select("bucket").distinct().collect() if touched else []
    new_paths = {r.bucket: f"{path}/bucket={r.bucket}" for r in written}
    paths = {**{b: p for b, p in current.items() if b not in touched}, **new_paths}
    _point(spark, root, [p for _, p in sorted(paths.items())], manifest)


def ensure_bucketed(spark: SparkSession, root: str, buckets: int, manifest: Manifest) -> None:
    """Write the whole collection in buckets if any of its files are not, as after a compaction or an append."""
    pointer = versioned.read_pointer(spark, root)
    if pointer and len(read_bucket_paths(spark, root)) < len(_paths(pointer)):
        replace_buckets(spark, root, read_points(spark, root), list(range(buckets)), buckets, manifest)


def doc_bucket(doc_id, buckets: int):
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def open_collection(spark: SparkSession, root: str, manifest: Manifest) -> DataFrame:
    """Open (or create empty) and report model, dimension, metric, points and valid points."""
    stored = manifest_of(spark, root)
    if stored is None:
        _point(spark, root, [], manifest)
        stored = manifest
    elif stored.model != manifest.model or stored.dimension != manifest.dimension:
        raise CollectionMismatch(
            f"collection holds {stored.model}/{stored.dimension}, asked for {manifest.model}/{manifest.dimension}")
    points = read_points(spark, root)
    valid = valid_flag(stored)
    counts = points.agg(F.count(F.lit(1)).alias("points"), F.count_if(valid).alias("valid_points"))
    return counts.select(F.lit(stored.model).alias("model"), F.lit(stored.dimension).alias("dimension"),
                         F.lit(stored.metric).alias("metric"), "points", "valid_points")


def valid_flag(manifest: Manifest):
    v = F.col("vector")
    return (F.coalesce(F.size(v) == manifest.dimension, F.lit(False))
            & F.coalesce(F.col("model") == manifest.model, F.lit(False))
            & F.coalesce(F.exists(v, lambda x: x != 0), F.lit(False)))


def upsert_winners(points: DataFrame) -> DataFrame:
    """The winning write per (doc_id, chunk_index): latest indexed_at, then larger point_id.

    ``max_by`` combines map-side, so re-index duplicates collapse before the shuffle;
    the result does not depend on the order or batching of the writes.
    """
    row = F.struct(*[F.col(c) for c in points.columns])
    order = F.struct(F.col("indexed_at"), F.col("point_id"))
    return points.groupBy("doc_id", "chunk_index").agg(F.max_by(row, order).alias("w")).select("w.*")


def current_valid_points(points: DataFrame, manifest: Manifest) -> DataFrame:
    """Winning writes whose vector is usable; an invalid winner hides the chunk (no fallback)."""
    return upsert_winners(points).where(valid_flag(manifest))


def index_upsert(spark: SparkSession, root: str, writes: DataFrame, manifest: Manifest) -> DataFrame:
    """Apply point writes as an upsert keyed by (doc_id, chunk_index); write a new version, then switch."""
    existing = read_points(spark, root)
    writes = conform_points(writes)
    combined = writes if existing is None else existing.unionByName(writes)
    replace_points(spark, root, upsert_winners(combined), manifest)
    return read_points(spark, root).select("doc_id", "chunk_index", "point_id", "start_index", "model",
                                           "indexed_at")


INDEX_UPSERT_SQL = """
SELECT doc_id, chunk_index, point_id, start_index, model, indexed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_index ORDER BY indexed_at DESC, point_id DESC) AS rn
  FROM chunk_vectors) WHERE rn = 1
"""

QUALITY_RULES = ["wrong_dimension", "wrong_model", "zero_vector", "superseded", "orphan_document", "null_text"]


def _flagged(points: DataFrame, guides: DataFrame, manifest: Manifest) -> DataFrame:
    w = Window.partitionBy("doc_id", "chunk_index").orderBy(F.col("indexed_at").desc(), F.col("point_id").desc())
    known = guides.select(F.col("doc_id").alias("_known")).distinct()
    v = F.col("vector")
    flagged = (points.withColumn("_rn", F.row_number().over(w))
               .join(known, F.col("doc_id") == F.col("_known"), "left"))
    return flagged.select(
        *points.columns,
        F.coalesce(F.size(v) != manifest.dimension, F.lit(True)).alias("wrong_dimension"),
        F.coalesce(F.col("model") != manifest.model, F.lit(True)).alias("wrong_model"),
        F.coalesce(F.forall(v, lambda x: x == 0), F.lit(False)).alias("zero_vector"),
        (F.col("_rn") > 1).alias("superseded"),
        F.col("_known").isNull().alias("orphan_document"),
        F.col("payload.text").isNull().alias("null_text"))


def vector_quality_check(points: DataFrame, guides: DataFrame, manifest: Manifest, quarantine_path: str) -> DataFrame:
    flagged = _flagged(points, guides, manifest)
    bad = F.col("wrong_dimension") | F.col("wrong_model") | F.col("zero_vector")
    flagged.where(bad).write.mode("overwrite").parquet(quarantine_path)
    totals = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in QUALITY_RULES])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("points")) for r in QUALITY_RULES
    ])).alias("r")).select("r.*")


VECTOR_QUALITY_SQL = """
WITH f AS (
  SELECT c.*,
    coalesce(len(vector) <> 128, true) AS wrong_dimension,
    coalesce(model <> 'embed-large-v1', true) AS wrong_model,
    coalesce(list_bool_and(list_transform(vector, lambda x: x = 0)), false) AS zero_vector,
    row_number() OVER (PARTITION BY doc_id, chunk_index ORDER BY indexed_at DESC, point_id DESC) > 1 AS superseded,
    doc_id NOT IN (SELECT doc_id FROM guides) AS orphan_document,
    payload.text IS NULL AS null_text
  FROM chunk_vectors c)
SELECT 'wrong_dimension' AS rule, CAST(count_if(wrong_dimension) AS BIGINT) AS points FROM f
UNION ALL SELECT 'wrong_model', CAST(count_if(wrong_model) AS BIGINT) FROM f
UNION ALL SELECT 'zero_vector', CAST(count_if(zero_vector) AS BIGINT) FROM f
UNION ALL SELECT 'superseded', CAST(count_if(superseded) AS BIGINT) FROM f
UNION ALL SELECT 'orphan_document', CAST(count_if(orphan_document) AS BIGINT) FROM f
UNION ALL SELECT 'null_text', CAST(count_if(null_text) AS BIGINT) FROM f
"""

OPEN_COLLECTION_SQL = """
SELECT 'embed-large-v1' AS model, 128 AS dimension, 'cosine' AS metric, count(*) AS points,
  CAST(count_if(len(vector) = 128 AND model = 'embed-large-v1' AND list_bool_or(list_transform(vector, lambda x: x <> 0))) AS BIGINT) AS valid_points
FROM chunk_vectors
"""


COMPACTION_SCHEMA = ("file_sets_before int, points_before bigint, points_after bigint, superseded_removed bigint, "
                     "invalid_removed bigint, file_sets_after int")


def compact_collection(spark: SparkSession, root: str, manifest: Manifest) -> DataFrame:
    """Rewrite a collection as one version holding only its current valid points.

    Appends and upserts leave superseded writes and many file sets behind, and
    every search pays for them. Compaction keeps the winning write of each chunk
    when it is valid (an invalid winner already hides its chunk, so dropping it
    changes no search result), writes it as a new version and switches the
    pointer; the old files stay for readers still using them. The counts come
    from ``DataFrame.observe`` on the rewrite itself, so the points are read
    and shuffled once. Returns one row: file sets and points before, points
    after, superseded and invalid points removed, file sets after.
    """
    stored = manifest_of(spark, root)
    if stored is None:
        raise ValueError(f"no collection at {root}")
    if stored.model != manifest.model or stored.dimension != manifest.dimension:
        raise CollectionMismatch(
            f"collection holds {stored.model}/{stored.dimension}, asked for {manifest.model}/{manifest.dimension}")
    sets_before = len(_paths(versioned.read_pointer(spark, root)))
    points = read_points(spark, root)
    row = F.struct(*[F.col(c) for c in points.columns])
    order = F.struct(F.col("indexed_at"), F.col("point_id"))
    winners = (points.groupBy("doc_id", "chunk_index")
               .agg(F.max_by(row, order).alias("w"), F.count(F.lit(1)).alias("_writes"))
               .select("w.*", "_writes"))
    seen = Observation("compaction")
    winners = winners.observe(seen, F.coalesce(F.sum("_writes"), F.lit(0)).alias("points_before"),
                              F.count(F.lit(1)).alias("chunks"), F.count_if(valid_flag(stored)).alias("points_after"))
    replace_points(spark, root, winners.where(valid_flag(stored)).drop("_writes"), stored)
    m = seen.get
    before, chunks, after = int(m["points_before"]), int(m["chunks"]), int(m["points_after"])
    return spark.createDataFrame([(sets_before, before, after, before - chunks, chunks - after, 1)],
                                 COMPACTION_SCHEMA)


COMPACT_COLLECTION_SQL = """
WITH chunks AS (
  SELECT count(*) AS writes, bool_or(rn = 1 AND len(vector) = 128 AND model = 'embed-large-v1'
                                     AND list_bool_or(list_transform(vector, lambda x: x <> 0))) AS valid
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_index ORDER BY indexed_at DESC, point_id DESC) AS rn
        FROM chunk_vectors)
  GROUP BY doc_id, chunk_index)
SELECT 1 AS file_sets_before, CAST(coalesce(sum(writes), 0) AS BIGINT) AS points_before,
  CAST(count_if(coalesce(valid, false)) AS BIGINT) AS points_after,
  CAST(coalesce(sum(writes), 0) - count(*) AS BIGINT) AS superseded_removed,
  CAST(count(*) - count_if(coalesce(valid, false)) AS BIGINT) AS invalid_removed, 1 AS file_sets_after
FROM chunks
"""


def similarity_topk(points: DataFrame, manifest: Manifest, k: int = 4, approximate: bool = False) -> DataFrame:
    """k nearest other current valid points of every current valid point."""
    valid = materialize(current_valid_points(points, manifest).select("point_id", "vector"), "valid-points")
    queries = valid.select(F.col("point_id").alias("query_id"), "vector")
    if approximate:
        hits = knn.knn_ivf(queries, valid, k, exclude_self=True)
    else:
        hits = knn.knn_exact(queries, valid, k, exclude_self=True)
    return hits.select(F.col("query_id").alias("point_id"), "rank", F.col("point_id").alias("neighbor_id"), "score")


_VALID_POINTS_SQL = """
valid AS (
  SELECT point_id, CAST(vector AS DOUBLE[]) AS v, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, chunk_index ORDER BY indexed_at DESC, point_id DESC) AS rn
    FROM chunk_vectors) w
  WHERE rn = 1 AND len(vector) = 128 AND model = 'embed-large-v1' AND list_bool_or(list_transform(vector, lambda x: x <> 0)))
"""

SIMILARITY_TOPK_SQL = f"""
WITH {_VALID_POINTS_SQL},
pairs AS (
  SELECT a.point_id, b.point_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS score
  FROM valid a JOIN valid b ON a.point_id <> b.point_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY round(score, 6) DESC, neighbor_id) AS rank FROM pairs)
SELECT point_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM ranked WHERE rank <= 4
"""


def stuff_context(neighbours: DataFrame, points: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Each query point's neighbour texts joined in rank order (null texts skipped)."""
    texts = upsert_winners(points).select(F.col("point_id").alias("neighbor_id"), F.col("payload.text").alias("text"))
    joined = neighbours.join(texts, "neighbor_id", "left")
    grouped = joined.groupBy("point_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("parts"))
    texts_in_order = F.transform("parts", lambda x: x["text"])
    return grouped.select("point_id", F.size(F.filter(texts_in_order, lambda t: t.isNotNull())).cast("int").alias("n_parts"),
                          F.array_join(texts_in_order, separator).alias("context"))


STUFF_CONTEXT_SQL = f"""
WITH {_VALID_POINTS_SQL},
pairs AS (
  SELECT a.point_id, b.point_id AS neighbor_id, b.payload.text AS text, list_cosine_similarity(a.v, b.v) AS score
  FROM valid a JOIN valid b ON a.point_id <> b.point_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY round(score, 6) DESC, neighbor_id) AS rank FROM pairs)
SELECT point_id, CAST(count(text) AS INTEGER) AS n_parts,
       coalesce(string_agg(text, chr(10) || chr(10) ORDER BY rank), '') AS context
FROM ranked WHERE rank <= 4 GROUP BY point_id
"""


def new_points(chunks: DataFrame, docs: DataFrame, manifest: Manifest, embedder, batch_size: int = 5) -> DataFrame:
    """Points for chunks: id from (doc_id, chunk_index), embedded vector, payload from the document."""
    meta_cols = ["doc_id", "source", "title", "author", "created_at", "document_type"]
    meta = docs.select(*meta_cols, *(["revision"] if "revision" in docs.columns else []))
    joined = chunks.join(meta, "doc_id", "left")
    return joined.select(
        F.xxhash64(F.lit("point"), F.col("doc_id"), F.col("chunk_index")).alias("point_id"),
        F.col("doc_id"), F.col("chunk_index"), F.col("start_index"),
        embed_column(joined, F.col("chunk_text"), embedder, batch_size).alias("vector"),
        F.struct(F.col("chunk_text").alias("text"), "source", "title", "author", "created_at",
                 "document_type").alias("payload"),
        F.lit(manifest.model).alias("model"),
        F.localtimestamp().cast("timestamp_ntz").alias("indexed_at"),
        (F.col("revision") if "revision" in joined.columns else F.lit(None)).cast("int").alias("revision"))
