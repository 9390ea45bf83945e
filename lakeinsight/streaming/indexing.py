"""Keep the knowledge-base collection current as guide revisions arrive.

Each micro-batch (``foreachBatch``) picks the newest revision per document in
the batch, keeps only revisions newer than the one already applied, chunks
and embeds them once (materialised), and replaces all points of those
documents in one new collection version; the applied-revision table is
switched after the points. Points are stored in doc-id hash buckets, and a
batch rewrites only the buckets its documents fall in (copy-on-write), so its
cost follows the batch, not the collection. Replaying a batch finds its revisions already
applied and changes nothing, so restarts from the checkpoint neither lose nor
duplicate points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeinsight.operators import chunking, documents, vectors
from lakeinsight.operators.models import materialize
from lakeinsight.operators.vectors import Manifest
from lakeinsight.sources import versioned

GUIDE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("content", T.StringType()),
])
APPLIED_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("revision", T.IntegerType())])


def collection_root(root: str) -> str:
    return f"{root.rstrip('/')}/collection"


def applied_root(root: str) -> str:
    return f"{root.rstrip('/')}/applied"


def apply_revisions(spark: SparkSession, root: str, batch: DataFrame, manifest: Manifest, embedder,
                    buckets: int = 64) -> None:
    """Apply one batch of guide rows to the collection under ``root`` (points bucketed by doc_id hash)."""
    coll, applied_at = collection_root(root), applied_root(root)
    applied = versioned.read_current(spark, applied_at, APPLIED_SCHEMA)
    if applied is None:
        applied = spark.createDataFrame([], APPLIED_SCHEMA)
    newest = documents.current_revisions(batch.select(*documents.GUIDE_COLUMNS))
    seen = applied.select("doc_id", F.col("revision").alias("_applied"))
    incoming = (newest.join(seen, "doc_id", "left")
                .where(F.col("_applied").isNull() | (F.col("revision") > F.col("_applied"))).drop("_applied"))
    incoming = materialize(incoming, "kb-stream-incoming")
    if incoming.isEmpty():
        return
    chunks = chunking.chunk_documents(incoming)
    fresh = materialize(vectors.new_points(chunks, incoming, manifest, embedder), "kb-stream-points")
    docs = incoming.select("doc_id")
    touched = [r.b for r in docs.select(vectors.doc_bucket(F.col("doc_id"), buckets).alias("b")).distinct().collect()]
    # Only the buckets holding this batch's documents are read and rewritten.
    vectors.ensure_bucketed(spark, coll, buckets, manifest)
    paths = vectors.read_bucket_paths(spark, coll)
    old_paths = [paths[b] for b in touched if b in paths]
    kept = (spark.read.schema(vectors.POINT_SCHEMA).parquet(*old_paths).join(docs, "doc_id", "left_anti")
            if old_paths else None)
    points = fresh if kept is None else kept.unionByName(vectors.conform_points(fresh))
    vectors.replace_buckets(spark, coll, points, touched, buckets, manifest)
    new_applied = applied.join(docs, "doc_id", "left_anti").unionByName(incoming.select("doc_id", "revision"))
    versioned.write_version(spark, applied_at, new_applied)


def stream_guide_index(spark: SparkSession, landed: str, root: str, checkpoint: str, manifest: Manifest, embedder,
                       max_files_per_trigger: int | None = None, buckets: int = 64):
    """Consume all landed guide files (``availableNow``), applying each micro-batch in turn."""
    reader = spark.readStream.schema(GUIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landed)

    def apply(batch_df: DataFrame, epoch_id: int) -> None:
        apply_revisions(batch_df.sparkSession, root, batch_df, manifest, embedder, buckets)

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def indexed_points(spark: SparkSession, root: str) -> DataFrame:
    points = vectors.read_points(spark, collection_root(root))
    if points is None:
        points = spark.createDataFrame([], vectors.POINT_SCHEMA)
    return points.select("doc_id", "chunk_index", "start_index", F.col("payload.text").alias("chunk_text"), "revision")
