"""Streaming loads of landed transactions and exported trace spans.

Both read files as they land (a folder or glob; with ``max_files_per_trigger``
bounding each micro-batch), drop re-delivered copies with streaming deduplication, and append to a Parquet file sink. The sink's commit
log and the checkpoint give exactly-once output across restarts: a stopped job
resumes from its last committed batch. Files may land in any order and any time
late, so no watermark lets rows go: the state holds a key for every row loaded.
Keep it on disk with Spark's RocksDB state store where it outgrows memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeinsight.operators.tracing import SPAN_COLUMNS, normalize_spans
from lakeinsight.operators.transactions import enrich_columns
from lakeinsight.sources.lake import PARTITION_COLUMNS
from lakeinsight.sources.tables import RAW_TRANSACTION_COLUMNS, RAW_TRANSACTION_SCHEMA, TX_COLUMNS, TX_SCHEMA

SPAN_SCHEMA = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def _run(query_writer, trigger_once: bool = True):
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer
    query = writer.start()
    query.awaitTermination()
    return query


def stream_transactions(spark: SparkSession, landed: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Run the load until all landed files are consumed (``availableNow``); return the query."""
    reader = spark.readStream.schema(RAW_TRANSACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landed).select(*RAW_TRANSACTION_COLUMNS)
    tx = enrich_columns(raw.dropDuplicates(RAW_TRANSACTION_COLUMNS)).select(*TX_COLUMNS)
    writer = (tx.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy(*PARTITION_COLUMNS).option("path", target))
    return _run(writer)


def read_transactions_table(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table: only files committed by the stream are read."""
    return spark.read.schema(TX_SCHEMA).parquet(target).select(*TX_COLUMNS)


def stream_spans(spark: SparkSession, landed: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(SPAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    normalized = normalize_spans_stream(reader.parquet(landed).dropDuplicates(["span_id"]))
    writer = (normalized.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _run(writer)


def normalize_spans_stream(spans: DataFrame) -> DataFrame:
    """The stateless part of span normalisation (deduplication is done by the stream)."""
    return normalize_spans(spans, deduplicate=False)


def read_span_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*SPAN_COLUMNS)

