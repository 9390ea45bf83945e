"""Stored layouts read back to the rows that were written; catalog operations keep files."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lakeinsight.plans import analytics
from lakeinsight.session import checkpoint_root
from lakeinsight.sources.tables import RAW_TRANSACTION_SCHEMA


def _key(rows):
    return sorted(rows, key=repr)


def test_a_load_stores_the_deliveries_in_order_of_time(spark, tmp_dir):
    raw = spark.createDataFrame([], RAW_TRANSACTION_SCHEMA)
    times = F.date_format(F.timestamp_seconds(F.lit(1_750_000_000) + F.col("id") * 7919 % 1_000_003), "yyyy-MM-dd'T'HH:mm:ss")
    rows = spark.range(0, 5_000, 1, 8).select(F.col("id").cast("string").alias("transaction_id"), times.alias("timestamp"),
                                              F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"))
    before = set(os.listdir(checkpoint_root(spark)))
    analytics.transactions_lake_load(spark, raw.unionByName(rows, allowMissingColumns=True), tmp_dir)
    stored, = (d for d in set(os.listdir(checkpoint_root(spark))) - before if d.startswith("deliveries-"))
    files = [pq.read_table(f, columns=["timestamp"])["timestamp"].to_pylist() for f in glob.glob(f"{checkpoint_root(spark)}/{stored}/*.parquet")]
    in_order = [t for times in sorted(filter(None, files)) for t in times]
    assert len(in_order) == 5_000 and in_order == sorted(in_order)


def test_a_load_stores_times_in_few_bytes(spark, tmp_dir):
    raw = spark.createDataFrame([], RAW_TRANSACTION_SCHEMA)
    micros = F.lit(1_750_000_000_000_000) + F.pmod(F.xxhash64("id"), F.lit(60_000_000_000))
    rows = spark.range(0, 200_000, 1, 4).select(F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
    before = set(os.listdir(checkpoint_root(spark)))
    analytics.transactions_lake_load(spark, raw.unionByName(rows, allowMissingColumns=True), tmp_dir)
    stored, = (d for d in set(os.listdir(checkpoint_root(spark))) - before if d.startswith("deliveries-"))
    groups = [m.row_group(g) for m in map(pq.read_metadata, glob.glob(f"{checkpoint_root(spark)}/{stored}/*.parquet")) for g in range(m.num_row_groups)]
    size = sum(g.column(j).total_compressed_size for g in groups for j in range(g.num_columns) if g.column(j).path_in_schema == "timestamp")
    assert size < 4.7 * sum(g.num_rows for g in groups)
