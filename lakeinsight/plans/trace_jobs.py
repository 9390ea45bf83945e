"""Trace jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeinsight.operators import tracing
from lakeinsight.sources.tables import read_table


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.normalize_spans(read_table(spark, data_dir, "spans"))


def run_trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spans(spark, data_dir)


def run_trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.trace_summary(_spans(spark, data_dir))


def run_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.model_latency(_spans(spark, data_dir))


def run_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.self_time(_spans(spark, data_dir))


def run_trace_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.trace_tree(_spans(spark, data_dir))
