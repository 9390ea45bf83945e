"""Trace spans: normalisation, per-step summaries and the span tree."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.operators.ordering import join_null_safe, value_positions
from lakeinsight.session import checkpoint_root, reuse

SPAN_COLUMNS = ["span_id", "trace_id", "parent_id", "project", "name", "start_time", "end_time", "duration_ms",
                "status", "error", "model", "tokens_in", "tokens_out"]


def _typed_attribute(key: str, variant_type: str, cast: str) -> Column:
    """Value of ``key`` in the parsed ``_attrs`` variant, or null when absent, of another JSON type,
    or when the attributes are not a JSON object."""
    field = F.expr(f"variant_get(_attrs, '$.{key}')")
    is_object = F.startswith(F.expr("schema_of_variant(_attrs)"), F.lit("OBJECT"))
    of_type = F.expr(f"schema_of_variant(variant_get(_attrs, '$.{key}'))") == F.lit(variant_type)
    return F.when(is_object & of_type, field.cast(cast))


def normalize_spans(spans: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per span_id (re-exports are exact copies) with duration and typed attributes."""
    dedup = spans.dropDuplicates(["span_id"]) if deduplicate else spans
    parsed = dedup.withColumn("_attrs", F.expr("try_parse_json(attributes)"))
    micros = F.expr("timestampdiff(MICROSECOND, start_time, end_time)")
    duration = F.when(F.col("end_time") >= F.col("start_time"), micros / F.lit(1000.0))
    return parsed.select(
        "span_id", "trace_id", "parent_id", "project", "name", "start_time", "end_time",
        duration.alias("duration_ms"), "status", "error",
        _typed_attribute("model", "STRING", "string").alias("model"),
        _typed_attribute("tokens_in", "BIGINT", "bigint").alias("tokens_in"),
        _typed_attribute("tokens_out", "BIGINT", "bigint").alias("tokens_out"))


TRACE_SPANS_SQL = """
SELECT span_id, trace_id, parent_id, project, name, start_time, end_time,
  CASE WHEN end_time >= start_time THEN CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1000.0 END AS duration_ms,
  status, error,
  CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' AND json_type(attributes, '$.model') = 'VARCHAR'
       THEN json_extract_string(attributes, '$.model') END AS model,
  CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' AND json_type(attributes, '$.tokens_in') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(attributes, '$.tokens_in') AS BIGINT) END AS tokens_in,
  CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' AND json_type(attributes, '$.tokens_out') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(attributes, '$.tokens_out') AS BIGINT) END AS tokens_out
FROM (SELECT DISTINCT ON (span_id) * FROM spans ORDER BY span_id)
"""


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                             ranges: int | None = None) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p of the values <= v."""
    found = value_positions(df.where(F.col(value).isNotNull()), keys, value, ranges=ranges)
    through = F.col("before") + F.col("n")
    return found.groupBy(*keys).agg(*[
        F.min(F.when(through >= F.ceil(F.lit(p) * F.col("total")), F.col(value))).alias(name) for name, p in probs.items()])


def trace_summary(spans: DataFrame) -> DataFrame:
    """Calls, errors, unfinished spans, tokens and latency per (project, name)."""
    keys = ["project", "name"]
    spans = reuse(spans.select(*keys, "status", "duration_ms", "tokens_in", "tokens_out"))
    base = spans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("duration_ms").isNull()).alias("unfinished"),
        F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"),
        F.avg("duration_ms").alias("avg_ms"))
    pct = nearest_rank_percentiles(spans, keys, "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return base.join(pct, keys, "left").select("project", "name", "calls", "errors", "unfinished", "tokens_in",
                                               "tokens_out", "avg_ms", "p50_ms", "p95_ms")


TRACE_SUMMARY_SQL = f"""
WITH s AS ({TRACE_SPANS_SQL}),
d AS (SELECT project, name, duration_ms,
        row_number() OVER (PARTITION BY project, name ORDER BY duration_ms) AS rn,
        count(*) OVER (PARTITION BY project, name) AS n
      FROM s WHERE duration_ms IS NOT NULL),
p AS (SELECT project, name,
        min(duration_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
        min(duration_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms
      FROM d GROUP BY project, name)
SELECT s.project, s.name, count(*) AS calls, CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
  CAST(count_if(duration_ms IS NULL) AS BIGINT) AS unfinished, CAST(sum(tokens_in) AS BIGINT) AS tokens_in,
  CAST(sum(tokens_out) AS BIGINT) AS tokens_out, avg(duration_ms) AS avg_ms, any_value(p.p50_ms) AS p50_ms,
  any_value(p.p95_ms) AS p95_ms
FROM s LEFT JOIN p ON s.project = p.project AND s.name = p.name
GROUP BY s.project, s.name
"""


def model_latency(spans: DataFrame) -> DataFrame:
    """Latency and token throughput per (project, model, step) of the spans that name a model.

    Compares model backends: calls, errors, unfinished spans, mean and exact
    p50/p95 latency of finished spans, token totals, and output tokens per
    second over the finished spans that report output tokens.
    """
    keys = ["project", "model", "name"]
    spans = reuse(spans.where(F.col("model").isNotNull())
                  .select(*keys, "status", "duration_ms", "tokens_in", "tokens_out"))
    timed = F.col("duration_ms").isNotNull() & F.col("tokens_out").isNotNull()
    base = spans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if(F.col("duration_ms").isNull()).alias("unfinished"),
        F.avg("duration_ms").alias("avg_ms"),
        F.sum("tokens_in").alias("tokens_in"),
        F.sum("tokens_out").alias("tokens_out"),
        F.sum(F.when(timed, F.col("tokens_out"))).alias("_timed_tokens"),
        F.sum(F.when(timed, F.col("duration_ms"))).alias("_timed_ms"))
    rate = F.when(F.col("_timed_ms") > 0, F.col("_timed_tokens") * 1000.0 / F.col("_timed_ms"))
    pct = nearest_rank_percentiles(spans, keys, "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return join_null_safe(base, pct, keys, "left").select(
        *keys, "calls", "errors", "unfinished", "avg_ms", "p50_ms", "p95_ms", "tokens_in", "tokens_out",
        rate.alias("output_tokens_per_sec"))


MODEL_LATENCY_SQL = f"""
WITH s AS (SELECT * FROM ({TRACE_SPANS_SQL}) WHERE model IS NOT NULL),
d AS (SELECT project, model, name, duration_ms,
        row_number() OVER (PARTITION BY project, model, name ORDER BY duration_ms) AS rn,
        count(*) OVER (PARTITION BY project, model, name) AS n
      FROM s WHERE duration_ms IS NOT NULL),
p AS (SELECT project, model, name,
        min(duration_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
        min(duration_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms
      FROM d GROUP BY project, model, name),
g AS (SELECT project, model, name, count(*) AS calls, CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
        CAST(count_if(duration_ms IS NULL) AS BIGINT) AS unfinished, avg(duration_ms) AS avg_ms,
        CAST(sum(tokens_in) AS BIGINT) AS tokens_in, CAST(sum(tokens_out) AS BIGINT) AS tokens_out,
        CAST(sum(tokens_out) FILTER (WHERE duration_ms IS NOT NULL AND tokens_out IS NOT NULL) AS DOUBLE) AS tt,
        sum(duration_ms) FILTER (WHERE duration_ms IS NOT NULL AND tokens_out IS NOT NULL) AS tm
      FROM s GROUP BY project, model, name)
SELECT g.project, g.model, g.name, calls, errors, unfinished, avg_ms, p.p50_ms, p.p95_ms, tokens_in, tokens_out,
  CASE WHEN tm > 0 THEN tt * 1000.0 / tm END AS output_tokens_per_sec
FROM g LEFT JOIN p ON g.project IS NOT DISTINCT FROM p.project AND g.model = p.model
  AND g.name IS NOT DISTINCT FROM p.name
"""


def trace_tree(spans: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Root span and depth of every span by pointer jumping; broken or looping chains are orphans.

    Each round replaces a pending span's ancestor pointer by that ancestor's
    own pointer, doubling the distance covered, so a chain of depth d needs
    about log2(d) rounds (each a join, checkpointed to cut the lineage).
    Chains still pending after log2 of the largest trace's size are loops.
    """
    spark = spans.sparkSession
    checkpoint_root(spark)
    nodes = reuse(spans.select("span_id", "trace_id", "parent_id"))
    parents = nodes.select(F.col("span_id").alias("_pid"), F.col("trace_id").alias("_ptrace"))
    start = nodes.join(parents, (F.col("parent_id") == F.col("_pid")) & (F.col("trace_id") == F.col("_ptrace")), "left")
    state = start.select(
        "span_id", "trace_id",
        F.when(F.col("parent_id").isNull(), F.lit("root"))
         .when(F.col("_pid").isNotNull(), F.lit("pending")).otherwise(F.lit("orphan")).alias("status"),
        F.when(F.col("parent_id").isNull(), F.col("span_id")).otherwise(F.col("parent_id")).alias("anc"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
    ).checkpoint()
    if max_rounds is None:
        largest = nodes.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 1
        max_rounds = int(math.ceil(math.log2(largest + 1))) + 2
    for _ in range(max_rounds):
        if state.where(F.col("status") == "pending").isEmpty():
            break
        target = state.select(F.col("span_id").alias("_t"), F.col("trace_id").alias("_tt"),
                              F.col("status").alias("_ts"), F.col("anc").alias("_ta"), F.col("dist").alias("_td"))
        pending = state.where(F.col("status") == "pending")
        moved = pending.join(target, (F.col("anc") == F.col("_t")) & (F.col("trace_id") == F.col("_tt")), "left").select(
            "span_id", "trace_id",
            F.coalesce(F.col("_ts"), F.lit("orphan")).alias("status"),
            F.col("_ta").alias("anc"), (F.col("dist") + F.col("_td")).alias("dist"))
        state = state.where(F.col("status") != "pending").unionByName(moved).checkpoint()
    done = state.select(
        "span_id", "trace_id",
        F.when(F.col("status") == "root", F.col("anc")).alias("root_span_id"),
        F.when(F.col("status") == "root", F.col("dist")).cast("int").alias("depth"),
        (F.col("status") != "root").alias("orphan"))
    return done


TRACE_TREE_SQL = f"""
WITH RECURSIVE s AS ({TRACE_SPANS_SQL}),
t(span_id, trace_id, root, depth) AS (
  SELECT span_id, trace_id, span_id, 0 FROM s WHERE parent_id IS NULL
  UNION ALL
  SELECT c.span_id, c.trace_id, t.root, t.depth + 1 FROM s c JOIN t ON c.parent_id = t.span_id AND c.trace_id = t.trace_id)
SELECT s.span_id, s.trace_id, t.root AS root_span_id, CAST(t.depth AS INTEGER) AS depth, t.root IS NULL AS orphan
FROM s LEFT JOIN t ON s.span_id = t.span_id
"""


def self_time(spans: DataFrame) -> DataFrame:
    """Per (project, name), the time of finished spans and the part of it in which no child span ran.

    Children are clipped to their parent's time. Ordered by start, each adds what lies beyond the latest end
    before it, so that children running at once count once. All children of one span are ordered in one task.
    """
    timed = reuse(spans.where(F.col("duration_ms").isNotNull())
                  .select("span_id", "trace_id", "parent_id", "project", "name", "start_time", "end_time"))
    length = F.expr("timestampdiff(MICROSECOND, start_time, end_time)")
    child = timed.select(F.col("span_id").alias("_child"), F.col("trace_id").alias("_trace"), F.col("parent_id").alias("_parent"),
                         F.col("start_time").alias("_start"), F.col("end_time").alias("_end"))
    inside = timed.join(child, (F.col("trace_id") == F.col("_trace")) & (F.col("span_id") == F.col("_parent"))
                        & (F.col("span_id") != F.col("_child"))).select(
        "span_id", F.greatest(F.expr("timestampdiff(MICROSECOND, start_time, _start)"), F.lit(0)).alias("_from"),
        F.least(F.expr("timestampdiff(MICROSECOND, start_time, _end)"), length).alias("_to")).where("_from < _to")
    earlier = Window.partitionBy("span_id").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("_to") - F.greatest(F.col("_from"), F.coalesce(F.max("_to").over(earlier), F.lit(0))), F.lit(0))
    busy = inside.withColumn("_covered", covered).groupBy("span_id").agg(F.sum("_covered").alias("_busy"))
    steps = timed.join(busy, "span_id", "left").groupBy("project", "name").agg(
        F.count(F.lit(1)).alias("spans"), (F.sum(length) / 1000.0).alias("total_ms"),
        (F.sum(length - F.coalesce(F.col("_busy"), F.lit(0))) / 1000.0).alias("self_ms"))
    whole = F.sum("self_ms").over(Window.partitionBy("project"))
    return steps.withColumn("self_share", F.try_divide(F.col("self_ms"), F.nullif(whole, F.lit(0.0))))


SELF_TIME_SQL = f"""
WITH s AS (SELECT *, epoch_us(start_time) AS t0, epoch_us(end_time) AS t1 FROM ({TRACE_SPANS_SQL}) WHERE duration_ms IS NOT NULL),
c AS (SELECT p.span_id, greatest(c.t0, p.t0) AS t0, least(c.t1, p.t1) AS t1
      FROM s p JOIN s c ON c.trace_id = p.trace_id AND c.parent_id = p.span_id AND c.span_id <> p.span_id),
cuts AS (SELECT span_id, t0 AS t FROM c WHERE t0 < t1 UNION SELECT span_id, t1 FROM c WHERE t0 < t1),
parts AS (SELECT span_id, t, lead(t) OVER (PARTITION BY span_id ORDER BY t) AS u FROM cuts),
busy AS (SELECT span_id, sum(u - t) AS us FROM parts
         WHERE EXISTS (SELECT 1 FROM c WHERE c.span_id = parts.span_id AND c.t0 <= parts.t AND c.t1 >= parts.u) GROUP BY span_id),
g AS (SELECT project, name, count(*) AS spans, CAST(sum(t1 - t0) AS DOUBLE) / 1000 AS total_ms,
        CAST(sum(t1 - t0 - coalesce(us, 0)) AS DOUBLE) / 1000 AS self_ms
      FROM s LEFT JOIN busy USING (span_id) GROUP BY project, name)
SELECT *, self_ms / nullif(sum(self_ms) OVER (PARTITION BY project), 0) AS self_share FROM g
"""
