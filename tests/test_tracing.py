"""Span normalisation, summaries and the span tree, on the tables and on hand-made spans."""

import datetime as dt
import os

import pytest

from lakeinsight.operators import tracing
from lakeinsight.sources.tables import read_table
from tests.oracle import assert_same

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)
SPANS = ("span_id string, trace_id string, parent_id string, project string, name string, start_time timestamp_ntz, "
         "end_time timestamp_ntz, status string, error string, attributes string, received_at timestamp_ntz")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trace_oracles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    spans = tracing.normalize_spans(read_table(spark, data_dir, "spans"))
    assert_same(spans, tracing.TRACE_SPANS_SQL, data_dir)
    assert_same(tracing.trace_summary(spans), tracing.TRACE_SUMMARY_SQL, data_dir)
    assert_same(tracing.trace_tree(spans), tracing.TRACE_TREE_SQL, data_dir)


def _span(sid, parent, trace="t1", attrs="{}", start=0, end=10, name="retrieve"):
    s = T0 + dt.timedelta(milliseconds=start)
    e = None if end is None else T0 + dt.timedelta(milliseconds=end)
    return (sid, trace, parent, "p", name, s, e, "OK", None, attrs, T0)


def test_attributes_types_and_durations(spark):
    rows = [_span("a", None, attrs='{"model": "m", "tokens_in": 12, "tokens_out": "5"}'),
            _span("b", None, attrs='{"tokens_in": 12.5, "model": 3}', end=None),
            _span("c", None, attrs="[1, 2]", end=-5), _span("d", None, attrs="not json"),
            _span("a", None, attrs='{"model": "m", "tokens_in": 12, "tokens_out": "5"}')]
    out = {r.span_id: r for r in tracing.normalize_spans(spark.createDataFrame(rows, SPANS)).collect()}
    assert len(out) == 4
    assert (out["a"].model, out["a"].tokens_in, out["a"].tokens_out, out["a"].duration_ms) == ("m", 12, None, 10.0)
    assert (out["b"].model, out["b"].tokens_in, out["b"].duration_ms) == (None, None, None)
    assert out["c"].duration_ms is None and out["d"].model is None


def test_tree_deep_chain_loops_and_missing_parents(spark):
    chain = [_span("s0", None)] + [_span(f"s{i}", f"s{i - 1}") for i in range(1, 40)]
    loop = [_span("x", "y"), _span("y", "x"), _span("z", "x")]
    broken = [_span("m", "nowhere"), _span("n", "m")]
    other_trace = [_span("w", "s0", trace="t2")]
    df = tracing.normalize_spans(spark.createDataFrame(chain + loop + broken + other_trace, SPANS))
    out = {r.span_id: r for r in tracing.trace_tree(df).collect()}
    assert out["s39"].depth == 39 and out["s39"].root_span_id == "s0" and not out["s39"].orphan
    assert out["s0"].depth == 0
    for sid in ["x", "y", "z", "m", "n", "w"]:
        assert out[sid].orphan and out[sid].depth is None and out[sid].root_span_id is None


def test_percentiles_are_nearest_rank(spark):
    rows = [_span(f"s{i}", None, end=i, name="step") for i in range(1, 11)]
    df = tracing.normalize_spans(spark.createDataFrame(rows, SPANS))
    got = tracing.trace_summary(df).first()
    assert (got.p50_ms, got.p95_ms, got.calls) == (5.0, 10.0, 10)
    skewed = tracing.nearest_rank_percentiles(df, ["project", "name"], "duration_ms", {"p": 0.3}, ranges=3).first()
    assert skewed.p == 3.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_latency_oracle(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    spans = tracing.normalize_spans(read_table(spark, data_dir, "spans"))
    assert_same(tracing.model_latency(spans), tracing.MODEL_LATENCY_SQL, data_dir)


def test_model_latency_counts_throughput_over_finished_spans(spark):
    model = '{"model": "m1", "tokens_in": 5, "tokens_out": %d}'
    rows = [
        _span("a", None, attrs=model % 10, end=500, name="generate"),
        _span("b", None, attrs=model % 30, end=1500, name="generate"),
        # Unfinished: counted as a call, left out of latency and throughput.
        _span("c", None, attrs=model % 99, end=None, name="generate"),
        _span("d", None, attrs='{"model": "m2"}', end=40, name="embed_query"),
        _span("e", None, attrs="{}", end=10, name="retrieve"),
        _span("f", None, attrs="not json", end=10, name="generate"),
    ]
    df = tracing.normalize_spans(spark.createDataFrame(rows, SPANS))
    out = {(r.model, r.name): r for r in tracing.model_latency(df).collect()}
    assert set(out) == {("m1", "generate"), ("m2", "embed_query")}
    m1 = out[("m1", "generate")]
    assert (m1.calls, m1.unfinished, m1.tokens_in, m1.tokens_out) == (3, 1, 15, 139)
    assert (m1.p50_ms, m1.p95_ms, m1.avg_ms) == (500.0, 1500.0, 1000.0)
    assert m1.output_tokens_per_sec == pytest.approx(40 * 1000.0 / 2000.0)
    m2 = out[("m2", "embed_query")]
    assert (m2.calls, m2.tokens_out, m2.output_tokens_per_sec, m2.p50_ms) == (1, None, None, 40.0)
