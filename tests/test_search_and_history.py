"""Hybrid search, purchase history and positions within groups, against SQL and plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeinsight.operators import hybrid_search, purchase_history
from lakeinsight.operators.ordering import value_positions
from lakeinsight.operators.transactions import enrich_transactions
from lakeinsight.sources.tables import read_table, read_transactions
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hybrid_search_equals_all_pairs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = hybrid_search.hybrid_search(read_table(spark, data_dir, "passages"), read_table(spark, data_dir, "judged_questions"))
    assert_same(out, hybrid_search.HYBRID_SEARCH_SQL, data_dir)


def test_hybrid_search_by_words_alone(spark):
    passages = spark.createDataFrame([(3, "Code KX9, code", None), (2, "the ÄRA", [0.0, 0.0]), (1, "the rest", None), (4, None, None), (5, "", None)],
                                     "passage_id long, text string, vector array<float>")
    questions = spark.createDataFrame([(1, "kx9?", None), (2, "The ära", [1.0, 0.0]), (3, "nowhere", None), (4, None, None)],
                                      "question_id long, question string, vector array<float>")
    for k in (1, 20):  # blocks of one question give the same as one block
        found = hybrid_search.keyword_search(questions, passages, 20, block_rows=k).orderBy("query_id", "rank").collect()
        assert [(r.query_id, r["rank"], r.point_id) for r in found] == [(1, 1, 3), (2, 1, 2), (2, 2, 1)]
    out = hybrid_search.hybrid_search(passages, questions, dimension=2).orderBy("question_id", "rank").collect()
    assert [(r.question_id, r.passage_id, r.keyword_rank, r.vector_rank) for r in out] == [(1, 3, 1, None), (2, 2, 1, None), (2, 1, 2, None)]
    assert hybrid_search.hybrid_search(passages.limit(0), questions, dimension=2).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_history_equals_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    tx = enrich_transactions(read_transactions(spark, data_dir))
    assert_same(purchase_history.purchase_history_features(tx), purchase_history.PURCHASE_HISTORY_SQL, data_dir)


def test_late_purchases_count_from_the_day_after_they_landed(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n)
    rows = [("a", day(0), 0.1, 4.0, day(0)), ("a", day(1), 0.2, None, day(5)), ("a", day(5), None, 2.0, day(5)), ("a", day(6), 1.0, 1.0, day(6)),
            ("a", day(31), 1.0, 1.0, day(31)), ("a", day(80), 1.0, 1.0, day(80)), (None, day(0), 1.0, 1.0, day(0)), ("b", None, 1.0, 1.0, day(0))]
    tx = spark.createDataFrame(rows, "customer_id string, date date, total_amount double, customer_satisfaction double, landed date") \
        .withColumn("ingested_at", F.col("landed").cast("timestamp_ntz"))
    out = {r.date: tuple(r)[2:] for r in purchase_history.purchase_history_features(tx).collect()}
    assert out == {day(0): (0, 0, 0.0, None, None), day(1): (1, 1, 0.1, 1, 4.0), day(5): (1, 1, 0.1, 5, 4.0), day(6): (3, 3, 0.3, 1, 3.0),
                   day(31): (4, 3, 1.2, 25, 7 / 3), day(80): (5, 0, 0.0, 49, 2.0)}


def test_positions_count_equal_values_once(spark):
    rows = [(g, v) for g in ("a", None) for v in (3.0, 1.0, 3.0, 2.0, None)]
    df = spark.createDataFrame(rows, "g string, v double").where("v IS NOT NULL")
    for ranges in (None, 1, 7):
        out = value_positions(df, ["g"], "v", descending=True, ranges=ranges).collect()
        assert sorted((r.g or "", r.v, r.n, r.before, r.total) for r in out) == [
            (g, v, n, before, 4) for g in ("", "a") for v, n, before in ((1.0, 1, 3), (2.0, 1, 2), (3.0, 2, 0))]
