"""Churn, revenue and satisfaction predictions: quality on held-out outcomes, and nothing learned from the future."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeinsight.operators.churn import churn_risk
from lakeinsight.operators.forecasting import revenue_forecast
from lakeinsight.operators.satisfaction import satisfaction_prediction
from lakeinsight.operators.transactions import enrich_transactions
from lakeinsight.session import reuse
from lakeinsight.sources.tables import read_transactions

AS_OF = dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def tx(spark, sf001):
    return reuse(enrich_transactions(read_transactions(spark, sf001)))


def test_churn_risks_rank_customers_and_match_the_true_share(tx):
    rows = churn_risk(tx, AS_OF).collect()
    later = tx.where(F.col("date").between(AS_OF + dt.timedelta(1), AS_OF + dt.timedelta(30)))
    bought = {r.customer_id for r in later.select("customer_id").distinct().collect()}
    quiet, active = (np.array([r.churn_risk for r in rows if (r.customer_id in bought) == b]) for b in (False, True))
    assert len(rows) >= 500
    wins = (quiet[:, None] > active).mean() + (quiet[:, None] == active).mean() / 2
    assert wins >= 0.6
    assert abs(np.mean([r.churn_risk for r in rows]) - len(quiet) / len(rows)) <= 0.1
    last = tx.where((F.col("date") <= AS_OF) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("date")).collect()
    assert {(r.customer_id, r.last_date) for r in rows} == {tuple(r) for r in last}


def test_churn_reads_no_later_rows(tx):
    early = {r.customer_id: r.churn_risk for r in churn_risk(tx.where(F.col("date") <= AS_OF), AS_OF).collect()}
    full = {r.customer_id: r.churn_risk for r in churn_risk(tx, AS_OF).collect()}
    assert early.keys() == full.keys()
    assert all(math.isclose(early[c], full[c], abs_tol=1e-9) for c in full)


def test_churn_without_known_outcomes(spark):
    day = dt.date(2025, 5, 5)
    table = spark.createDataFrame([("a", day), ("a", day), (None, day), ("b", None), ("c", day + dt.timedelta(1))], "customer_id string, date date")
    assert [tuple(r) for r in churn_risk(table, day).collect()] == [("a", day, 0.5)]
    assert churn_risk(table, day + dt.timedelta(31)).count() == 2  # all customers stayed away
    assert churn_risk(table, day - dt.timedelta(1)).count() == 0


def sales(spark, rows):
    return spark.createDataFrame(rows, "category string, date date, total_amount double")


def test_forecast_beats_repeating_the_last_month(tx):
    found = {(r.category, r.date): r.forecast for r in revenue_forecast(tx, AS_OF).collect()}
    daily = {(r.category, r.date): r.v for r in tx.where("total_amount is not null").groupBy("category", "date").agg(F.sum("total_amount").alias("v")).collect()}
    assert len(found) == 30 * tx.where("category is not null").select("category").distinct().count()
    actual = lambda key: daily.get(key, 0.0)
    error = sum(abs(v - actual(k)) for k, v in found.items())
    naive = sum(abs(actual((c, d - dt.timedelta(30))) - actual((c, d))) for c, d in found)
    assert error <= naive


def test_forecast_repeats_a_purely_weekly_pattern(spark):
    day = dt.date(2025, 12, 31)
    revenue = [0.0, 10.0, 500.0, 20.0, 20.0, 1000.0, 3.0]
    rows = [("a", day - dt.timedelta(i), revenue[(day - dt.timedelta(i)).weekday()] / 2) for i in range(365) for _ in range(2)]
    found = revenue_forecast(sales(spark, rows), day).collect()
    assert sorted(r.date for r in found) == [day + dt.timedelta(i) for i in range(1, 31)]
    assert all(r.forecast == pytest.approx(revenue[r.date.weekday()], rel=0.05, abs=1e-6) for r in found)


def test_forecast_of_short_old_and_negative_histories(spark):
    day = dt.date(2025, 6, 30)
    rows = [("new", day, 70.0), ("old", day - dt.timedelta(400), 5.0), ("back", day, -9.0), (None, day, 1.0), ("later", day + dt.timedelta(1), 1.0),
            ("none", None, 1.0), ("null", day, None)]
    found = revenue_forecast(sales(spark, rows), day).collect()
    assert {(r.category, r.forecast) for r in found} == {("new", 70.0), ("old", 0.0), ("back", 0.0)}
    assert len(found) == 90


def blanked(tx, seed):
    """``tx`` with a tenth of its ratings taken away, and these by transaction."""
    marked = reuse(tx.withColumn("_out", (F.rand(seed) < 0.1) & F.col("customer_satisfaction").isNotNull()))
    truth = marked.where("_out").select("transaction_id", "customer_id", "ingested_at", F.col("customer_satisfaction").alias("truth"))
    return marked.withColumn("customer_satisfaction", F.when(~F.col("_out"), F.col("customer_satisfaction"))).drop("_out"), truth


def errors(rated, truth, found):
    """Root mean squared errors of the predictions and of the mean rating."""
    mean = rated.agg(F.avg("customer_satisfaction")).first()[0]
    joined = truth.join(found, ["transaction_id", "customer_id", "ingested_at"])
    return joined.agg(F.sqrt(F.avg((F.col("truth") - F.col("predicted")) ** 2)), F.sqrt(F.avg((F.col("truth") - mean) ** 2))).first()


def test_satisfaction_is_as_good_as_the_mean_and_reports_its_error(spark, tx, tmp_dir):
    rated, truth = blanked(tx, 3)
    found = satisfaction_prediction(rated, f"{tmp_dir}/errors")
    assert found.count() == rated.where("customer_satisfaction is null").count() and found.where("predicted is null").count() == 0
    model, mean = errors(rated, truth, found)
    assert model <= 1.05 * mean
    report = spark.read.parquet(f"{tmp_dir}/errors").first()
    assert report.held_out_rows > 1000 and report.rmse <= 1.05 * report.rmse_of_mean


def test_satisfaction_follows_a_linear_rule(tx, tmp_dir):
    rated, truth = blanked(tx.withColumn("customer_satisfaction", 5 - 10 * F.col("discount")), 4)
    model, mean = errors(rated, truth, satisfaction_prediction(rated, f"{tmp_dir}/errors"))
    assert model <= mean / 2


def test_satisfaction_with_odd_rows(tx, tmp_dir):
    some = tx.limit(300)
    none = some.withColumn("customer_satisfaction", F.lit(None).cast("double"))
    assert satisfaction_prediction(none, f"{tmp_dir}/a").where("predicted is not null").count() == 0
    blank = some.withColumns({c: F.lit(None).cast(some.schema[c].dataType) for c in ("price", "channel")})
    r = random.Random(1)
    mixed = blank.withColumn("customer_satisfaction", F.when(F.rand(r.randrange(99)) < 0.5, F.lit(4.0)))
    found = satisfaction_prediction(mixed, f"{tmp_dir}/b")
    assert found.where("predicted <> 4.0 or predicted is null").count() == 0
