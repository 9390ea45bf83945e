"""The risk that a customer buys nothing in the next days, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.session import reuse

FEATURES = ["since_last", "known_for", "purchases", "purchases_90", "purchases_30", "expected"]


def customer_snapshots(tx: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """What was known of each customer at the end of each date, and ``quiet``: 1 if no purchase came in the ``horizon`` days after.

    A customer has a snapshot from their first purchase on. Purchases are counted by customer and day first, and each
    such count goes to at most ``len(dates)`` snapshots, so a customer with very many purchases is no burden.
    """
    daily = tx.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()).groupBy("customer_id", "date").agg(F.count("*").alias("n"))
    at = F.explode(F.filter(F.array(*(F.lit(d) for d in dates)), lambda d: F.col("date") <= F.date_add(d, horizon)))
    age = F.date_diff("at", "date")
    count = lambda days: F.coalesce(F.sum(F.when((age >= 0) & (age < days), F.col("n"))), F.lit(0))
    known = daily.select("customer_id", "date", "n", at.alias("at")).groupBy("customer_id", "at").agg(
        F.max(F.when(age >= 0, F.col("date"))).alias("last_date"), F.max(age).alias("oldest"),
        F.sum(F.when(age >= 0, F.col("n"))).alias("total"), count(90).alias("n90"), count(30).alias("n30"), F.min(age).alias("newest"))
    rate = F.col("total") / (F.col("oldest") + horizon)
    return known.where("last_date is not null").select(
        "customer_id", "at", "last_date", F.log1p(F.date_diff("at", "last_date")).alias("since_last"), F.log1p("oldest").alias("known_for"),
        F.log1p("total").alias("purchases"), F.log1p("n90").alias("purchases_90"), F.log1p("n30").alias("purchases_30"),
        F.exp(-rate * horizon).alias("expected"), (F.col("newest") >= 0).cast("double").alias("quiet"))


def churn_risk(tx: DataFrame, as_of: dt.date, horizon: int = 30, snapshots: int = 4) -> DataFrame:
    """(customer_id, last_date, churn_risk) of every customer with a purchase up to ``as_of``.

    The risk is a logistic regression's probability of no purchase in the ``horizon`` days after ``as_of``. It learns from
    ``snapshots`` earlier dates, ``horizon`` days apart, whose outcomes were all known by ``as_of``. Later rows are not read.
    Where no outcome is known yet, every risk is 0.5; where all went the same way, the share is taken with one customer of
    each kind added. Rows without a customer or a date are left out.
    """
    dates = [as_of - dt.timedelta(days=horizon * i) for i in range(snapshots + 1)]
    rows = reuse(customer_snapshots(tx.where(F.col("date") <= F.lit(as_of)), dates, horizon))
    now, past = rows.where(F.col("at") == F.lit(as_of)), rows.where(F.col("at") < F.lit(as_of))
    seen, quiet = past.agg(F.count("*"), F.coalesce(F.sum("quiet"), F.lit(0.0))).first()
    if quiet in (0, seen):
        return now.select("customer_id", "last_date", F.lit((quiet + 1) / (seen + 2)).alias("churn_risk"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="quiet", regParam=1e-4, maxIter=50).fit(assembler.transform(past))
    # The fitted model holds on to its session, which cannot always be sent to tasks: they get its coefficients.
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return now.select("customer_id", "last_date", (1 / (1 + F.exp(-margin))).alias("churn_risk"))
