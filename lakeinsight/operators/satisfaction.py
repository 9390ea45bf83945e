"""Satisfaction of transactions that were never rated, predicted from the rated ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.session import reuse

RATING = "customer_satisfaction"
NUMBERS = ["price", "quantity", "discount"]
LABELS = ["category", "payment_method", "channel", "age_group"]


def prediction_pipeline() -> Pipeline:
    """A linear model over the numbers, a mark for each missing number, and a flag for each label; null is a label too."""
    index = [f"{c}_index" for c in LABELS]
    flags = [f"{c}_flags" for c in LABELS]
    return Pipeline(stages=[
        StringIndexer(inputCols=LABELS, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *(f"{c}_missing" for c in NUMBERS), *flags], outputCol="features"),
        LinearRegression(labelCol=RATING, featuresCol="features", predictionCol="estimate", regParam=1e-4)])


def prepared(tx: DataFrame) -> DataFrame:
    """The columns that the model needs, with missing numbers as 0 and marked."""
    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in NUMBERS}
    return tx.select("transaction_id", "customer_id", "ingested_at", RATING, *LABELS, *(F.coalesce(v, F.lit(0.0)).alias(c) for c, v in number.items()),
                     *(v.isNull().cast("double").alias(f"{c}_missing") for c, v in number.items()))


def predictions(model: PipelineModel, rows: DataFrame, low: float, high: float) -> DataFrame:
    """``rows`` with ``predicted``, kept within the range of known ratings."""
    return model.transform(rows).withColumn("predicted", F.least(F.greatest("estimate", F.lit(low)), F.lit(high)))


def satisfaction_prediction(tx: DataFrame, report_path: str, held_out_share: int = 10) -> DataFrame:
    """(transaction_id, customer_id, ingested_at, predicted) of every transaction without a rating.

    First, one rated row in ``held_out_share`` is kept out of a fit, and the errors on these rows are written to
    ``report_path``: their number, the root mean squared error, and that of always giving the mean of the fitted rows.
    The predictions come from a model fitted on all rated rows. They are null only if no row is rated.
    """
    rows = reuse(prepared(tx))
    rated, open_ = rows.where(F.col(RATING).isNotNull()), rows.where(F.col(RATING).isNull())
    out = F.pmod(F.xxhash64("transaction_id", "ingested_at"), F.lit(held_out_share)) == 0
    fitted = rated.where(~out)
    total, mean, low, high = fitted.agg(F.count("*"), F.avg(RATING), F.min(RATING), F.max(RATING)).first()
    error = lambda guess: F.sqrt(F.avg((guess - F.col(RATING)) ** 2))
    tested = predictions(prediction_pipeline().fit(fitted), rated.where(out), low, high) if total else rated.where(out).withColumn("predicted", F.lit(None).cast("double"))
    tested.agg(F.count("*").alias("held_out_rows"), error(F.col("predicted")).alias("rmse"), error(F.lit(mean).cast("double")).alias("rmse_of_mean")) \
        .write.mode("overwrite").parquet(report_path)
    low, high = rated.agg(F.min(RATING), F.max(RATING)).first()
    found = open_.withColumn("predicted", F.lit(None).cast("double")) if low is None else predictions(prediction_pipeline().fit(rated), open_, low, high)
    return found.select("transaction_id", "customer_id", "ingested_at", "predicted")
