"""Daily revenue forecasts per product category: a recent level times a weekday pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revenue_forecast(tx: DataFrame, as_of: dt.date, days: int = 30, level_weeks: int = 12, pattern_weeks: int = 52) -> DataFrame:
    """(category, date, forecast) for each category with dated revenue and each of the ``days`` after ``as_of``.

    The level is the mean daily revenue of the last ``level_weeks``. The weekday pattern comes from up to
    ``pattern_weeks`` and is drawn towards no pattern by as much as the spread between weekdays could be chance (the
    variance within weekdays against that between them), so noise is not taken for a pattern. Days without rows count as 0
    from a category's first row on, and whole weeks are used as soon as there is one. Rows dated after ``as_of`` are not
    read. Forecasts are never negative.

    Transactions are summed by category and day before anything else, so a large category is no burden.
    """
    age = F.date_diff(F.lit(as_of), "date")
    daily = tx.where((F.col("date") <= F.lit(as_of)) & F.col("category").isNotNull() & F.col("total_amount").isNotNull()) \
        .groupBy("category", "date").agg(F.sum("total_amount").alias("revenue")).withColumn("age", age)
    known = F.max("age").over(Window.partitionBy("category")) + 1
    history = daily.withColumn("known", known).withColumn("weeks", F.least(F.floor(F.col("known") / 7), F.lit(pattern_weeks)))
    recent = F.when(F.col("weeks") > 0, 7 * F.least("weeks", F.lit(level_weeks))).otherwise(F.col("known"))
    weekdays = history.withColumn("recent", recent).groupBy("category", "weeks", "recent", F.pmod("age", F.lit(7)).alias("weekday")).agg(
        F.sum(F.when(F.col("age") < F.col("recent"), F.col("revenue"))).alias("lately"),
        F.sum(F.when(F.col("age") < 7 * F.col("weeks"), F.col("revenue"))).alias("sum"),
        F.sum(F.when(F.col("age") < 7 * F.col("weeks"), F.col("revenue") ** 2)).alias("squares"))
    mean = F.coalesce("sum", F.lit(0.0)) / F.nullif("weeks", F.lit(0))
    categories = weekdays.groupBy("category").agg(
        (F.coalesce(F.sum("lately"), F.lit(0.0)) / F.first("recent")).alias("level"), F.first("weeks").alias("weeks"), (F.sum(mean) / 7).alias("mean"),
        F.sum(mean ** 2).alias("mean_squares"), F.sum("squares").alias("squares"),
        F.map_from_entries(F.collect_list(F.struct("weekday", mean.alias("mean")))).alias("means"))
    between = F.col("weeks") * (F.col("mean_squares") - 7 * F.col("mean") ** 2) / 6
    within = (F.col("squares") - F.col("weeks") * F.col("mean_squares")) / (7 * F.nullif(F.col("weeks") - 1, F.lit(0)))
    trust = F.when(between > 0, F.greatest(1 - within / between, F.lit(0.0)))
    ahead = categories.withColumn("trust", F.coalesce(trust, F.lit(0.0))).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    usual = F.coalesce(F.try_element_at("means", F.pmod(-F.col("ahead"), F.lit(7))), F.lit(0.0)) / F.nullif("mean", F.lit(0.0))
    forecast = F.col("level") * (1 + F.col("trust") * (F.coalesce(usual, F.lit(1.0)) - 1))
    return ahead.select("category", F.date_add(F.lit(as_of), F.col("ahead")).alias("date"), F.greatest(forecast, F.lit(0.0)).alias("forecast"))
