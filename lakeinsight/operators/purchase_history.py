"""What was known of a customer on each morning they bought something: training features that don't leak the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.operators.transactions import tx_sql

# Decimals add up to the same sum in any order, and what is taken off a sum again leaves nothing behind.
EXACT = "decimal(28,10)"


def purchase_history_features(tx: DataFrame, days: int = 30) -> DataFrame:
    """One row per customer and day of purchase, over what was known of the customer's purchases before that day.

    A purchase is known from the day after it was made and had landed, and recent for ``days`` days after it was made.
    So each purchase changes its customer's figures on at most three days: when it is made, known, and no longer recent.
    Changes are added up per customer and day before anything is shuffled; a customer with a third of all purchases has
    no more rows to go through than days. Rows without customer or date are left out, and amounts that are no finite
    numbers under 10^18 are skipped like nulls.
    """
    bought = tx.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()).select(
        "customer_id", "date", F.expr(f"try_cast(total_amount AS {EXACT})").alias("amount"),
        F.expr(f"try_cast(customer_satisfaction AS {EXACT})").alias("rating"),
        F.when(F.col("ingested_at").isNotNull(), F.date_add(F.greatest("date", F.to_date("ingested_at")), 1)).alias("known"))
    recent = F.col("known") <= F.date_add("date", days)
    nothing = F.lit(None)

    def change(day, asked=False, purchases=0, recent_purchases=F.lit(0), revenue=nothing, latest=nothing, rating=nothing):
        return F.struct(day.alias("day"), F.lit(asked).alias("asked"), F.lit(purchases).alias("purchases"),
                        recent_purchases.alias("recent"), revenue.cast(EXACT).alias("revenue"), latest.cast("date").alias("latest"),
                        rating.cast(EXACT).alias("rating"))

    changes = bought.select("customer_id", F.inline(F.array(
        change(F.col("date"), asked=True),
        change(F.col("known"), purchases=1, recent_purchases=F.when(recent, 1).otherwise(0), revenue=F.when(recent, F.col("amount")),
               latest=F.col("date"), rating=F.col("rating")),
        change(F.when(recent, F.date_add("date", days + 1)), recent_purchases=F.lit(-1), revenue=-F.col("amount")))))
    daily = changes.where(F.col("day").isNotNull()).groupBy("customer_id", "day").agg(
        F.max("asked").alias("asked"), F.sum("purchases").alias("purchases"), F.sum("recent").alias("recent"),
        F.sum("revenue").alias("revenue"), F.max("latest").alias("latest"), F.sum("rating").alias("rating"), F.count("rating").alias("ratings"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ratings = F.sum("ratings").over(so_far)
    return daily.select(
        "customer_id", F.col("day").alias("date"), "asked", F.sum("purchases").over(so_far).alias("purchases"),
        F.sum("recent").over(so_far).alias(f"purchases_{days}d"),
        F.coalesce(F.sum("revenue").over(so_far).cast("double"), F.lit(0.0)).alias(f"revenue_{days}d"),
        F.datediff("day", F.max("latest").over(so_far)).alias("days_since_last"),
        F.when(ratings > 0, F.sum("rating").over(so_far).cast("double") / ratings).alias("avg_satisfaction")).where("asked").drop("asked")


PURCHASE_HISTORY_SQL = tx_sql("""
SELECT d.customer_id, d.date, count(t.date) AS purchases,
       count(t.date) FILTER (WHERE t.date >= d.date - 30) AS purchases_30d,
       coalesce(sum(t.total_amount) FILTER (WHERE t.date >= d.date - 30), 0.0) AS revenue_30d,
       CAST(date_diff('day', max(t.date), d.date) AS INTEGER) AS days_since_last, avg(t.customer_satisfaction) AS avg_satisfaction
FROM (SELECT DISTINCT customer_id, date FROM tx WHERE customer_id IS NOT NULL AND date IS NOT NULL) d
LEFT JOIN tx t ON t.customer_id = d.customer_id AND t.date < d.date AND CAST(t.ingested_at AS DATE) < d.date
GROUP BY d.customer_id, d.date
""")
