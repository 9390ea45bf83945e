"""Enrichment and data-quality rules for the landed sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.functions.columns import event_date, safe_divide, strip_whitespace
from lakeinsight.sources.tables import RAW_TRANSACTION_COLUMNS, TX_COLUMNS


def enrich_columns(raw: DataFrame) -> DataFrame:
    """Add net amount, margin, event date and calendar parts in one projection."""
    date = event_date(F.col("timestamp"))
    return raw.select(
        *RAW_TRANSACTION_COLUMNS,
        (F.col("price") * F.col("quantity") * (1 - F.col("discount"))).alias("total_amount"),
        F.when(F.col("is_premium"), F.lit(0.4)).otherwise(F.lit(0.25)).alias("profit_margin"),
        date.alias("date"),
    ).select(
        *RAW_TRANSACTION_COLUMNS, "total_amount", "profit_margin", "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
    )


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """Exact repeated deliveries once.

    Deduplication shuffles on a hash of all 16 columns, so it spreads evenly even
    when one customer or state dominates.
    """
    return raw.select(*RAW_TRANSACTION_COLUMNS).dropDuplicates()


def enrich_transactions(raw: DataFrame) -> DataFrame:
    """The analysis table tx: exact repeated deliveries once, plus six derived columns."""
    return enrich_columns(distinct_deliveries(raw)).select(*TX_COLUMNS)


ENRICH_TRANSACTIONS_SQL = """
SELECT *,
  CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter
FROM (
  SELECT *,
    price * quantity * (1 - discount) AS total_amount,
    CASE WHEN is_premium THEN CAST(0.4 AS DOUBLE) ELSE CAST(0.25 AS DOUBLE) END AS profit_margin,
    CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
         THEN CAST(try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM (SELECT DISTINCT transaction_id, customer_id, product, category, price, quantity, discount,
          city, state, timestamp, customer_satisfaction, payment_method, is_premium, age_group,
          channel, ingested_at FROM transactions)
)
"""


def tx_sql(body: str) -> str:
    """Wrap a DuckDB query over ``tx`` with the enrichment as a common table expression."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH tx AS ({ENRICH_TRANSACTIONS_SQL}),\n{body[5:]}"
    return f"WITH tx AS ({ENRICH_TRANSACTIONS_SQL})\n{body}"


QUALITY_RULES = ["repeated_row", "null_customer_id", "bad_timestamp", "null_amount",
                 "zero_quantity", "zero_price", "null_state", "untrimmed_text"]
QUARANTINE_RULES = ["null_customer_id", "bad_timestamp", "null_amount"]


def _rule_flags(raw: DataFrame) -> DataFrame:
    untrimmed = (
        (F.col("customer_id") != strip_whitespace(F.col("customer_id")))
        | (F.col("city") != strip_whitespace(F.col("city")))
    )
    return raw.select(
        "*",
        F.col("customer_id").isNull().alias("null_customer_id"),
        (F.col("timestamp").isNull() | event_date(F.col("timestamp")).isNull()).alias("bad_timestamp"),
        (F.col("price").isNull() | F.col("quantity").isNull() | F.col("discount").isNull()).alias("null_amount"),
        F.coalesce(F.col("quantity") == 0, F.lit(False)).alias("zero_quantity"),
        F.coalesce(F.col("price") == 0, F.lit(False)).alias("zero_price"),
        F.col("state").isNull().alias("null_state"),
        F.coalesce(untrimmed, F.lit(False)).alias("untrimmed_text"),
    )


def quality_counts(raw: DataFrame) -> DataFrame:
    """One row per rule with failing rows and their share of all stored rows.

    Rows are first grouped on all 16 columns (which also finds repeats); every
    rule is a function of those columns, so each distinct row contributes its
    multiplicity. One shuffle on a hash of the whole row, then a global sum.
    """
    grouped = (raw.select(*RAW_TRANSACTION_COLUMNS)
               .groupBy(*RAW_TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    flags = _rule_flags(grouped)
    row_rules = [r for r in QUALITY_RULES if r != "repeated_row"]
    totals = flags.agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        *[F.sum(F.when(F.col(r), F.col("_n")).otherwise(0)).alias(r) for r in row_rules],
    )
    stacked = totals.select(
        "total_rows",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("failing_rows"))
            for r in QUALITY_RULES
        ])).alias("r"),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.failing_rows").alias("failing_rows"),
        safe_divide(F.col("r.failing_rows").cast("double"), F.col("total_rows").cast("double")).alias("share"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be reported on (no customer, no date or no amount), each once."""
    flags = _rule_flags(raw.select(*RAW_TRANSACTION_COLUMNS))
    bad = F.col("null_customer_id") | F.col("bad_timestamp") | F.col("null_amount")
    return (flags.where(bad)
            .select(*RAW_TRANSACTION_COLUMNS, *[F.col(r) for r in QUARANTINE_RULES])
            .dropDuplicates(RAW_TRANSACTION_COLUMNS))


def transaction_quality_report(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the quarantine table, then return the per-rule counts."""
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    return quality_counts(raw)


TRANSACTION_QUALITY_SQL = """
WITH f AS (
  SELECT *,
    customer_id IS NULL AS null_customer_id,
    (timestamp IS NULL OR NOT coalesce(regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)')
        AND try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS bad_timestamp,
    (price IS NULL OR quantity IS NULL OR discount IS NULL) AS null_amount,
    coalesce(quantity = 0, false) AS zero_quantity,
    coalesce(price = 0, false) AS zero_price,
    state IS NULL AS null_state,
    coalesce(customer_id <> regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')
          OR city <> regexp_replace(city, '^\\s+|\\s+$', '', 'g'), false) AS untrimmed_text
  FROM transactions
), t AS (SELECT count(*) AS n FROM f),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM transactions))
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(failing_rows AS DOUBLE) / (SELECT n FROM t) AS share
FROM (
  SELECT 'repeated_row' AS rule, (SELECT n FROM t) - (SELECT n FROM d) AS failing_rows
  UNION ALL SELECT 'null_customer_id', count_if(null_customer_id) FROM f
  UNION ALL SELECT 'bad_timestamp', count_if(bad_timestamp) FROM f
  UNION ALL SELECT 'null_amount', count_if(null_amount) FROM f
  UNION ALL SELECT 'zero_quantity', count_if(zero_quantity) FROM f
  UNION ALL SELECT 'zero_price', count_if(zero_price) FROM f
  UNION ALL SELECT 'null_state', count_if(null_state) FROM f
  UNION ALL SELECT 'untrimmed_text', count_if(untrimmed_text) FROM f
)
"""
