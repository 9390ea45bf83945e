"""Named input tables of a data folder, with declared schemas for raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 declared columns of the sales feed, all nullable, plus the landing time.
RAW_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("customer_satisfaction", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("is_premium", T.BooleanType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_TRANSACTION_COLUMNS = [f.name for f in RAW_TRANSACTION_SCHEMA.fields]

DERIVED_TRANSACTION_FIELDS = [
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("profit_margin", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
]

# The 22 columns of the enriched transaction table.
TX_SCHEMA = T.StructType(RAW_TRANSACTION_SCHEMA.fields + DERIVED_TRANSACTION_FIELDS)
TX_COLUMNS = [f.name for f in TX_SCHEMA.fields]

# The external SQL table declares every tx column except the landing time.
EXTERNAL_TX_SCHEMA = T.StructType([f for f in TX_SCHEMA.fields if f.name != "ingested_at"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (one Parquet dataset per table)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with the declared 16-column schema."""
    return spark.read.schema(RAW_TRANSACTION_SCHEMA).parquet(table_path(data_dir, "transactions"))
