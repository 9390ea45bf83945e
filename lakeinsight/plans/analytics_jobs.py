"""Analytics jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Jobs that write files put them in a fresh folder under the session's shared
checkpoint root (see ``lakeinsight.session.run_folder``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeinsight.operators import churn, features, forecasting, profile, purchase_history, reports, satisfaction, sql_reports, windows
from lakeinsight.operators.transactions import enrich_transactions, transaction_quality_report
from lakeinsight.plans import analytics
from lakeinsight.session import reuse, run_folder
from lakeinsight.sources import lake
from lakeinsight.sources.tables import read_table, read_transactions


def load_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_transactions(read_transactions(spark, data_dir))


def run_enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tx(spark, data_dir)


def run_transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_quality_report(read_transactions(spark, data_dir),
                                      f"{run_folder(spark, 'quarantine')}/transactions")


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_segments(load_tx(spark, data_dir))


def run_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_performance(load_tx(spark, data_dir))


def run_geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_revenue(load_tx(spark, data_dir))


def run_geo_revenue_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_revenue_approx(load_tx(spark, data_dir))


def run_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_trends(load_tx(spark, data_dir))


def run_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_performance(load_tx(spark, data_dir))


def run_late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_revenue(load_tx(spark, data_dir))


def run_customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_value_summary(load_tx(spark, data_dir), read_table(spark, data_dir, "customer_profiles"))


def run_sql_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_state_revenue(spark, load_tx(spark, data_dir))


def run_sql_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_top_products(spark, load_tx(spark, data_dir))


def run_sql_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_recent_months(spark, load_tx(spark, data_dir))


def run_sql_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_reports.sql_high_value(spark, load_tx(spark, data_dir))


def run_top_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.top_per_state(load_tx(spark, data_dir))


def run_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.running_revenue(load_tx(spark, data_dir))


def run_rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rank_in_state(load_tx(spark, data_dir))


def run_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.top_transactions(load_tx(spark, data_dir))


def run_describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_stats(read_table(spark, data_dir, "customer_profiles"))


def run_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(read_table(spark, data_dir, "customer_profiles"))


def run_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.scatter_grid(read_table(spark, data_dir, "customer_profiles"))


def run_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.string_index(load_tx(spark, data_dir))


def run_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = reuse(load_tx(spark, data_dir))
    return features.assemble_features(tx, features.string_index(tx))


def run_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_drift(load_tx(spark, data_dir))


def run_ml_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ml_feature_export(load_tx(spark, data_dir), f"{run_folder(spark, 'features')}/table")


def run_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = reuse(load_tx(spark, data_dir))
    feature_table = features.ml_feature_table(tx)
    return profile.table_shape({"customer_profiles": read_table(spark, data_dir, "customer_profiles"),
                                "tx": tx, "features": feature_table})


def _landed(spark: SparkSession, data_dir: str) -> dict[str, str]:
    root = run_folder(spark, "lake")
    analytics.transactions_lake_load(spark, read_transactions(spark, data_dir), root).collect()
    return analytics.layout_paths(root)


def run_transactions_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transactions_lake_load(spark, read_transactions(spark, data_dir), run_folder(spark, "lake"))


def run_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_parquet_declared(spark, _landed(spark, data_dir)["parquet"])


def run_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_partition(spark, _landed(spark, data_dir)["partitioned"], 2025, 6)


def run_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_json_inferred(spark, _landed(spark, data_dir)["json"])


def run_analytics_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _landed(spark, data_dir)
    return analytics.analytics_report_export(spark, paths["parquet"], run_folder(spark, "exports"))


def run_external_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    total, _ = analytics.external_table_reports(spark, _landed(spark, data_dir)["parquet"])
    return total


def run_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _landed(spark, data_dir)
    return analytics.table_lifecycle(spark, paths["parquet"])


def run_analytics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.analytics_suite_run(spark, read_transactions(spark, data_dir),
                                         read_table(spark, data_dir, "customer_profiles"),
                                         run_folder(spark, "analytics-suite"))


def run_churn_risk(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    return churn.churn_risk(load_tx(spark, data_dir), as_of)


def run_revenue_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return forecasting.revenue_forecast(load_tx(spark, data_dir), as_of)


def run_satisfaction_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction.satisfaction_prediction(load_tx(spark, data_dir), f"{run_folder(spark, 'satisfaction')}/held-out-errors")


def run_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_history.purchase_history_features(load_tx(spark, data_dir))
