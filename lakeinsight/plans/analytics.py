"""The analytics flow: land transactions in three layouts, report, export, build
features, and answer SQL reports on an external table over the stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeinsight.operators import features, profile, reports, sql_reports, windows
from lakeinsight.operators.models import materialize
from lakeinsight.operators.transactions import distinct_deliveries, enrich_columns
from lakeinsight.plans.stages import Stage, compute, run_stages
from lakeinsight.sources import catalog, lake
from lakeinsight.sources.tables import TX_COLUMNS


#: Parquet options for stored rows that few tasks read: long texts in order share their beginnings in the second format version.
TIGHT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.writer.version": "v2"}


def layout_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"parquet": f"{root}/parquet", "partitioned": f"{root}/partitioned", "json": f"{root}/json"}


def transactions_lake_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store the distinct deliveries once, write the three layouts of the enriched rows
    from that copy, then read each layout back and count it.

    The few writers of the flat layouts read only the raw columns, tightly compressed, and derive the others. Rows are
    stored in order of time: neighbouring times share most of their digits, which takes less space the more rows there are."""
    paths = layout_paths(root)
    in_time = ["timestamp", "transaction_id"]
    deliveries = distinct_deliveries(raw).repartitionByRange(*in_time).sortWithinPartitions(*in_time)
    tx = enrich_columns(materialize(deliveries, "deliveries", **TIGHT)).select(*TX_COLUMNS)
    lake.write_parquet(tx, paths["parquet"], max_files=4)
    lake.write_partitioned(tx, paths["partitioned"])
    lake.write_json(tx, paths["json"], max_files=2)
    back = {
        "parquet": spark.read.parquet(paths["parquet"]),
        "partitioned": spark.read.parquet(paths["partitioned"]),
        "json": lake.read_json_inferred(spark, paths["json"]),
    }
    out = None
    for name, df in back.items():
        part = lake.count_layout(df, name)
        out = part if out is None else out.unionByName(part)
    return out


REPORTS = {
    "customer_segments": reports.customer_segments,
    "product_performance": reports.product_performance,
    "geo_revenue": reports.geo_revenue,
    "time_trends": reports.time_trends,
    "channel_performance": reports.channel_performance,
    "top_per_state": windows.top_per_state,
}
EXPORTED = ("customer_segments", "product_performance")


def analytics_report_export(spark: SparkSession, parquet_path: str, export_root: str) -> DataFrame:
    """Six reports over the stored Parquet layout; two of them exported as single CSV files. An earlier export is replaced."""
    tx = lake.read_parquet_declared(spark, parquet_path)
    rows = []
    for name, build in REPORTS.items():
        report = build(tx)
        if name in EXPORTED:
            lake.write_csv(report, f"{export_root.rstrip('/')}/{name}")
            report = lake.read_csv_text(spark, f"{export_root.rstrip('/')}/{name}")
        else:  # stored, so that all its measures are computed and not only its rows counted
            report.write.mode("overwrite").parquet(f"{export_root.rstrip('/')}/{name}")
            report = spark.read.schema(report.schema).parquet(f"{export_root.rstrip('/')}/{name}")
        rows.append(report.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(name in EXPORTED).alias("exported")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def external_table_reports(spark: SparkSession, parquet_path: str, table: str = "transactions"
                           ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Declare the external table over the stored files and run the SQL reports on it."""
    catalog.register_external_table(spark, table, parquet_path)
    results = {name: sql_reports.run_report(spark, text, table)
               for name, text in sql_reports.SQL_REPORTS.items()}
    for report in results.values():
        compute(report)
    total = sql_reports.run_report(spark, sql_reports.TOTAL_RECORDS, table)
    return total, results


LIFECYCLE_SCHEMA = T.StructType([
    T.StructField("renamed_rows", T.LongType()),
    T.StructField("table_exists", T.BooleanType()),
    T.StructField("files_rows", T.LongType()),
])


def table_lifecycle(spark: SparkSession, parquet_path: str, table: str = "transactions",
                    renamed: str = "transactions_v1") -> DataFrame:
    """Rename, count, drop twice, then count the files directly: external files survive."""
    catalog.drop_table(spark, renamed)
    catalog.drop_table(spark, table)  # it may be declared over other files
    catalog.register_external_table(spark, table, parquet_path)
    catalog.rename_table(spark, table, renamed)
    renamed_rows = spark.table(renamed).count()
    catalog.drop_table(spark, renamed)
    catalog.drop_table(spark, renamed)
    exists = catalog.table_exists(spark, renamed)
    files_rows = spark.read.parquet(parquet_path).count()
    return spark.createDataFrame([(renamed_rows, exists, files_rows)], LIFECYCLE_SCHEMA)


def analytics_suite_run(spark: SparkSession, raw: DataFrame, profiles: DataFrame, root: str) -> DataFrame:
    """The whole analytics flow as one job of dependent stages."""
    root = root.rstrip("/")
    paths = layout_paths(f"{root}/lake")

    def external(_):
        return external_table_reports(spark, paths["parquet"])[0]

    stages = [
        Stage("describe_stats", lambda _: profile.describe_stats(profiles)),
        Stage("histogram", lambda _: profile.histogram(profiles)),
        Stage("transactions_lake_load", lambda _: transactions_lake_load(spark, raw, f"{root}/lake")),
        Stage("analytics_report_export",
              lambda _: analytics_report_export(spark, paths["parquet"], f"{root}/exports"),
              needs=["transactions_lake_load"]),
        Stage("ml_feature_export",
              lambda _: features.ml_feature_export(lake.read_parquet_declared(spark, paths["parquet"]),
                                                   f"{root}/features"),
              needs=["transactions_lake_load"]),
        Stage("external_table_reports", external, needs=["transactions_lake_load"]),
    ]
    report, _ = run_stages(spark, stages)
    return report
