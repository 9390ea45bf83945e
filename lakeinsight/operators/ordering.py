"""Positions of values within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.session import reuse


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def value_positions(df: DataFrame, keys: list[str], value: str, descending: bool = False,
                    ranges: int | None = None) -> DataFrame:
    """(keys, value, n, before, total) for each distinct value of each group.

    ``n`` rows of the group have the value, ``before`` rows come ahead of it in the chosen order, and the group has
    ``total`` rows. Equal values are counted before anything is sorted, so a value that fills a group is one row. The
    distinct values are sorted into ranges over all groups, as many as the session has shuffle partitions (or
    ``ranges``); rows are counted along each range, and what earlier ranges of the group hold is added.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("n"))
    along = [*map(F.col, keys), order]
    spread = counted.repartitionByRange(ranges, *along) if ranges else counted.repartitionByRange(*along)
    spread = reuse(spread.withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = spread.groupBy(*keys, "_range").agg(F.sum("n").alias("_held")).select(
        *keys, "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_held").over(group).alias("total"))
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = spread.withColumn("_inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return join_null_safe(counts, held, [*keys, "_range"]).select(
        *keys, value, "n", (F.col("_earlier") + F.col("_inside")).alias("before"), "total")
