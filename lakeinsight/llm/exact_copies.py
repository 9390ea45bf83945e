"""Equal texts, found by naming their blocks.

A text is cut into blocks of a fixed number of bytes. Blocks are sorted together by their bytes, and equal
blocks get the same integer as their name. Then adjacent names are paired and each distinct pair gets a name,
until one name is left for each text. Texts of the same length have equal names exactly when they are equal:
no hash decides, so no collision can. All of it is DataFrame operations.

Names and groups are stored before rows are joined to them. Aggregated within the same stage, they would keep Spark from
splitting a block or a group that many texts share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import stored


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = 16384) -> DataFrame:
    """A row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts the one with the largest id is kept (nulls are smallest; of repeated ids, one
    row). Null texts count as empty. ``docs`` is read more than once and should be a stored table.
    """
    data = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.sha2(data, 256).alias("sha"), data.cast("binary").alias("data"))
    size = F.octet_length("data")
    parts = F.greatest(F.ceil(size / block), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.substring("data", i * block + 1, F.lit(block)))
    blocks = rows.select("row", "id", "sha", size.alias("bytes"), parts.alias("parts"), F.posexplode(cut).alias("at", "block"))
    # Blocks found once are most of the text; only the others have to be stored with a name, which is odd. Own names are even.
    own = F.monotonically_increasing_id() * 2
    names = stored(blocks.select("block", own.alias("own")).groupBy("block").agg((F.min("own") + 1).alias("name"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "block-names")
    first = stored(blocks.withColumn("own", own).join(names, "block", "left").select(
        "row", "at", F.coalesce("name", "own").alias("name"), "bytes", "parts", *(F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("id", "sha"))), "blocks")

    most = first.agg(F.max("parts")).first()[0] or 1
    level = first.where("parts > 1").select("row", "at", "name")
    while most > 1:
        half = lambda side: F.max(F.when(F.col("at") % 2 == side, F.col("name")))
        pairs = stored(level.groupBy("row", F.floor(F.col("at") / 2).alias("pair"))
                       .agg(half(0).alias("left"), F.coalesce(half(1), F.lit(-1)).alias("right")), "pairs")
        names = stored(pairs.select("left", "right", F.monotonically_increasing_id().alias("name"))
                       .groupBy("left", "right").agg(F.min("name").alias("name")), "pair-names")
        level = stored(pairs.join(names, ["left", "right"]).select("row", F.col("pair").alias("at"), "name"), "names")
        most = (most + 1) // 2

    heads = first.where("at = 0")
    named = heads.where("parts = 1").select("row", "id", "sha", "bytes", "name").union(
        heads.where("parts > 1").drop("name").join(level.select("row", "name"), "row").select("row", "id", "sha", "bytes", "name"))
    groups = stored(named.groupBy("bytes", "name").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["bytes", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    last = stored(copy_groups(docs, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("keep_id"))), "kept")
    keep = last.where("kept").select(F.col(id_col).alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"))
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    left = docs.join(keep, docs[id_col].eqNullSafe(keep["_keep_id"]) & (sha == keep["_keep_sha"]))
    if not last.where("not kept").isEmpty():  # the same row more than once
        left = left.dropDuplicates(["_keep_id", "_keep_sha"])
    return left.select(*(docs[c] for c in docs.columns))
