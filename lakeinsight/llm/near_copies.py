"""Near-duplicate documents: BagMinHash signatures, banding, and exact overlap of word shingles.

Equal texts are folded to one document first. Documents that agree in a band of their signatures are
candidates; candidates that hang together are compared by the exact weighted Jaccard similarity of their
shingle bags. A class is what such links connect.

Within a connected set of candidates, every document is compared with the set's first one. Those not linked to
it are then compared with all documents of the set, in blocks. Links between two documents that are both
linked to the first cannot change the classes, so nothing is lost, and a large family of copies of one text
costs a comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.bagminhash import shingles, signatures
from lakeinsight.llm.components import connected_components
from lakeinsight.llm.stored import free_memory, python_ready, stored
from lakeinsight.llm.text_arrays import flat_chunks, mix


#: Hash values by which candidates are known before the exact join; as many integers at most are broadcast (2 MB).
_SLOTS = 1 << 19


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                      width: int = 5, bands: int = 40, rows: int = 7, block: int = 256) -> DataFrame:
    """A row per row of ``docs``: the id, ``class_id`` (smallest id of the class), ``class_size`` and ``kept``.

    With the default bands, a pair of similarity 0.8 shares a band with probability 0.9999, and more similar
    pairs more often. Null texts count as empty. Texts without words equal only texts that are the same.
    Every row is a document of its own, also where ids are null or repeated. One row of each class is kept, the one
    with the smallest id.
    """
    return _classes(docs, id_col, text_col, similarity, width, bands, rows, block).drop("sha").withColumnRenamed("id", id_col)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, where no two rows have both the same id and the same text."""
    kept = stored(_classes(docs, id_col, text_col).where("kept").select(F.col("id").alias("_id"), F.col("sha").alias("_sha")).distinct(), "kept")
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_id"]) & (_sha(docs[text_col]) == kept["_sha"]), "left_semi")


def _sha(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _classes(docs: DataFrame, id_col: str, text_col: str, similarity: float = 0.8, width: int = 5, bands: int = 40,
             rows: int = 7, block: int = 256) -> DataFrame:
    python_ready(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows are numbered where they are stored, as numbers given in a second reading could differ; hence the text is stored too.
    marked = stored(docs.select(F.monotonically_increasing_id().alias("node"), F.col(id_col).alias("id"), text.alias("text"),
                                _sha(F.col(text_col)).alias("sha"), _band_keys(width, bands, rows)(text).alias("keys")), "bands")
    first = stored(marked.groupBy("sha").agg(F.min("node").alias("first")), "texts")
    member = marked.join(first, (marked["sha"] == first["sha"]) & (F.col("node") == F.col("first")), "left_semi") \
        .select("node", F.explode("keys").alias("key"))
    # What rows are joined to is stored first, so that Spark can split a key or class that many of them share.
    leader = stored(member.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last"), "leaders")
    near = connected_components(member.join(leader, "key").where("node <> first")
                                .select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = _links(marked.select("node", "text"), stored(near, "candidates"), similarity, width, block)
    copies = marked.select("node", "sha").join(first, "sha").select("node", "first")
    classes = connected_components(links.union(copies.where("node <> first")))
    named = marked.select("node", "id", "sha").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    sizes = stored(named.groupBy("class").agg(F.count("*").alias("class_size"), F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("least")), "classes")
    return named.join(sizes, "class").select("id", F.col("least.id").alias("class_id"), "class_size",
                                             (F.col("node") == F.col("least.node")).alias("kept"), "sha")


def _band_keys(width: int, bands: int, rows: int):
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = mix(np.arange(1, bands * rows + 1)).reshape(bands, rows) | np.uint64(1)
        for texts in batches:
            out = []
            for a, b in flat_chunks(texts.tolist()):
                owner, hashed, counts = shingles(texts.iloc[a:b].tolist(), width)
                signs = signatures(owner, hashed, counts, b - a, bands * rows).reshape(-1, bands, rows)
                found = mix((signs * weights).sum(axis=2)).view(np.int64)
                some = np.bincount(owner, minlength=b - a) > 0
                out += [found[i] if some[i] else found[i][:0] for i in range(b - a)]
            yield pd.Series(out, index=texts.index, dtype=object)
        free_memory()
    return keys


def _bags(width: int):
    @F.pandas_udf("array<long>")
    def bags(texts: pd.Series) -> pd.Series:
        """Each shingle as often as it occurs, every occurrence with a number of its own, so that bags are sets."""
        out = []
        for a, b in flat_chunks(texts.tolist()):
            owner, hashed, counts = shingles(texts.iloc[a:b].tolist(), width)
            level = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            each = mix(np.repeat(hashed, counts) + level.astype(np.uint64)).view(np.int64)
            size = np.bincount(owner, weights=counts, minlength=b - a).astype(np.int64)
            out += np.split(each, np.cumsum(size)[:-1])
        return pd.Series(out, index=texts.index, dtype=object)
    return bags


def _links(texts: DataFrame, near: DataFrame, similarity: float, width: int, block: int) -> DataFrame:
    """(a, b): links that connect what links of at least ``similarity`` connect within each candidate set."""
    # Texts of most other documents are left out before the rest is shuffled, by a table of hashes that cannot outgrow _SLOTS.
    slot = F.pmod(F.xxhash64("node"), F.lit(_SLOTS)).cast("int").alias("slot")
    some = texts.select("*", slot).join(F.broadcast(near.select(slot).distinct()), "slot", "left_semi").drop("slot")
    bags = stored(some.join(near, "node").select("component", "node", _bags(width)("text").alias("bag")), "bags")
    head = bags.where("node = component").select("component", F.col("bag").alias("head"))
    shared = F.size(F.array_intersect("bag", "head"))
    alike = shared >= similarity * (F.size("bag") + F.size("head") - shared)
    # Stored before it is grouped: grouping in the same job would keep Spark from splitting a large set in the join.
    compared = stored(bags.join(head, "component").where("node <> component")
                      .select("component", "node", alike.alias("linked")), "compared")
    star = compared.groupBy("component", "node").agg(F.max("linked").alias("linked"))
    sets = star.groupBy("component").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("open")) \
        .where("open > 0 and n > 1").select("component", F.ceil(F.col("n") / block).cast("int").alias("n"),
                                            F.ceil(F.col("open") / block).cast("int").alias("open"))
    spread = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rest = star.where(~F.col("linked")).select("component", "node")
    left = bags.join(rest, ["component", "node"], "left_semi").join(sets, "component") \
        .withColumn("i", spread("open")).withColumn("j", every("n")).select("component", "i", "j", "node", "bag")
    right = bags.where("node <> component").join(sets, "component") \
        .withColumn("j", spread("n")).withColumn("i", every("open")).select("component", "i", "j", "node", "bag") \
        .toDF("component_", "i_", "j_", "node", "bag")

    def compare(open_: pd.DataFrame, all_: pd.DataFrame) -> pd.DataFrame:
        if not len(open_) or not len(all_):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = open_["node"].to_numpy(), all_["node"].to_numpy()
        return spanning(a, b, jaccard(list(open_["bag"]), list(all_["bag"])) >= similarity)

    more = left.groupBy("component", "i", "j").cogroup(right.groupBy("component_", "i_", "j_")).applyInPandas(compare, "a long, b long")
    return star.where("linked").select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)


def jaccard(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The similarity of each set on the left with each on the right, from products of 0/1 matrices."""
    sizes = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    values, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    both = np.zeros((len(left), len(right)))
    for start in range(0, len(values), columns):
        a, b = np.searchsorted(place, (start, start + columns))
        has = np.zeros((len(left) + len(right), columns), dtype=np.float32)
        has[row[a:b], place[a:b] - start] = 1
        both += has[:len(left)] @ has[len(left):].T
    return both / np.maximum(sizes[0][:, None] + sizes[1][None, :] - both, 1)


def spanning(a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that connect whatever the marked pairs connect, at most one for each document."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    out = []
    for i, j in zip(*np.nonzero(linked), strict=True):
        if (x := find(int(a[i]))) != (y := find(int(b[j]))):
            root[x] = y
            out.append((int(a[i]), int(b[j])))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
