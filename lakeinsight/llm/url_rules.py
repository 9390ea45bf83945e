"""Allow and block rules for hosts and paths, applied to URLs by a sort-merge range join.

A host's key is its labels in reverse, so a host and its subdomains are an interval of keys. URLs and rules are
sorted together by key. A sweep over them keeps a stack of the rules whose intervals are open, each nested in
the one below; a URL is judged by the nearest of them whose path fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """A row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (host and path as written) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path
    starts with the rule's. Of several, the one with the longest host wins, then the longest path, then the
    verdict that sorts last (``block`` over ``allow``). URLs that none fits get a null rule and ``default``; null URLs and
    those without ``://`` have an empty host, which no rule fits.
    """
    python_ready(pages.sparkSession)
    none = F.lit(None).cast("string")
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    urls = pages.select(host_key(host).alias("key"), F.lit(2).alias("kind"), F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), none.alias("verdict"))
    as_rows = rules.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", "verdict")
    order = ["key", "kind", F.xxhash64("id")]  # the last divides hosts with very many URLs
    ranged = stored(urls.union(as_rows).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "urls")

    # Rules of earlier parts that are still open where a part begins: those for its first host and the hosts above it.
    labels = F.split(F.col("first"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    begins = ranged.groupBy("part").agg(F.min("key").alias("first")).select("part", F.explode(above).alias("key"))
    carried = as_rows.join(begins, "key").withColumn("kind", F.lit(0)).select(ranged.columns)
    ready = ranged.union(carried).repartition("part").sortWithinPartitions("part", F.col("kind") > 0, "key", "kind")

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if row.kind < 2:
                    if not stack or stack[-1][0] != row.key:
                        stack.append((row.key, {}))
                    paths = stack[-1][1]
                    paths[row.path] = max((row.verdict, row.host), paths.get(row.path, ("", "")))
                    continue
                found.append(next(((paths[fit][1] + fit, paths[fit][0]) for _, paths in reversed(stack)
                                   if (fit := longest_prefix(row.path, paths)) is not None), (None, default)))
            if found:  # Arrow has no type for the columns of an empty frame
                out = batch.loc[batch["kind"] == 2, ["id", "host", "path"]]
                yield out.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])

    kind = urls.schema["id"].dataType.simpleString()
    return ready.mapInPandas(sweep, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)


def longest_prefix(path: str, prefixes: dict[str, object]) -> str | None:
    """The longest beginning of ``path`` among ``prefixes``."""
    if len(prefixes) < len(path):
        return max((p for p in prefixes if path.startswith(p)), key=len, default=None)
    return next((path[:n] for n in range(len(path), -1, -1) if path[:n] in prefixes), None)
