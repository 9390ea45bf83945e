"""Search by words and by meaning together, so that rare names and codes that vectors blur are found too."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.operators import knn
from lakeinsight.operators.evaluation import usable
from lakeinsight.session import reuse, ship_package


def words(text: Column) -> Column:
    """Runs of letters and decimal digits, lower-cased, in text order; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def keyword_search(questions: DataFrame, passages: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
    """The k passages of highest keyword score above 0 for each question: (query_id, rank, point_id, score).

    A word counts the more, the fewer passages hold it (BM25 with k1 = 1.2 and b = 0.75). Passages are scored where they
    lie: every task gets blocks of at most ``block_rows`` questions with the weights of their words, and only its k best
    passages for each question leave it. A word that is in most passages therefore makes no rows.
    """
    ship_package(questions.sparkSession)
    texts = reuse(passages.select(F.col("passage_id").alias("point_id"), words(F.col("text")).alias("words")))
    n_texts, mean_length = texts.agg(F.count("*"), F.avg(F.size("words"))).first()
    asked = questions.select(F.col("question_id").alias("query_id"), F.explode(F.array_distinct(words(F.col("question")))).alias("word"))
    holding = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    weight = F.log(1 + (F.lit(n_texts) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = reuse(asked.join(holding, "word").select("query_id", "word", weight.alias("weight")))
    blocks = max(1, math.ceil(weighted.select("query_id").distinct().count() / block_rows))
    hits = None
    for i in range(blocks):
        block = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i) if blocks > 1 else weighted
        found = texts.mapInPandas(_search(block.toPandas(), mean_length or 1.0, k), knn.HIT_SCHEMA)
        hits = found if hits is None else hits.unionByName(found)
    return knn.rank_hits(hits, k)


def _search(weighted: pd.DataFrame, mean_length: float, k: int, questions: int = 256, rows: int = 2048):
    """A task's part of a keyword search, for ``questions`` questions and ``rows`` passages at a time."""
    ids = np.unique(weighted["query_id"].to_numpy())
    groups = []
    for start in range(0, len(ids), questions):
        some = ids[start:start + questions]
        part = weighted[weighted["query_id"].isin(some)]
        codes, vocabulary = pd.factorize(part["word"])
        weights = np.zeros((len(some), len(vocabulary)))
        weights[np.searchsorted(some, part["query_id"]), codes] = part["weight"]
        groups.append((some, pd.Index(vocabulary), weights))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits: list[pd.DataFrame] = []
        for texts in knn.joined_batches(batches, rows):
            lengths = texts["words"].map(len).to_numpy()
            row, word = np.repeat(np.arange(len(texts)), lengths), np.concatenate([*texts["words"], np.array([], dtype=object)])
            for some, vocabulary, weights in groups:
                code = vocabulary.get_indexer(word)
                present, column = np.unique(code[code >= 0], return_inverse=True)
                times = np.bincount(row[code >= 0] * len(present) + column, minlength=len(texts) * len(present)).reshape(len(texts), -1)
                if len(present):
                    worth = 2.2 * times / (times + 0.3 + 0.9 * lengths[:, None] / mean_length)
                    found = knn.top_k_block(some, weights[:, present], texts["point_id"].to_numpy(), worth, k, False)
                    hits.append(found[found["score"] > 0])
            hits = [knn.best_hits(hits, k)] if hits else []
        yield from hits

    return run


def hybrid_search(passages: DataFrame, questions: DataFrame, k: int = 4, listed: int = 20, dimension: int = 128) -> DataFrame:
    """(question_id, rank, passage_id, score, keyword_rank, vector_rank): the k best passages of each question.

    A passage scores 1 / (60 + rank) for each of the two lists, by words and by vectors, that has it among its first
    ``listed``. Scores equal after rounding to 6 decimals tie, and the smaller passage_id comes first. A question or
    passage with an unusable vector is still found by its words.
    """
    by_words = keyword_search(questions, passages, listed).select("query_id", "point_id", F.col("rank").alias("keyword_rank"))
    by_vectors = knn.knn_exact(questions.where(usable("vector", dimension)), passages.where(usable("vector", dimension)), listed,
                               query_id="question_id", point_id="passage_id").select("query_id", "point_id", F.col("rank").alias("vector_rank"))
    score = sum(F.coalesce(1 / (60 + F.col(c)), F.lit(0.0)) for c in ("keyword_rank", "vector_rank"))
    best = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), "point_id")
    both = by_words.join(by_vectors, ["query_id", "point_id"], "full").withColumn("score", score)
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("query_id").alias("question_id"), "rank", F.col("point_id").alias("passage_id"), "score", "keyword_rank", "vector_rank")


#: Words and vectors of questions and passages are compared pair by pair.
HYBRID_SEARCH_SQL = r"""
WITH texts AS (SELECT passage_id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM passages),
times AS (SELECT passage_id, word, length, count(*) AS f FROM (SELECT passage_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
holding AS (SELECT word, count(*) AS n FROM times GROUP BY word),
size AS (SELECT count(*) AS n_texts, avg(len(words)) AS mean_length FROM texts),
asked AS (SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{Nd}]+'))) AS word FROM judged_questions),
worded AS (SELECT question_id, passage_id, sum(ln(1 + (n_texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)) AS s
           FROM asked JOIN times USING (word) JOIN holding USING (word) CROSS JOIN size GROUP BY question_id, passage_id),
ok AS (SELECT passage_id, CAST(vector AS DOUBLE[]) AS v FROM passages WHERE len(vector) = 128
       AND list_bool_and(list_transform(vector, lambda x: isfinite(x))) AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
meant AS (SELECT question_id, passage_id, list_cosine_similarity(q.v, ok.v) AS s FROM ok, (
          SELECT question_id, CAST(vector AS DOUBLE[]) AS v FROM judged_questions WHERE len(vector) = 128
          AND list_bool_and(list_transform(vector, lambda x: isfinite(x))) AND list_bool_or(list_transform(vector, lambda x: x <> 0))) q),
k AS (SELECT question_id, passage_id, row_number() OVER (PARTITION BY question_id ORDER BY round(s, 6) DESC, passage_id) AS keyword_rank FROM worded),
v AS (SELECT question_id, passage_id, row_number() OVER (PARTITION BY question_id ORDER BY round(s, 6) DESC, passage_id) AS vector_rank FROM meant),
fused AS (SELECT question_id, passage_id, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score, keyword_rank, vector_rank
          FROM (SELECT * FROM k WHERE keyword_rank <= 20) FULL JOIN (SELECT * FROM v WHERE vector_rank <= 20) USING (question_id, passage_id))
SELECT question_id, CAST(rank AS INTEGER) AS rank, passage_id, score, CAST(keyword_rank AS INTEGER) AS keyword_rank, CAST(vector_rank AS INTEGER) AS vector_rank
FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, passage_id) AS rank FROM fused) WHERE rank <= 4
"""
