"""How often retrieval finds the passages known to answer a question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.operators import knn
from lakeinsight.operators.models import materialize


def usable(vector: str, dimension: int) -> Column:
    """Whether a vector has ``dimension`` finite values that are not all 0."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def judged_hits(passages: DataFrame, questions: DataFrame, relevance: DataFrame, k: int, dimension: int = 128) -> DataFrame:
    """(question_id, category, question, n_relevant, ranks) of each question with relevant passages.

    ``ranks`` are the ranks, among the k nearest passages, of those that are relevant. Judgements count once, and only
    if question and passage exist. A question whose vector is unusable has no hits.
    """
    known = relevance.select("question_id", "passage_id").distinct() \
        .join(passages.select("passage_id"), "passage_id", "left_semi").join(questions.select("question_id"), "question_id", "left_semi")
    hits = knn.knn_exact(questions.where(usable("vector", dimension)), passages.where(usable("vector", dimension)), k, query_id="question_id", point_id="passage_id") \
        .select(F.col("query_id").alias("question_id"), F.col("point_id").alias("passage_id"), "rank")
    found = known.join(hits, ["question_id", "passage_id"], "left").groupBy("question_id").agg(
        F.count("*").alias("n_relevant"), F.array_sort(F.collect_list("rank")).alias("ranks"))
    return questions.select("question_id", "category", "question").join(found, "question_id")


def retrieval_evaluation(passages: DataFrame, questions: DataFrame, relevance: DataFrame, misses_path: str,
                         cutoffs: tuple[int, ...] = (1, 3, 4), dimension: int = 128) -> DataFrame:
    """(category, k, questions, hit_rate, recall, mrr) for each category and cutoff; a null category is one too.

    ``hit_rate`` is the share of questions with a relevant passage among the first k, ``recall`` the mean share of a
    question's relevant passages that are among them, and ``mrr`` the mean of 1 / rank of the first one (0 if none). The
    questions without any at the largest cutoff are written to ``misses_path`` with what they should have found.
    """
    judged = materialize(judged_hits(passages, questions, relevance, max(cutoffs), dimension), "judged-hits")
    missed = judged.where(F.size("ranks") == 0).select("question_id", "category", "question")
    wanted = relevance.select("question_id", "passage_id").distinct().join(passages.select("passage_id", "text"), "passage_id")
    missed.join(wanted, "question_id").write.mode("overwrite").parquet(misses_path)
    within = judged.withColumn("k", F.explode(F.array(*map(F.lit, cutoffs)))).withColumn("found", F.filter("ranks", lambda r: r <= F.col("k")))
    first = F.coalesce(1 / F.array_min("found"), F.lit(0.0))
    return within.groupBy("category", "k").agg(
        F.count("*").alias("questions"), F.avg((F.size("found") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.size("found") / F.col("n_relevant")).alias("recall"), F.avg(first).alias("mrr"))


#: The vectors of passages and questions are compared pair by pair.
RETRIEVAL_EVALUATION_SQL = """
WITH ok AS (SELECT passage_id, CAST(vector AS DOUBLE[]) AS v FROM passages WHERE len(vector) = 128
            AND list_bool_and(list_transform(vector, lambda x: isfinite(x))) AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
asked AS (SELECT question_id, CAST(vector AS DOUBLE[]) AS v FROM judged_questions WHERE len(vector) = 128
          AND list_bool_and(list_transform(vector, lambda x: isfinite(x))) AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
hits AS (SELECT question_id, passage_id, rank FROM (
    SELECT question_id, passage_id, row_number() OVER (PARTITION BY question_id ORDER BY round(list_cosine_similarity(asked.v, ok.v), 6) DESC, passage_id) AS rank
    FROM asked, ok) WHERE rank <= 4),
known AS (SELECT DISTINCT r.question_id, r.passage_id, j.category FROM relevance r JOIN passages USING (passage_id) JOIN judged_questions j ON j.question_id = r.question_id),
per AS (SELECT question_id, any_value(category) AS category, k, count(*) AS wanted, count(rank) AS found, min(rank) AS best
        FROM (SELECT known.*, k, CASE WHEN rank <= k THEN rank END AS rank
              FROM known CROSS JOIN (VALUES (1), (3), (4)) c(k) LEFT JOIN hits USING (question_id, passage_id)) GROUP BY question_id, k)
SELECT category, k, count(*) AS questions, avg(CASE WHEN found > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate, avg(found / wanted) AS recall, avg(coalesce(1.0 / best, 0)) AS mrr
FROM per GROUP BY category, k
"""
