"""Chat conversations that cannot go on because one of their turns never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.functions.columns import WHITESPACE_CLASS, strip_whitespace


def chat_backlog(inbox: DataFrame, as_of: str | None = None) -> DataFrame:
    """Stalled conversations: the first missing turn and the questions waiting behind it, with their ages.

    Blank questions have arrived but wait for no answer. Ages are seconds up to ``as_of``, by default the
    latest arrival in ``inbox``. Copies of a message count once; negative turns are ignored.
    """
    as_of = as_of or inbox.agg(F.max("received_at").cast("string")).first()[0]
    now = F.lit(as_of).cast(inbox.schema["received_at"].dataType)
    rows = inbox.dropDuplicates(["message_id"]).where("turn >= 0").withColumn("_now", now)
    age = F.expr("timestampdiff(MICROSECOND, received_at, _now)") / 1e6
    asked = F.length(strip_whitespace(F.col("question"))) > 0
    talks = rows.groupBy("conv_id").agg(
        F.collect_set("turn").alias("turns"),
        F.sort_array(F.collect_list(F.when(asked, F.struct("turn", "message_id", age.alias("age_seconds"))))).alias("open"))
    missing = F.array_min(F.array_except(F.sequence(F.lit(0), F.size("turns")), "turns"))
    waiting = F.transform(F.filter("open", lambda m: m["turn"] > F.col("missing_turn")),
                          lambda m: F.struct(m["message_id"].alias("message_id"), m["turn"].alias("turn"),
                                             m["age_seconds"].alias("age_seconds")))
    return talks.withColumn("missing_turn", missing).withColumn("waiting", waiting).where(F.size("waiting") > 0).select(
        "conv_id", "missing_turn", F.size("waiting").alias("waiting_count"),
        F.array_max("waiting.age_seconds").alias("oldest_age_seconds"), "waiting")


CHAT_BACKLOG_SQL = f"""
WITH m AS (SELECT * FROM (SELECT DISTINCT ON (message_id) * FROM chat_inbox) WHERE turn >= 0),
gaps AS (SELECT conv_id, 0 AS turn FROM m UNION SELECT conv_id, turn + 1 FROM m EXCEPT SELECT conv_id, turn FROM m),
first_gap AS (SELECT conv_id, CAST(min(turn) AS INTEGER) AS missing_turn FROM gaps GROUP BY conv_id),
w AS (SELECT conv_id, missing_turn, message_id, turn,
        (epoch_us((SELECT max(received_at) FROM chat_inbox)) - epoch_us(received_at)) / 1e6 AS age_seconds
      FROM m JOIN first_gap USING (conv_id) WHERE turn > missing_turn AND regexp_matches(question, '[^{WHITESPACE_CLASS}]'))
SELECT conv_id, missing_turn, CAST(count(*) AS INTEGER) AS waiting_count, max(age_seconds) AS oldest_age_seconds,
  list({{'message_id': message_id, 'turn': turn, 'age_seconds': age_seconds}} ORDER BY turn, message_id) AS waiting
FROM w GROUP BY conv_id, missing_turn
"""
