"""Quality rules whose thresholds keep the share of good documents that they reject under a limit.

A rule rejects documents in which something, such as symbols, is too frequent. How frequent is too frequent is not
set by hand: documents labelled good and held back for this purpose show how many good ones each cutoff would
reject. A cutoff may be used only if an exact binomial test shows that its rate of false rejections lies under the
rule's share of the allowed risk, in each stratum (such as a language) by itself. Cutoffs of a rule are tested from the
laxest to the strictest up to the first that fails, which needs no correction; rules and strata are corrected for by
dividing the error probability among them. Any of the cutoffs that pass can be chosen freely, so the one that
tells good from bad labels best is taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored
from lakeinsight.llm.text_arrays import flat_chunks
from lakeinsight.llm.words import pair_names, word_names, words_of

SPACES = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
IN_WORD = np.array([b not in SPACES for b in range(256)])
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

#: What each rule looks at, in thousandths: high values are suspicious.
RULES = {
    "symbols": "1000 * n_symbols div nullif(word_chars, 0)",
    "capitals": "1000 * n_capitals div nullif(word_chars, 0)",
    "repeated lines": "1000 * n_dup_lines div nullif(n_lines, 0)",
    "repeated words": "1000 * n_repeat_words div nullif(n_words, 0)",
    "short words": "1000 * n_words div nullif(word_chars, 0)",
    "long words": "1000 - 1000 * n_words div nullif(word_chars, 0)",
}


def repeated_words(names: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many words of each text lie in windows of five words that the text holds twice or more."""
    if len(names) < 5:
        return np.zeros(texts, dtype=np.int64)
    own = pair_names(owner, names)  # words of different texts differ
    two = pair_names(own[:-1], own[1:])
    five = pair_names(pair_names(two[:-3], two[2:-1]), own[4:])
    again = (np.bincount(five)[five] > 1) & (owner[4:] == owner[:-4])
    edges = np.zeros(len(names) + 1, dtype=np.int64)
    edges[:-5] += again
    edges[5:] -= again
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=texts)


def text_measures(texts: Sequence[str]) -> np.ndarray:
    """The columns ``MEASURES`` of each text."""
    words = words_of(texts, IN_WORD)
    rows = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        without = lambda signs, data=data: len(data) - len(data.translate(None, signs))
        lines = [line for line in data.split(b"\n") if line.strip()]
        rows.append((len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), without(CAPITALS), len(lines)))
    chars, symbols, again, capitals, lines = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    repeats = repeated_words(word_names(words), words.owner, len(texts))
    return np.stack([np.bincount(words.owner, minlength=len(texts)), chars, symbols, again, repeats, capitals, lines], axis=1)


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """(id, stratum) and ``MEASURES`` of each row; null texts count as empty."""
    python_ready(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [text_measures(texts.iloc[a:b].tolist()) for a, b in flat_chunks(texts.tolist())]
            yield pd.DataFrame(np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *parts]), columns=MEASURES)

    return docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), measure(F.coalesce(F.col(text_col), F.lit(""))).alias("m")).select("id", "stratum", "m.*")


def binomial_tail(x: int, n: int, p: float) -> float:
    """The probability of at most ``x`` successes in ``n`` trials; 1 where ``x`` is no less than expected."""
    if x >= n * p:
        return 1.0
    term = np.exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1) + x * log(p) + (n - x) * log1p(-p))
    total = 0.0
    while x >= 0 and term > total * 1e-17:  # terms fall ever faster on the way down
        total += term
        term *= x * (1 - p) / ((n - x + 1) * p)
        x -= 1
    return float(total)


def fit_cutoffs(measures: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality",
                risk: float = 0.05, error: float = 0.05, cost: float = 100.0) -> DataFrame:
    """(stratum, rule, cutoff, good, rejected): values from ``cutoff`` on are rejected.

    With probability 1 - ``error``, no stratum loses more than ``risk`` of its good documents. Among the cutoffs that this
    allows, the one with the best balance is taken, a share of good documents weighing ``cost`` times one of bad
    ones. Rules that gain nothing, or for which a stratum has too few labels of either kind, get no cutoff. Labels other than 1
    (good) and 0 (bad), and those of unknown ids, are not used.
    """
    labelled = measures.join(labels.where(F.col(good_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(good_col).alias("good")), "id")
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.expr(v).cast("int").alias("value")) for n, v in RULES.items())))
    counts = stored(labelled.where("n_words > 0").select("stratum", "good", values.alias("r")).groupBy("stratum", "r.rule", "r.value")
                    .agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("bad")), "label-counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    @F.pandas_udf("boolean")
    def safe(rejected: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(x), int(n), risk / len(RULES)) <= error / tests for x, n in zip(rejected, good, strict=True)], dtype=bool)

    whole, falling = Window.partitionBy("stratum", "rule"), Window.partitionBy("stratum", "rule").orderBy(F.desc("value"))
    steps = counts.select(
        "stratum", "rule", "value", F.lead("value").over(falling).alias("next"), F.sum("good").over(whole).alias("good"), F.sum("good").over(falling).alias("rejected"),
        F.try_divide(F.sum("bad").over(falling), F.sum("bad").over(whole)).alias("caught"))
    gain = F.col("caught") - cost * F.try_divide("rejected", "good")
    # A cutoff half way to the next lower value rejects the same labelled documents.
    return steps.where("good > 0").withColumn("gain", gain).where((F.col("gain") > 0) & safe("rejected", "good")).groupBy("stratum", "rule").agg(
        F.max(F.struct("gain", "value", F.ceil((F.col("value") + F.coalesce("next", "value")) / 2).cast("int").alias("cutoff"), "good", "rejected")).alias("best")) \
        .select("stratum", "rule", "best.cutoff", "best.good", "best.rejected")


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
                  least_words: int = 10, most_repeats: int = 20, **limits: float) -> DataFrame:
    """A row per row of ``docs``: the id, five measures, ``base_failed``, ``kept`` and ``broken_rules``.

    Texts with under ``least_words`` words, or with over ``most_repeats`` percent of them in repeated windows of five words,
    fail whatever the labels say (null texts count as empty, so they fail). The cutoffs are fitted on the labelled
    documents that pass this, by stratum; a null stratum is one too. ``limits`` go to :func:`fit_cutoffs`.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    measures = stored(measured(docs, id_col, text_col, stratum_col).withColumn("base_failed", failed), "measures")
    cutoffs = fit_cutoffs(measures.where("not base_failed"), labels, id_col, **limits)
    by_stratum = stored(cutoffs.groupBy(F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")), "cutoffs")
    over = lambda name, value: F.when(F.expr(value) >= F.try_element_at("cutoffs", F.lit(name)), F.lit(name))
    broken = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*(over(n, v) for n, v in RULES.items()))))
    return measures.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("broken_rules", broken).select(
        F.col("id").alias(id_col), *MEASURES[:5], "base_failed", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")
