"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters with one gap between words. Their 2- and 3-grams are hashed into a fixed
number of buckets. The model is a matrix of log probabilities, one row per bucket and one column per
language, and a text's score is the sum of the rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready
from lakeinsight.llm.text_arrays import code_points, lower_letters

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities of n-grams, ``priors[language]`` those of languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def ngram_buckets(texts: list[str], buckets: int, limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every n-gram, in chunks of about ``limit`` characters; long texts are cut up."""
    pieces, numbers, size = [], [], 0

    def grams() -> tuple[np.ndarray, np.ndarray]:
        letters = lower_letters()[code_points("".join(pieces))]
        owner = np.repeat(np.array(numbers), [len(p) for p in pieces])
        keep = letters > 0
        keep[1:] |= letters[:-1] > 0  # the first of each run of gaps
        c, owner = letters[keep], owner[keep]
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
        both = np.concatenate((two, three))
        both ^= both >> np.uint32(15)
        both *= np.uint32(0x2C1B3C6D)
        both ^= both >> np.uint32(13)
        who = np.concatenate((owner[1:], owner[2:]))
        same = np.concatenate((owner[1:] == owner[:-1], owner[2:] == owner[:-2]))
        return who[same], (both[same] % np.uint32(buckets)).astype(np.int64)

    for i, text in enumerate(texts):
        for start in range(0, len(text), limit):
            pieces.append(" " + text[start:start + limit] + " ")
            numbers.append(i)
            size += len(pieces[-1])
            if size >= limit:
                yield grams()
                pieces, numbers, size = [], [], 0
    if pieces:
        yield grams()


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       rows_per_language: int = 4000, buckets: int = 1 << 16) -> LanguageModel:
    """Learn from rows with a language; of languages with more rows, about ``rows_per_language``, chosen by id hash.

    The n-gram counts that reach the driver are bounded by buckets times languages.
    """
    python_ready(labelled.sparkSession)
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    total = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().orderBy(lang_col).collect()}
    names = list(total)
    if not names:
        return LanguageModel([], np.zeros((buckets, 0), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, rows_per_language / total[name]))))
    chosen = F.pmod(F.xxhash64(id_col, F.lit("language sample")), F.lit(1 << 30)) / (1 << 30) < share[F.col(lang_col)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                seen = np.zeros(buckets, np.int64)
                for _, found in ngram_buckets(rows["text"].tolist(), buckets):
                    seen += np.bincount(found, minlength=buckets)
                at = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "bucket": at, "n": seen[at]})

    counts = labelled.where(chosen).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    weights = np.full((buckets, len(names)), 0.5)
    weights[counts["bucket"], counts["lang"].map({n: i for i, n in enumerate(names)})] += counts["n"]
    known = np.array([total[n] for n in names], dtype=float)
    return LanguageModel(names, np.log(weights / weights.sum(axis=0)).astype(np.float32), np.log(known / known.sum()))


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text", evidence: int = 100) -> Column:
    """A struct (lang, score) for the whole text of each row of ``docs``.

    The score is the posterior probability of the language, where the n-grams of a text weigh as much as
    ``evidence`` of them if it has more: neighbouring n-grams are not independent, and a long text in two
    languages should not look certain. Null texts and texts without letters are ``und`` with score 0.
    """
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        buckets, languages = model.weights.shape
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for texts in batches:
            total, many = np.zeros((len(texts), languages)), np.zeros(len(texts))
            for owner, found in ngram_buckets(texts.fillna("").tolist(), buckets, max(4096, (1 << 21) // max(languages, 4))):
                if len(owner) and languages:
                    order = np.argsort(owner, kind="stable")
                    owner = owner[order]
                    at = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[at]] += np.add.reduceat(model.weights[found[order]], at, axis=0, dtype=np.float64)
                    many += np.bincount(owner, minlength=len(texts))
            if not languages:
                yield pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
                continue
            points = total * (np.minimum(many, evidence) / np.maximum(many, 1))[:, None] + model.priors
            best = np.where(many > 0, points.argmax(axis=1), languages)
            score = 1 / np.exp(points - points.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang": names[best], "score": np.where(many > 0, score, 0.0)}, index=texts.index)

    return predict(F.col(text_col))
