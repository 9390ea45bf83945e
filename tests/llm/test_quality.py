"""Quality measures against a plain computation, and the guarantee of the fitted cutoffs."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import comb

from lakeinsight.llm.quality import binomial_tail, fit_cutoffs, judge_quality, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, stratum string, good int"  # the last two clash with names used inside


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {j for i, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_measures_equal_a_plain_computation(spark):
    r = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b c d e a b c d e f", "x\n\nx\n x\nx\r\nx", "é#中$ |\x0bé\x1cb\xa0c", "w " * 3000]
    texts += ["".join(r.choices(["a", "b", " ", " ", "\n", "#", "Ü"], k=r.randrange(60))) for _ in range(60)]
    table = spark.createDataFrame([(i, t, None, "x", 7) for i, t in enumerate(texts)], SCHEMA)
    rows = judge_quality(table, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    for r in rows:
        bad = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == bad and r.kept == (not bad)  # without labels, no other rule applies


def test_the_tail_is_exact():
    for x, n, p in ((0, 50, 0.1), (3, 100, 0.05), (7, 400, 0.05), (60, 3000, 0.025)):
        q = Fraction(p)
        exact = sum(comb(n, i) * q ** i * (1 - q) ** (n - i) for i in range(x + 1))
        assert abs(binomial_tail(x, n, p) / float(exact) - 1) < 1e-9
    assert binomial_tail(5, 100, 0.05) == 1


def labelled(spark, seed, rows=3000):
    """Invented documents: one in five is bad and full of symbols; one good one in 25 has some, too. One language is rare."""
    r = random.Random(seed)
    docs, labels = [], []
    for i in range(rows):
        good = r.random() > 0.2
        signs = 0 if good and r.random() > 0.04 else r.randrange(5, 30)
        words = [f"w{r.randrange(10 ** 6)}" for _ in range(30)] + ["#"] * signs
        docs.append((i, " ".join(words), "rare" if i % 100 == 0 else "de", "x", 1))
        labels.append((i, int(good)))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_cutoffs_limit_the_good_documents_lost(spark):
    docs, labels = labelled(spark, 1)
    measures = measured(docs, "doc_id", "text", "lang")
    loose = fit_cutoffs(measures, labels, risk=0.5, cost=0.5).where("rule = 'symbols'").collect()
    assert [r.stratum for r in loose] == ["de"]  # 24 good documents in the other language prove too little
    assert 0.02 < loose[0].rejected / loose[0].good < 0.5 / 6
    tight = fit_cutoffs(measures, labels, risk=0.06, cost=0.5).where("rule = 'symbols'").collect()
    assert all(binomial_tail(r.rejected, r.good, 0.06 / 6) <= 0.05 / 12 for r in tight)
    assert not tight or tight[0].cutoff > loose[0].cutoff


def test_labels_of_other_kinds_are_ignored(spark):
    docs, labels = labelled(spark, 2, 1200)
    more = labels.union(spark.createDataFrame([(None, 1), (5, None), (6, 3), (10 ** 9, 0)], "doc_id long, quality int"))
    want, found = (sorted(judge_quality(docs, table, risk=0.5, cost=0.5).collect()) for table in (labels, more))
    assert want == found and any(r.broken_rules for r in want)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_a_language_with_labels_of_one_kind(spark):
    docs, labels = labelled(spark, 3, 400)
    for kind in (0, 1):
        found = judge_quality(docs, labels.where(f"quality = {kind}"), risk=0.9).collect()
        assert len(found) == 400 and all(not r.broken_rules for r in found)
