"""Importance resampling against a plain computation, one feature at a time."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from lakeinsight.llm.importance import crcs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, buckets, percent, least):
    """(n_features, weight, score, rank) of each document, in order."""
    counts = [Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in features(text)[0]) for texts in ([t for _, t in docs], target)]
    s, t = (sum(c.values()) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * (s + buckets) / ((counts[0][b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for number, text in docs:
        found, words = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"42:{'' if number is None else number}".encode()).hexdigest()[:8], 16)
        rows.append([len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words >= least])
    able = sorted((i for i, r in enumerate(rows) if r[4]), key=lambda i: (-rows[i][2], docs[i][0] is None, docs[i][0] or 0))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        rows[i][3] = rank
    return [tuple(r[:4]) for r in rows]


def test_crcs_equal_the_standard_ones():
    data = np.frombuffer(random.Random(3).randbytes(3000), dtype=np.uint8)
    spans = [(0, 0), (5, 1), (7, 64), (7, 65), (100, 128), (100, 2000), (2999, 1)]
    found = crcs(data, *(np.array(x) for x in zip(*spans, strict=True)))
    assert found.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in spans]


def test_documents_are_drawn_as_by_a_plain_computation(spark):
    r = random.Random(5)
    words = ["Aa", "b7", "é", "Ünit", "中文", "ZZ-top", "x\x00y", "0", "long" * 40, "{a}", " "]
    docs = [(i, r.choice(" \n,").join(r.choices(words, k=r.choice((0, 1, 2, 19, 20, 60))))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "a " * 3000), (None, "b " * 30), (3, docs[3][1])]
    target = ["é b7 中文 b7", None, "0 0 0"]
    table = spark.createDataFrame([(i, t, "x", 1.0) for i, t in docs], "doc_id long, text string, weight string, score double").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500)
    want = expected(docs, target, 500, 30, 20)
    assert Counter(tuple(x) for x in found.collect()) == Counter((i, *w) for (i, _), w in zip(docs, want, strict=True))


def test_empty_tables_draw_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    only = resample(spark.createDataFrame([(1, "a " * 25)], "doc_id long, text string"), empty, percent=100).first()
    assert only.n_features == 72 and only.rank == 1
