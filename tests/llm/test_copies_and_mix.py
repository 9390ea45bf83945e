"""Equal texts, near copies, source mix and components against brute-force versions."""

import random
from collections import Counter

import pytest

from lakeinsight.llm.components import connected_components
from lakeinsight.llm.exact_copies import copy_groups, drop_copies
from lakeinsight.llm.mixing import mix_documents, mixing_plan, sized, source_targets, with_copies
from lakeinsight.llm.near_copies import drop_near_copies, near_copy_classes

DOCS = "doc_id long, text string, source string, component string, text_sha256 string"


def docs(spark, texts, source="a"):
    """Invented rows; the last two columns clash with names that the operators use."""
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in texts], DOCS)


def test_equal_texts_share_a_group(spark):
    long = "".join(random.Random(1).choices("abc é\n", k=900))
    texts = [(1, long), (2, long), (3, long[:-1] + "z"), (4, "z" + long[1:]), (5, None), (6, ""), (7, "a"), (7, "a"), (None, "a"), (8, "b")]
    rows = copy_groups(docs(spark, texts), block=64).collect()
    keep = Counter((t or "") for _, t in texts)
    best = {t: max((i or 0) for i, u in texts if (u or "") == t) for t in keep}
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in rows) == sorted((i or 0, best[t or ""], keep[t or ""]) for i, t in texts)
    assert sum(r.kept for r in rows) == len(keep)


def test_dropping_copies_keeps_rows_as_they_are(spark):
    table = docs(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (3, "c")])
    left = drop_copies(table)
    assert left.columns == table.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(2, "a"), (3, "c"), (3, None)} and left.count() == 3


def jaccard(a, b):
    bags = [Counter(zip(*(w[k:] for k in range(5)), strict=False)) if len(w) > 4 else Counter([tuple(w)] if w else []) for w in (a.split(), b.split())]
    return (bags[0] & bags[1]).total() / max((bags[0] | bags[1]).total(), 1)


def test_near_copies_match_all_pairs(spark):
    r = random.Random(7)
    texts = []
    for family in range(6):  # invented words; each family is one text with a growing number of changes
        words = [f"w{r.randrange(300)}" for _ in range(r.choice((3, 40, 200)))] * r.choice((1, 2))
        for _ in range(7):
            texts.append((len(texts), " ".join(words)))
            words = list(words)
            words[r.randrange(len(words))] = f"n{len(texts)}"
    texts += [(100, None), (101, ""), (102, " \n"), (103, texts[0][1])]
    root = {i: i for i, _ in texts}
    for i, a in texts:
        for j, b in texts:
            if i < j and ((a or "") == (b or "") or jaccard(a or "", b or "") >= 0.8):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    rows = near_copy_classes(docs(spark, texts), block=3).collect()
    assert {r.doc_id: r.class_id for r in rows} == root
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_size == list(root.values()).count(r.class_id) for r in rows)


def test_near_copies_with_null_or_repeated_ids(spark):
    long = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"other{i}" for i in range(200))
    table = docs(spark, [(None, long), (None, long + " a"), (1, other), (2, other + " b"), (2, "a text of its own under a repeated id")])
    rows = near_copy_classes(table).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.class_size) for r in rows) == [(0, 0, 2), (0, 0, 2), (1, 1, 2), (2, 1, 2), (2, 2, 1)]
    assert sorted(r.doc_id or 0 for r in rows if r.kept) == [0, 1, 2]
    kept = [(r.doc_id, r.text[:5]) for r in drop_near_copies(table).collect()]
    assert sorted(kept, key=str) == [(1, "other"), (2, "a tex"), (None, "word0")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}


def test_mix_comes_near_its_targets(spark):
    r = random.Random(3)
    rows = [(i, "w " * int(r.paretovariate(0.9) * 5), r.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty"), (5002, "tiny", "d")]
    table = spark.createDataFrame([(i, t[:20000] if t else t, s, "x", "y") for i, t, s in rows], DOCS)
    sizes = sized(table)
    out = with_copies(sizes, mixing_plan(sizes)).collect()
    assert len(out) == len(rows)
    total = sum(o["_size"] for o in out)
    by = {}
    for o in out:
        by.setdefault(o.source, [o.target, o.source_size, 0])[2] += o.copies * o["_size"]
        assert 0 <= o.copies <= 3
    assert sum(t for t, _, _ in by.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 and abs(got - t) <= max(0.01 * t, 3) for t, s, got in by.values())
    again = with_copies(sizes, mixing_plan(sizes)).collect()
    assert {(o.doc_id, o.copies) for o in again} == {(o.doc_id, o.copies) for o in out}
    assert mix_documents(table).columns == table.columns


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "_source string, _size long")
    found = {r["_source"]: r.target for r in source_targets(sizes).collect()}  # weights 1, 2, 3, 1
    assert found == {"a": 30.0, "b": pytest.approx(300.0), "c": pytest.approx(652.5), None: pytest.approx(217.5)}


def test_empty_tables(spark):
    none = docs(spark, [])
    assert not copy_groups(none).collect() and not near_copy_classes(none).collect() and not mix_documents(none).collect()


def test_mixing_keeps_columns_named_like_those_of_the_plan(spark):
    names = ["target", "source_size", "rate", "copies", "mean", "tilt", "limit"]
    rows = [(i, "a b c " * (i % 7), f"s{i % 3}", *range(7)) for i in range(60)]
    found = mix_documents(spark.createDataFrame(rows, ["doc_id", "text", "source", *names]))
    assert found.columns == ["doc_id", "text", "source", *names] and found.count() > 0
    assert {tuple(r) for r in found.collect()} <= set(rows)
