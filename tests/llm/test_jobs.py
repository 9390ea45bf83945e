"""The corpus jobs over a folder of tables: one row for each input row, output types, and the rules they fix."""

import pytest

import corpus_pipeline
from lakeinsight.llm import jobs

WHOLE = [
    ("run_quality", "documents", "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"),
    ("run_importance", "documents", "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint"),
    ("run_url_rules", "pages", "page_id bigint, host string, path string, rule string, verdict string"),
    ("run_mixing", "documents", "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"),
    ("run_exact_copies", "documents", "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"),
]


@pytest.mark.parametrize(("job", "table", "columns"), WHOLE)
def test_a_row_for_each_row(spark, sf0001, job, table, columns):
    found = getattr(jobs, job)(spark, sf0001)
    wanted = [tuple(c.split()) for c in columns.split(", ")]
    assert found.dtypes[:len(wanted)] == wanted
    key = wanted[0][0]
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select(key).collect())


def test_the_share_drawn_is_exact_and_ranks_follow_scores(spark, sf0001):
    rows = jobs.run_importance(spark, sf0001).collect()
    drawn = sorted((r for r in rows if r.rank), key=lambda r: r.rank)
    able = sum(r.n_features >= 57 for r in rows)  # 20 words have 57 runs of one to three
    assert [r.rank for r in drawn] == list(range(1, able * 5 // 100 + 1))
    assert [(-r.score, r.doc_id) for r in drawn] == sorted((-r.score, r.doc_id) for r in drawn)


def test_the_five_url_rules(spark, tmp_dir):
    urls = {"http://example.com/en/a": ("example.com/en/", "block"), "https://www.EXAMPLE.com/en/": ("www.example.com/en/", "allow"),
            "http://a.net/fr/x?y": ("net/fr/", "block"), "http://a.net/de/": (None, "allow"), "http://b.com": (None, "allow"), "http://b.com/": ("com/", "allow")}
    spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").write.parquet(f"{tmp_dir}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in jobs.run_url_rules(spark, tmp_dir).collect()}
    assert found == dict(enumerate(urls.values()))


def test_pipeline_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = corpus_pipeline.drop_exact_copies(spark, docs, sf0001)
    assert left.columns == docs.columns
    assert left.count() == docs.selectExpr("coalesce(text, '')").distinct().count()
    known = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert known.columns == docs.columns and 0.9 * docs.count() < known.count() <= docs.count()
