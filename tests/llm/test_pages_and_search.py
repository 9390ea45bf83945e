"""Archives, URL rules, page text and vector search on small invented tables."""

import io

import numpy as np
import pytest

from lakeinsight.llm.page_text import blocks, main_text, parse, wrappers
from lakeinsight.llm.top_vectors import top_vectors, whole_vectors
from lakeinsight.llm.url_rules import judge_urls
from lakeinsight.llm.warc import read_archive, read_archives, read_record, write_archive, write_archives, write_record

PAGES = "page_id long, url string, html string, host string"


def test_archives_give_back_what_was_written(spark):
    pages = [(1, "http://a.example/ x", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nlong " * 5000)] + [(i, "u", f"page {i}") for i in range(10, 60)]
    table = spark.createDataFrame([(*p, "x") for p in pages], PAGES)
    rows = {int(r.record_id): r for r in read_archives(write_archives(table)).collect()}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {2: "1", 4: "3"}
    assert all(bytes(rows[i].payload) == (h or "").encode() for i, _, h in pages if rows[i].record_type == "response")
    assert {r.record_type for r in read_archives(write_archives(table, least=5)).where("record_id in (2, 4)").collect()} == {"response"}


def test_a_task_writes_one_archive_up_to_a_size(spark):
    table = spark.range(300, numPartitions=2).selectExpr("id AS page_id", "'u' AS url", "repeat(string(id), 200) AS html")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        assert [r.records for r in write_archives(table).collect()] == [150, 150]
        parts = write_archives(table, file_bytes=30_000)
        assert parts.count() > 4 and read_archives(parts).select("record_id").distinct().count() == 300
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_damaged_archives_fail():
    out = io.BytesIO()
    write_archive(out, iter([write_record(i, "u", "2025-01-01T00:00:00Z", b"text %d" % i * 40) for i in range(40)]))
    assert len(list(read_archive(io.BytesIO(out.getvalue())))) == 40
    with pytest.raises(ValueError, match="inside a record"):
        list(read_archive(io.BytesIO(out.getvalue()[:-3])))
    with pytest.raises(ValueError, match="bytes long"):
        read_record(write_record(1, "u", "2025-01-01T00:00:00Z", b"text")[:-6] + b"\r\n\r\n")


def test_url_rules_match_a_plain_search(spark):
    hosts = ["com", "example.com", "www.example.com", "a-b.example.com", "examplecom", "net", "x.net", "", "a..com", "EXAMPLE.com", "com.example"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?q=/fr/", "/en", "#/en/", "/fr/a://b")] * 3 + [None, "", "no scheme/en/"]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/", "block"), ("net", "/fr/", "block"), ("net", "", "allow")]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], PAGES)
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none").collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [x for x in rules if (r.host == x[0] or r.host.endswith("." + x[0])) and r.path.startswith(x[1])]
        best = max(fits, key=lambda x: (len(x[0]), len(x[1])), default=None)
        assert (r.rule, r.verdict) == ((best[0] + best[1], best[2]) if best else (None, "none"))


def test_article_text_without_what_surrounds_it(spark):
    page = """<!doctype html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><header><h2>Site</h2></header><nav><ul><li>Menu {0}</ul></nav>
        <div class="notice">We use cookies</div><p>Welcome to our site.</p><div id=main><h1>Title&nbsp;{0}</h1><p>One &lt;b&gt; <b>bold</b>
        word<br>{0}<p>Same on all pages<div class="ad">Buy {0}</div><ul><li>x{0}<li>y</ul></div><aside>More {0}</aside><div class="comments"><p>Nice {0}</p></div><footer>{0}</footer>"""
    rows = [(i, "http://h.example/", page.format(i), "x") for i in range(4)] + [(10, None, None, "x"), (11, "http://h.example/", "", "x"), (12, "http://one.example/", "<p>only &amp text", "x")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Title {i}\n\nOne <b> bold word {i}\n\nSame on all pages\n\nx{i}\n\ny" for i in range(4)} | {10: "", 11: "", 12: "only & text"}


def test_text_after_hidden_elements_stays():
    texts = lambda page: [text for _, text in blocks(parse(page))]
    assert texts("<body><p>One<script>for(i=0;i<n;i++){}</script> two<script>x = '<!--'</SCRIPT ><p>Three") == ["One two", "Three"]
    assert texts("<head><title>a<b</title><meta charset=utf-8><style>p>a{}</style><body><p>Text") == ["Text"]
    assert texts("<head><title>t</title><p>Text") == ["Text"]
    assert texts("<div><datalist><option>a<option>b</datalist>One</div><div><button>x</div><p>Two <svg><p>y</p></svg>three") == ["One", "Two three"]


def test_texts_are_compared_across_layouts(spark):
    page = '<div class="top">Site</div><div class="body"><p>Text {0}</p></div>{1}<div class="foot">Imprint</div>'
    rows = [(i, "http://a.example/", page.format(i, '<div class="more"><p>More</p></div>' if i == 3 else ""), "x") for i in range(6)]
    rows += [(i, "http://b.example/", f'<div>Site</div><article id="post-{i}" class="post post-{i}"><h1>Title {i}</h1><p>Text</article><div>Imprint</div>', "x") for i in range(10, 14)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert "Text 3\n\nMore" in got.pop(3)
    assert got == {i: f"Text {i}" for i in (0, 1, 2, 4, 5)} | {i: f"Title {i}\n\nText" for i in range(10, 14)}


def test_elements_that_hold_the_article_stay(spark):
    around = '<div class="ad">Buy {0}</div>{1}<div class="comments"><article>Nice {0}</article></div>'
    pages = ['<div class="content has-sidebar"><article><div class="entry-header"><h1>Title {0}</h1></div><p>Some text {0}</article></div>',
             '<div class="elementor-widget-text-editor"><h1>Title {0}</h1><p>Some text {0}</div>',
             '<div class="content sidebar"><article><header class="header"><h1>Title {0}</h1></header><p>Some text {0}</article></div>',
             '<form id="search"><main><h1>Title {0}</h1><p>Some text {0}</main></form>']
    rows = [(10 * n + i, f"http://{n}.example/", around.format(i, page.format(i)), "x") for n, page in enumerate(pages) for i in range(3)]
    rows += [(100 + i, "http://form.example/", f'<form><div class="menu">Menu {i}</div><h1>Title {i}</h1><p>Some text {i}</form>', "x") for i in range(3)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {r[0]: f"Title {r[0] % 10}\n\nSome text {r[0] % 10}" for r in rows}


def test_a_host_with_many_layouts_has_a_row_for_each(spark):
    pages = [("h", "<div>Site</div><article>" + f"<h{i % 6 + 1}>Title {i}</h{i % 6 + 1}>" + "<ul><li>x" * (i // 6) + "</article>") for i in range(30)]
    got = wrappers(spark.createDataFrame(pages, "host string, html string")).collect()
    assert len({r.shape for r in got}) == len(got) == 30
    assert sorted(len(r.keep) for r in got) == sorted(2 + i // 6 for i in range(30))
    assert all(r.keep == [False] + [True] * (len(r.keep) - 1) for r in got)


def test_search_matches_all_scores(spark):
    r = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(r.integers(-3, 4, (400, 6)) / 8)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0, 2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    got = {(x.query_id, x.rank): (x.vec_id, x.score) for x in top_vectors(vectors, vectors.where("id % 50 = 0 or id = 905"), 3, shard_rows=90, query_rows=4).collect()}
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    want = {}
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:3]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def texts(html):
    return [text for _, text in blocks(parse(html))]


def test_quotes_open_values_only_after_an_equals_sign():
    assert texts("<p title=Don't>First.</p><p>It isn't lost.</p><p>Third.</p>") == ["First.", "It isn't lost.", "Third."]
    assert texts('<a href="/x"">Link</a>') == ["Link"]
    assert texts('<p a = "x>y">in</p><p b="open>out') == ["in", "out"]
    assert texts("a<!-- b > c") == ["a"]


def test_deep_pages_keep_their_text_in_order(spark):
    deep = "<div>" * 1500 + "one <b>and</b> two<div>three</div>four" + "</div>" * 1500 + "<p>five</p>"
    pages = spark.createDataFrame([(1, "http://a.b/1", deep), (2, "http://a.b/2", deep.replace("one", "1")), (3, "http://a.b/3", "<a " * 50000)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found[1].startswith("one and two\n\nthree") and found[2].startswith("1 and two")
    assert found[3].startswith("<a <a")  # no tag without an end
    assert texts(deep) == ["one and two", "three", "four", "five"]


@pytest.mark.parametrize("urls", [[], ["http://www.example.com/en/a", None]])
def test_rules_without_pages_beside_them(spark, urls):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").repartition(8)
        rules = spark.createDataFrame([("example.com", "/en/", "block"), ("org", "/", "block"), ("a.b", "/", "allow")], "host string, path string, verdict string")
        assert sorted(r.verdict for r in judge_urls(pages, rules).collect()) == sorted(["block", "allow"][:len(urls)])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
