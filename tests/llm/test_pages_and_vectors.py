"""Main text, url rules and vector search on small made-up rows, against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from legislake.llm import html, queries, topk, urls, vectors

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x="</p> words words";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a></li></ul></nav><div class="ad">Buy this now, it is really very good and cheap</div>
<article><h1>Head &amp; line</h1><p>First  <b>bo</b>ld
text.<br>After</p><aside>Side</aside><p>&lt;b&gt; 5 &gt; 4</p><div class="comments"><p>I disagree</p></div><p>End.</p></article>
<form>Name <input></form><footer>&copy; x</footer></body></html>"""


def test_article_text_without_its_surroundings(spark, data_root):
    weights = html.tag_weights(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet"))
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>plain <i>words"), (5, "<div class=ad>x")], "id long, html string")
    got = {r["id"]: r["t"] for r in pages.select("id", html.extract_text(F.col("html"), weights).alias("t")).collect()}
    assert got == {1: "Head & line First bold text. After <b> 5 > 4 End.", 2: "", 3: "", 4: "plain words", 5: "x"}


def test_layout_names_do_not_remove_articles_or_headings():
    page = """<body class="sidebar"><div id="main" class="widget"><article class="post has-sidebar social"><h2 id="related-work">Related work</h2>
    <p class="no-comments" title="class=ad">One two.</p><div class="box sidebar">Side</div><p class='cookie-banner'>Cookies</p><h3 id=comments>Last</h3></article></div>"""
    assert html.main_text(page, {}) == "Related work One two. Last"


def test_lists_and_links_at_the_edges_of_an_article(spark, data_root):
    weights = html.tag_weights(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    page = """<nav><ul><li><a href="/">Menu</a></li></ul></nav><article><h1>Head</h1><ul><li><a href="#a">First</a></li><li>Second</li></ul>
    <p>Some words of text.</p><ul><li>Third</li><li><a href="/b">Fourth</a></li></ul><p>End.</p></article><footer>Foot</footer>"""
    assert html.main_text(page, weights) == "Head First Second Some words of text. Third Fourth End."


def test_text_behind_closed_pictures_and_custom_elements():
    for start in ('<svg class="icon"/>', "<svg/>", "<svg viewBox='0 0 1 1' />", "<svg><path d='M0'/><text>x</text></svg>", "<select-box>", "<template-part />", "<select><option>x</select>"):
        assert html.main_text(f"<p>Before {start} after</p><p>End</p>", {}).split() == ["Before", "after", "End"], start


def test_whole_articles_of_given_pages(spark, data_root):
    """On pages with one article element, every word of it is returned and no other."""
    import html as chars
    import re

    rows = queries.main_text(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"), ["page_id", "url"]).collect()
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)</article>", r["html"])
        if article:
            assert r["text"].split() == chars.unescape(re.sub(r"</?(?:p|h1|br)>", " ", article[1]).replace("<b>", "")).split()


def test_url_rules_match_a_plain_reading(spark, data_root):
    made_up = [
        None, "", "no scheme.com/en/", "http://a.com", "HTTP://WWW.Example.COM/en/x?y#z", "http://m.example.com/en/", "http://example.com/en",
        "http://b.net/es/1", "http://b.net/fr/../es/", "http://notexample.com/en/x", "http://com/", "http:///x", "http://x.org/a://b.net/es/",
    ]
    given = [r["url"] for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    all_urls = made_up + given + given[:5]

    def judge(url):
        rest = (url or "").partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(all_urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {i: judge(u) for i, u in enumerate(all_urls)}


def odd_vectors(seed, n=400, size=16):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)).astype(np.float32)
    x[50:90] = x[10] + rng.normal(scale=0.05, size=(40, size))
    x[90:130] = x[11]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return rows + [(n, None), (n + 1, [0.0] * size), (n + 2, [math.nan] * size), (n + 3, [None] * size), (n + 4, [1.0, 2.0]), (n + 5, [])]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    rows = odd_vectors(1)
    scaled = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if v and None not in v and not math.isnan(v[0])}
    expected = set()
    for q in (i for i in scaled if i % 20 == 0):
        scores = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q and len(v) == len(scaled[q]))[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.top_k(table, F.col("vec_id") % 20 == 0, 20).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_top_k_copies_no_vectors_to_blocks_of_queries(spark):
    """Such copies grow with the square of the table."""
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, embedding array<double>")
    plan = topk.top_k(table, F.col("vec_id") % 5 == 0, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan and "FlatMapGroupsInArrow" not in plan


def test_top_k_keeps_the_smallest_ids_of_many_copies(spark):
    rows = [(i, [1.0, 0.5] if i % 3 else [0.25, 0.25]) for i in range(900, 0, -1)] + [(1000, [3.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = topk.top_k(table, F.col("vec_id") == 20, 4).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(20, 1, 1000, 18432), (20, 2, 1, 5120), (20, 3, 2, 5120), (20, 4, 4, 5120)]


def test_near_vectors_match_brute_force(spark):
    rows = odd_vectors(2)
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and any(v) and not math.isnan(v[0])}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = {i: {j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= 0.95} for i in unit}
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["n_links"] <= len(links.get(i, ())) for i in got)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * sum(map(len, links.values()))
    assert {i for i in range(90, 130) if got[i]["component_id"] == 11} == set(range(90, 130))
    assert all(got[i]["component_id"] == i and got[i]["kept"] for i in range(400, 406))


def test_elements_around_the_article_stay_and_its_own_header_too():
    from legislake.llm.html import main_text

    words = "Some words of the story that go on for a while."
    assert main_text(f"<form id='aspnetForm'><nav>Home News</nav><article><p>{words}</p></article></form>", {}) == words
    assert main_text(f"<form><h1>Title</h1><p>{words}</p></form><form><input> Search here</form>", {}) == f"Title {words}"
    page = f"<header><h1>The Site</h1></header><article><header><h1>Title</h1></header><p>{words}</p><footer>Share</footer></article>"
    assert main_text(page, {}) == f"Title {words}"


def test_tags_without_an_end_take_linear_time():
    import time

    from legislake.llm.html import main_text

    for part in ("<a ", "<a \"", "<a '\" ", "<!", "<svg ", "</", "<a href='x"):
        start = time.time()
        main_text("<p>word</p>" + part * (1_000_000 // len(part)), {})
        assert time.time() - start < 5
    assert main_text("<p>one</p><p>two <a href='x>three</p><p>four", {}).split()[:2] == ["one", "two"]
