"""Operators on web pages and embeddings, on small rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.llm import covertree, neighbours, queries, urls, webpages
from scorecraft.llm.components import merge_labels
from scorecraft.llm.urls import Rule

VECTORS = "vec_id long, embedding array<float>, label int, row int"
ODD = [(None, [1.0, 0.0, 0.0], 1, -1), (901, None, 1, -2), (902, [0.0, 0.0, 0.0], 1, -3), (903, [float("nan"), 1.0, 0.0], 1, -4), (904, [None, 1.0, 0.0], 1, -5)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up embeddings with a dense group, exact copies and unusable rows."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 3))
    rows[:120] = rows[0] + rng.normal(scale=0.01, size=(120, 3))
    rows[200:220] = rows[200]
    data = [(i, rows[i].tolist(), i % 2 if i >= 120 else 0, i) for i in range(400)]
    return spark.createDataFrame(data + ODD, VECTORS)


def usable_rows(frame):
    rows = [r for r in frame.collect() if r["row"] >= 0]
    x = np.array([r["embedding"] for r in rows], float)
    return rows, x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [50, 4096])
def test_embedding_links_match_brute_force(spark, vectors, block):
    rows, x = usable_rows(vectors)
    label = np.array([r["label"] for r in rows])
    left, right = np.nonzero((x @ x.T >= 0.98) & (label[:, None] == label))
    groups, links = merge_labels(np.arange(len(x)), left, right), np.bincount(left) - 1
    got = {r["vec_id"]: r for r in covertree.near_duplicate_vectors(vectors, block=block).collect()}
    assert len(got) == 405 and all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (901, 902, 903, 904))
    first = {g: min(np.flatnonzero(groups == g)) for g in set(groups.tolist())}
    for i in range(1, 400):
        assert (got[i]["n_links"] - (label[i] == 1 and x[i] @ [1, 0, 0] >= 0.98), got[i]["kept"]) == (links[i], got[i]["component_id"] == i)
        if label[i] == 0:
            assert got[i]["component_id"] == first[groups[i]]
    assert covertree.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_search_finds_neighbours_in_order(spark, vectors):
    rows, x = usable_rows(vectors)
    got = neighbours.search(vectors, F.col("vec_id") % 20 == 0, k=5, leaf_rows=20).toPandas()
    hits = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        near = x @ x[query]
        near[query] = -2
        want = np.lexsort((np.arange(len(x)), -near.round(12)))[:5]
        hits += len(set(want) & set(own.vec_id))
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, near[own.vec_id], atol=1e-6)
        assert own.score.is_monotonic_decreasing and query not in set(own.vec_id)
    assert hits >= 0.9 * 5 * 20
    assert neighbours.search(vectors.limit(0), F.lit(True)).count() == 0
    assert neighbours.search(vectors, F.lit(False)).count() == 0
    assert neighbours.search(vectors.where("row between 0 and 2"), F.col("vec_id") == 0, k=5).count() == 2


def test_search_fills_up_from_further_leaves(spark):
    """Made-up tight groups of 30 vectors, and one of 2 that has too few neighbours of its own."""
    rng = np.random.default_rng(4)
    rows = np.repeat(np.eye(21), [30] * 20 + [2], axis=0) + rng.normal(scale=0.001, size=(602, 21))
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<double>")
    got = neighbours.search(frame, F.lit(True), k=5, recall=0.5, leaf_rows=20).groupBy("query_id").count().collect()
    assert len(got) == 602 and {r["count"] for r in got} == {5}


RULES = [Rule("allow", "org/"), Rule("block", "bad.org/x/"), Rule("allow", "bad.org/x/y")]


def test_longest_rule_decides(spark):
    rows = ["http://A.org/p?q=/", "https://www.bad.org/x/1", "http://bad.org/x/y2#f", "http://notorg/", "http://bad.org", "no scheme", None, "a://b://c/", "http://x.org:80/"]
    frame = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in urls.judge_urls(frame, RULES, trees=2).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["org/", "bad.org/x/", "bad.org/x/y", None, None, None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[1]["verdict"], got[2]["verdict"]) == ("a.org", "/p", "block", "allow")
    assert (got[5]["host"], got[6]["path"], got[7]["host"], got[4]["path"]) == ("", "", "b:", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
    assert urls.judge_urls(frame.limit(0), RULES).count() == 0


def test_verdicts_of_the_registered_rules(spark):
    wanted = {"http://example.org/de/1": "allow", "http://www.example.org/es/1": "block", "http://example.org/en/17": "block",
              "http://example.org/en/2": "allow", "http://shop.com/fr/": "allow", "http://shop.com/de/x": "block"}
    frame = spark.createDataFrame(list(enumerate(wanted)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(frame, queries.URL_RULES, trees=2).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_trees_carry_rules_over_to_unnamed_hosts(spark):
    """Made-up addresses: long digit-laden ones are blocked by the rules, and so should be their like elsewhere."""
    make = lambda i, host: (i, f"http://{host}.{'bad' if i % 2 else 'good'}{'' if i < 600 else i}.net/" + ("9471-83725/?a=1&b=2&c=3" if i % 2 else "about/us"), None)
    frame = spark.createDataFrame([make(i, f"h{i}") for i in range(800)], "page_id long, url string, html string")
    got = urls.judge_urls(frame, [Rule("block", "bad.net/"), Rule("allow", "good.net/")], trees=3).where("rule is null").collect()
    assert len(got) == 200 and np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in got]) > 0.95


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><nav><ul><li><a href="/">Menu {i}</a></ul></nav>
<div class="cookie-notice">We use cookies</div><p>Every page says this</p>{open}<h1>Title&amp;{i}</h1><p>One <b>bold</b>
 text {i}<br>more<p>Two {i}</p><div class="comments"><p>Nice!</p></div><form>Mail: <button>Send</button></form>{close}<aside>x</aside><footer>&copy; {i}</footer></body></html>"""


def test_main_text_without_surroundings(spark):
    pages = [(i, f"http://{'one' if i < 12 else 'two'}.org/{i}", PAGE.format(i=i, open="<article>" if i % 2 else "", close="</article>" if i % 2 else "")) for i in range(13)]
    odd = [(20, None, None), (21, "x", ""), (22, "http://one.org/q", "plain &lt;text"), (23, "http://one.org/r", '<a "' * 2000 + "<p>end")]
    frame = spark.createDataFrame(pages + odd + pages[:1], "page_id long, url string, html string").withColumn("template", F.lit(1))
    got = {r["page_id"]: r["text"] for r in webpages.extract_main_text(frame).collect()}
    body = "Title&{0}\n\nOne bold text {0} more\n\nTwo {0}"
    assert got[3] == body.format(3) and got[12] == "Every page says this\n\n" + body.format(12)
    assert (got[20], got[21], got[22]) == ("", "", "plain <text") and got[23].endswith("end")
    assert webpages.extract_main_text(frame.limit(0)).count() == 0


def test_repeated_blocks_of_a_host_are_its_template(spark):
    pages = [(i, f"http://one.org/{i}", PAGE.format(i=i, open="", close="")) for i in range(12)]
    got = webpages.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert all(r["text"] == f"Title&{r['page_id']}\n\nOne bold text {r['page_id']} more\n\nTwo {r['page_id']}" for r in got)


def texts_of(spark, htmls, host="one.org"):
    frame = spark.createDataFrame([(i, f"http://{host}/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    return [r["text"] for r in webpages.extract_main_text(frame).orderBy("page_id").collect()]


@pytest.mark.parametrize("open_tag, close_tag", [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text_does_not_depend_on_the_number_of_pages(spark, open_tag, close_tag):
    """Made-up recipes: a heading that all of them have stays, unnamed menus and notices go."""
    page = ("<html><body><div><a href=/a>Home {j}</a> <a href=/b>News</a></div><div>We value your privacy</div>" + open_tag
            + "<h1>Cake {i}</h1><h2>Ingredients</h2><p>Flour {i}" + close_tag + "<div>All rights reserved</div></body></html>")
    few, many = (texts_of(spark, [page.format(i=i, j=i % 2) for i in range(n)]) for n in (9, 12))
    assert few == many[:9] and many[11] == "Cake 11\n\nIngredients\n\nFlour 11"


def test_copies_of_one_article_keep_it(spark):
    """Made-up mirrors: equal pages say nothing about a template, nor do pages that differ only in their adverts."""
    for tag in ("article", "div"):
        assert set(texts_of(spark, [f"<body><{tag}><h1>News</h1><p>Text</{tag}><footer>f</footer>"] * 12)) == {"News\n\nText"}
    varied = [f"<body><div class=ad>Buy {i}</div><div><h1>News</h1><p>Text</div>" for i in range(12)]
    assert set(texts_of(spark, varied)) == {"News\n\nText"}


def test_names_are_hints_on_whole_elements():
    article = '<article><h1>A</h1><h2 id="share-prices">B</h2><section id="related-work"><p>C</p></section><div class="share-buttons">no</div></article>'
    text = "A\n\nB\n\nC"
    assert webpages.main_text(article, []) == text
    assert webpages.main_text(f'<div class="content has-sidebar">{article}</div>', []) == text
    assert webpages.main_text(f'<div class="sidebar">{article}</div><div class="comments"><article>Nice</article></div>', []).startswith(text)
    assert webpages.main_text(f'{article}<div id="comments"><article class="comment-body">Nice</article></div>', []) == text


def test_classes_nest_within_one_slot():
    page = [10, 1, 20, 21, 2, 30, 3]
    assert webpages.nested(page, [[1, 2, 3], [20, 21], [10, 30], [21, 20], [7, 8]]) == [1, 2, 3, 4, 6]
