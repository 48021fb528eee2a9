"""Page, URL and vector operators against plain versions on small rows."""

import numpy as np
from pyspark.sql import functions as F

from finflow.llm import pages, urls, vectors

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def test_longest_rule_decides_and_the_list_comes_last(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://spam.org/p/?x": ("spam.org", "/p/", None, "block"),
        "http://spam.org/p2": ("spam.org", "/p2", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate([*cases, "http://a.com/x"])], "page_id long, url string, key string, rule string")
    listed = spark.createDataFrame([("https://spam.org/p#top",), (None,), ("http://a.com/x",)], "url string")
    # One word in the filter lets nearly all pass: the join alone must then be right.
    for blocks in (1, 1 << 10):
        got = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_urls(rows, RULES, listed, blocks).collect()}
        assert got == dict(enumerate([*cases.values(), cases["http://a.com/x"]]))
    assert urls.judge_urls(rows.limit(0), RULES, listed.limit(0)).count() == 0


def test_filter_grows_with_its_list(spark):
    """Of URLs that aren't listed, few may reach the join, however many are listed."""
    names = lambda kind, n: spark.range(n).select(F.concat(F.lit(f"http://{kind}.org/"), "id").alias("url"), F.col("id").alias("page_id"))
    judged = urls.judge_urls(names("clean", 2000).union(names("spam", 10)), RULES, names("spam", 200_000).select("url"))
    assert judged.where("verdict = 'block'").count() == 10
    keys = names("spam", 200_000).select(F.concat(F.lit("url "), urls.canonical(F.col("url"))).alias("key"))
    blocks = 1 << 16
    place, mask = urls._place(F.col("key"), blocks)
    words = dict(keys.groupBy(place).agg(F.bit_or(mask)).collect())
    probes = names("clean", 2000).select(F.concat(F.lit("url "), urls.canonical(F.col("url"))).alias("key")).select(place, mask).collect()
    assert sum(words.get(b, 0) & m == m for b, m in probes) < 0.05 * len(probes)


def test_nearest_equal_a_full_search(spark):
    pick = np.random.default_rng(4)
    found = pick.normal(size=(400, 8)).astype(np.float32)
    found[50:120] = found[7]
    found[130:140] *= 1e6
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(found)]
    odd = [(1000, None, "", 0), (1001, [0.0] * 8, "", 0), (1002, [float("nan")] * 8, "", 0), (1003, [None] * 8, "", 0), (None, [1.0] * 8, "", 0), (1004, [2.0, 1.0], "", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, part string, q int")
    got = vectors.nearest(table, table.where("vec_id % 20 = 0"), k=5, queries_per_tile=3, rows_per_tile=30, fan_in=3, queries_per_task=7).collect()
    exact = found.astype(float)
    for query in range(0, 400, 20):
        score = (exact[query] * exact).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(400), -score))[:5]
        mine = sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == best.tolist() and [r["score"] for r in mine] == score[best].tolist()
    assert {r["query_id"] for r in got} == set(range(0, 400, 20))
    assert vectors.nearest(table.limit(0), table.limit(0)).count() == 0


def test_copies_of_the_query_take_no_places(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in [0] * 10 + [7] * 2 + list(range(20, 30))], "vec_id long, embedding array<float>")
    got = vectors.nearest(table, table.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [7, 7, 20, 21, 22]


def test_main_text_without_the_hosts_frame(spark):
    """Made-up pages: a notice that a host repeats goes although no name gives it away."""
    page = lambda i: (f"<html><head><title>T{i}</title></head><body><div class='top-nav'>Menu {i}</div><section>Read this first.</section>"
                      f"<div><h1>Story {i}</h1><p>One &amp; <b>tw</b>o\n {i}<p>Three</div><div id=comments><p>Nice {i}</div></body>")
    rows = [(i, f"http://h.org/{i}", page(i), "x", "y") for i in range(12)]
    article = "<main><header><h1>A</h1></header>x &lt;y&gt;<script>'</main>'</script><form>f</form><br>z</main><p>out"
    rows += [(20, None, article, "", ""), (21, "u", None, "", ""), (22, "http://h.org/", "", "", ""), (23, "http://x.org/", "<p>a < b <p", "", ""), (0, "http://h.org/0", page(0), "", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, paths string")
    got = [(r["page_id"], r["text"]) for r in pages.main_text(table).collect()]
    expected = [(i, f"Story {i}\n\nOne & two {i}\n\nThree") for i in [*range(12), 0]]
    assert sorted(got) == sorted([*expected, (20, "A\n\nx <y>\n\nz"), (21, ""), (22, ""), (23, "a < b")])
    assert pages.main_text(table.limit(0)).count() == 0


def texts_of(spark, sources):
    table = spark.createDataFrame([(i, f"http://h.org/{i}", page) for i, page in enumerate(sources)], "page_id long, url string, html string")
    return [r["text"] for r in pages.main_text(table).orderBy("page_id").collect()]


def test_articles_are_evidence_and_no_gate(spark):
    """Made-up pages: repeated text goes from articles too, and a teaser card doesn't hide the story beside it."""
    story = lambda i: f"Story {i} goes on for more than a few words, as main text does on most pages."
    repeated = [f"<body><article><p>{story(i)}</p><p class=terms>{'Not this time.' if i == 5 else 'Read our terms.'}</p></article></body>" for i in range(12)]
    teaser = f"<body><h1>Title</h1><div><p>{story(50)}</p><p>Yes.</p></div><article>Next week</article></body>"
    # Copies of one page don't make its text common.
    copies = ["<body><article><section>Only here</section></article></body>"] * 20
    assert texts_of(spark, [*repeated, teaser, *copies]) == [
        *(story(i) + "\n\nNot this time." * (i == 5) for i in range(12)), f"Title\n\n{story(50)}\n\nYes.\n\nNext week", *["Only here"] * 20]


def test_wrappers_around_the_main_text_stay(spark):
    """Made-up pages inside a form, or an element named for the sidebar it has."""
    story = "This is the page's main text, and it is long enough to be told from a remark."
    rest = "<div class=comments><p>First!</p></div><form>Search</form>"
    body = f"<article><p>{story}</p></article>{rest}"
    found = texts_of(spark, [
        f"<body><form id=aspnetForm><nav>Menu</nav>{body}</form></body>", f"<body><p>Our paper</p><div class='content has-sidebar'>{body}</div></body>",
        f"<body><form><div class='content has-sidebar'><p>{story}</p>{rest}</div></form></body>"])
    assert found == [story] * 3


def test_deep_branches_of_a_host_stay_apart(spark):
    """Made-up pages whose branches differ only far above long lists of names."""
    names = " ".join("abcdefghij"[i % 10] * (i % 17 + 2) for i in range(120))
    page = lambda i: "".join(f"<div class={side}><div class='{names}'><p>{text}</p></div></div>" for side, text in (
        ("left", "The same on all pages"), ("right", f"Own {i}")))
    assert texts_of(spark, map(page, range(9))) == [f"Own {i}" for i in range(9)]
