import pytest

from quarry.llm import hosts, queries

URLS = {
    "http://A.example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
    "https://b.example.com/de/1#x": ("b.example.com", "/de/1", "example.com/de/", "block"),
    "x://y.org/fr/a://b": ("y.org", "/fr/a://b", "org/fr/", "allow"),
    "http://y.net": ("y.net", "", None, None),
    "http://y.net?a/b": ("y.net", "", None, None),
    "no scheme": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(URLS)], "page_id long, url string, html string")
    rows = hosts.apply_rules(pages, queries.PAGE_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.ruled) for r in rows] == list(URLS.values())
    assert hosts.judge_pages(pages, queries.PAGE_RULES).count() == len(URLS)
    assert hosts.judge_pages(pages.limit(0), queries.PAGE_RULES).count() == 0


def test_ranks_equal_dense_iteration(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "c", 1)]
    ranks = {"a": 0.25, "d": 0.75}
    for _ in range(12):
        new = {"a": 0.15 * 0.25, "d": 0.15 * 0.75}
        for source, target, n in links:
            total = sum(k for s, _, k in links if s == source)
            new[target] = new.get(target, 0) + 0.85 * ranks.get(source, 0) * n / total
        ranks = new
    edges = spark.createDataFrame([("t", *x) for x in links], "kind string, source string, target string, links long")
    seeds = spark.createDataFrame([("a", "t", 1), ("d", "t", 3)], "host string, kind string, weight long")
    got = {r.host: r["rank"] for r in hosts.propagate(seeds, edges).collect()}
    assert got == pytest.approx(ranks)


def test_hosts_are_judged_by_their_neighbours(spark):
    link = '<p><a class="x" href="{}">there</a>'
    rows = [("http://good.org/fr/1", link.format("http://Friend.info/x")), ("http://friend.info/1", "<a href='/own'>"),
            ("http://shady.info/1", link.format("//spam.net/buy") * 2), ("http://spam.net/1", None),
            ("http://www.shady.info/2", ""), ("http://alone.info/", link.format("http://nowhere.info"))]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in hosts.judge_pages(pages, queries.PAGE_RULES).collect()}
    assert verdicts == {"good.org": "allow", "friend.info": "allow", "shady.info": "block", "spam.net": "block",
                        "www.shady.info": "block", "alone.info": "allow"}


def test_hosts_share_a_domain_without_pages(spark):
    urls = ([f"http://www.shop.example.com/de/{i}" for i in range(9)] + ["http://m.shop.example.com/en/1"]
            + [f"http://{name}.example.com/en/{i}" for name in ("a", "b", "c.d") for i in range(5)]
            + ["http://a.example.com/de/1", "http://10.0.0.1/", "http://10.1.0.1/"])
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    rows = hosts.judge_pages(pages, queries.PAGE_RULES).filter("rule IS NULL").collect()
    assert {r.host for r in rows if r.verdict == "block"} == {"m.shop.example.com"}
    edges = {(r.source, r.target): r.links for r in hosts.host_edges(pages).collect()}
    assert edges["m.shop.example.com", "shop.example.com"] == edges["shop.example.com", "m.shop.example.com"] == 0.5
    assert edges["a.example.com", "example.com"] == 0.25 and ("0.0.1", "10.0.0.1") not in edges


def test_links_to_hosts_without_pages_count(spark):
    rows = [("http://shady.info/1", "<a href='http://spam.net/buy'>"), ("http://fair.info/1", "<a href='http://nowhere.info/'>")]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in hosts.judge_pages(pages, queries.PAGE_RULES).collect()}
    assert verdicts == {"shady.info": "block", "fair.info": "allow"}
