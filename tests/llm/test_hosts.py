"""Url verdicts on small link graphs."""

import pytest

from grantscape.llm.hosts import host_ranks, judge_urls

ALLOW, BLOCK = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]


def verdicts(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ALLOW, BLOCK).collect()}


def test_rules(spark):
    urls = ["http://A.Example.NET/en/1?q#f", "http://example.net/de/", "http://notexample.net/en/", "https://x.org/fr/2#a", "http://org/fr/", "http://example.com/DE/", "ftp://example.com/de/?://b/c",
            "http://b.net", None, "no scheme/x.net/", "http://", "http://ÀB.org?x", "http://example.com/de"]
    found = verdicts(spark, [(i, u, None) for i, u in enumerate(urls)])
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de/", "net/", "block"), 2: ("notexample.net", "/en/", "net/", "block"),
        3: ("x.org", "/fr/2", "org/fr/", "allow"), 4: ("org", "/fr/", "org/fr/", "allow"), 5: ("example.com", "/DE/", None, "allow"), 6: ("example.com", "/de/", "example.com/de/", "block"),
        7: ("b.net", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("Àb.org", "", None, "allow"), 12: ("example.com", "/de", None, "allow")}


def test_links_carry_trust_forwards_and_distrust_backwards(spark):
    link = lambda *hosts: " ".join(f'<a class="x" HREF="https://{h}/p">y</a>' for h in hosts)
    rows = [(1, "http://bad.net/", link("victim.com")), (2, "http://farm.com/", link("bad.net", "BAD.net")), (3, "http://victim.com/", None), (4, "http://good.org/fr/", link("friend.com")),
            (5, "http://friend.com/x", link("bad.net", "victim.com")), (6, "http://www.farm.com/", ""), (7, "http://alone.com/", link("alone.com"))]
    found = {k: v[3] for k, v in verdicts(spark, rows).items()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "allow"}


def test_unrelated_hosts_do_not_change_a_verdict(spark):
    link = lambda host: f'<a href="http://{host}/">y</a>'
    rows = [(1, "http://x.com/", link("y.com")), (2, "http://y.com/", link("bad.net")), (3, "http://bad.net/", None)]
    found = verdicts(spark, rows + [(i, f"http://s{i}.org/fr/", None) for i in range(10, 1500)])
    assert [found[i][3] for i in (1, 2, 3)] == ["block"] * 3


def test_ranks_equal_the_series(spark):
    edges = [("t", "a", "b"), ("t", "a", "c"), ("t", "b", "a"), ("u", "c", "a")]
    ranks = {(r.kind, r.host): r.rank for r in host_ranks(spark.createDataFrame(edges, "kind string, a string, b string"), spark.createDataFrame([("t", "a", 1.0), ("u", "c", 2.0)], "kind string, host string, weight double")).collect()}
    a = 1 / (1 - 0.85**2 / 2)
    assert ranks[("t", "a")] == pytest.approx(a, abs=2e-3) and ranks[("t", "c")] == pytest.approx(a * 0.425, abs=2e-3) and ranks[("u", "a")] == pytest.approx(1.7)


def test_empty_table(spark):
    assert verdicts(spark, []) == {}
