"""The longest rule that fits wins."""

from __future__ import annotations

import xxhash

from pitchside.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

CASES = {  # url: host, path, rule, verdict
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/en/": ("", "", None, "allow"),
    "http://A.Example.NET/en/1?x=://b.com/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://net/": ("net", "/", "net/", "block"),
    "https://net": ("net", "", None, "allow"),
    "https://example.network/": ("example.network", "/", None, "allow"),
    "x://myexample.com/de/#f": ("myexample.com", "/de/", None, "allow"),
    "x://m.example.com/de/a#f": ("m.example.com", "/de/a", "example.com/de/", "block"),
    "x://ÄÖ.org/fr/": ("ÄÖ.org", "/fr/", "org/fr/", "allow"),
    "x://a.net:80/": ("a.net:80", "/", None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(u, "old", i) for i, u in enumerate([*CASES, "https://net/"])], "url string, verdict string, page_id int")
    rows = url_filter.judge(pages, RULES).collect()
    assert len(rows) == len(CASES) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == CASES[r.url] for r in rows)
    assert url_filter.judge(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, [], default="block").collect()} == {"block"}


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda data, seed=0: len(data) % 3)
    table = url_filter.RuleTable.load(url_filter.RuleTable.save(RULES, str(tmp_path)))
    assert table.longest(["a.net", "b.com", "example.net"], ["/x", "/x", "/en/"]) == [("net/", True), None, ("example.net/en/", False)]
