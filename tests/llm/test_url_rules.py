from __future__ import annotations

import re

from geoweave.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.com", "", "block"), ("a.example.com", "/x/yz", "allow"), ("", "/", "block"), ("deep.a.b.c.d.org", "/1/2/3/", "block")]
URLS = [None, "", "no scheme.net/", "http://X.Example.NET/en/1", "http://example.net/de/1", "https://example.com/de/", "https://example.com/de", "http://notexample.com/de/a",
        "http://org/fr/?a=/b", "http://s.org?x=/fr/", "http://a.example.com", "http://a.example.com/x/yzw/1", "http://b.a.example.com/x/y", "a://b://c.net/", "http://net#/",
        "http://deep.a.b.c.d.org/1/2/3/4", "http://www.deep.a.b.c.d.org/1/2/3", "http://net/", "http://net/", "http:///path", "http://..net/", "http://ÜBER.net/ü"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), a, h + p) for h, p, a in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow"


def test_rules_match_direct_comparison(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    urls = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string").selectExpr("*", "'mine' AS Rule")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(urls, rules).collect()}
    assert got == {k: expected(u) for k, u in enumerate(URLS)}


def test_no_rules(spark):
    urls = spark.createDataFrame([(1, "http://a.b/")], "page_id int, url string")
    rules = spark.createDataFrame([], "host string, path string, action string")
    assert judge_urls(urls, rules).first()["verdict"] == "allow"
