"""URL filters: parts, rules, canonical forms and the listed URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.llm import url_filter
from cardwatch.llm.url_filter import Rule, judge_urls

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]


def judge(spark, urls, listed):
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    return judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES).collect()


def test_rules_and_parts(spark):
    want = {
        None: ("", "", None, "allow"), "no-scheme.net/": ("", "", None, "allow"),
        "http://X.Net/De?q#f": ("x.net", "/De", "net/", "block"), "http://www.a.net/en/1": ("www.a.net", "/en/1", "a.net/en/", "allow"),
        "http://a.net/enx": ("a.net", "/enx", "net/", "block"), "http://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "http://net?x=://y/": ("net", "", None, "allow"), "http://b.org/fr/#": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://Ä.org/": ("Ä.org", "/", None, "allow"),
    }
    for r in judge(spark, list(want) * 2, []):
        assert (r.host, r.path, r.rule, r.verdict) == want[r.row.url], r.row.url


def test_listed_urls_match_in_any_spelling(spark):
    same = ["https://www.bad.com/x/?b=2&a=1&utm_source=q", "http://BAD.com:80/x?a=1&b=2#top"]
    found = judge(spark, [*same, "http://bad.com/x?a=1", "http://bad.com/X?a=1&b=2"], [same[1], None, "junk"])
    assert [r.verdict for r in sorted(found, key=lambda r: (r.row.url not in same, r.row.url))] == ["block", "block", "allow", "allow"]


def test_no_listed_url_is_lost_and_none_is_added(spark):
    urls = spark.range(20_000).select(F.concat(F.lit("http://site.com/"), "id").alias("url"), "id")
    listed = urls.where("id % 7 = 0").select("url")
    for blocks in (1, 1 << 17):  # a filter far too small only passes more URLs to the exact join
        found = judge_urls(urls, listed, [], max_blocks=blocks)
        assert found.where((F.col("verdict") == "block") != (F.col("row.id") % 7 == 0)).count() == 0
    table = url_filter.bloom_filter(listed.select(url_filter.canonical(F.col("url")).alias("canonical")), 1 << 17)
    assert table.any() and table.shape[1] == 8


def test_empty_table(spark):
    assert judge(spark, [], ["http://a.com"]) == []
