"""URL verdicts against a plain reading of the rules, and the cascade against a set."""

import pytest
from pyspark.sql import functions as F

from plantstream.llm.url_filter import RULES, UNWANTED_WORDS, build_cascade, judge_urls

URLS = [
    None, "", "no scheme/en/", "http://", "http://net", "http://net/", "HTTP://A.Net/x?y#z", "http://a.example.net/en/1",
    "http://a.example.net/en", "http://notexample.net/en/", "https://x.example.com/de/?q=/", "https://x.example.com/fr/",
    "https://a.org/fr/1", "https://free-casino.org/", "https://free-casino.org/fr/", "http://a.b/c://d", "http://a.net?/en/",
    "http://a b.net/with space/", "http://sub.sub.example.com/de/\nx", "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
]


def expected(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    unwanted = {w for part in host.split(".") for w in part.split("-")} & set(UNWANTED_WORDS.split())
    return host, path, None, "block" if unwanted else "allow"


@pytest.mark.parametrize("max_bits", [1 << 30, 0])
def test_verdicts(spark, max_bits):
    pages = spark.createDataFrame([(i % 15, u, "x", 1) for i, u in enumerate(URLS * 2)], "page_id int, url string, host string, listed int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules, max_bits=max_bits).collect()
    want = [(i % 15, *expected(u)) for i, u in enumerate(URLS * 2)]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert judge_urls(pages.limit(0), rules, max_bits=max_bits).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), max_bits=max_bits).collect()} == {"allow", "block"}


@pytest.mark.parametrize("share", [0, 3, 50, 100])
def test_cascade_is_exact(spark, share):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"), (F.pmod(F.hash("id"), F.lit(100)) < share).alias("listed"))
    cascade = build_cascade(keys)
    assert keys.where(cascade.holds(F.col("key")) != F.col("listed")).isEmpty()
