"""URL verdicts against plain string rules."""

import re

from fretewise.llm.url_filter import RULES, build_cascade, is_listed, judge_urls, judged_pages

URLS = [
    None, "", "no scheme.net/", "https://a.Example.NET/en/1?x#y", "http://example.net", "http://example.net/", "http://net/en/",
    "http://xnet/", "x://example.com/de/a/b", "x://example.com/DE/", "x://b.org/fr/", "x://org/fr", "a://b.org/fr/?u=http://x.net/",
    "http://user@a.net:80/x", "http://a.net\n/x", "http://..net/", "http://é.net/ü",
]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, a) for a, h, p in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_plain_rules(spark):
    pages = spark.createDataFrame([(i % 5, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    more = (*RULES, ("block", "b.org", "/fr/"), ("allow", "a.net", "/x"))
    for rules in (RULES, more, ()):
        for r in judge_urls(pages, rules).collect():
            assert (r.host, r.path, r.rule, r.verdict) == plain(r.url, rules), r.url
    assert judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20000).selectExpr("concat('k', id) as key")
    listed = universe.where("crc32(key) % 40 = 0")
    cascade = build_cascade(listed, universe)
    assert len(cascade) > 2
    wrong = universe.withColumn("is", is_listed(universe.key, cascade)).where("is != (crc32(key) % 40 = 0)")
    assert wrong.count() == 0


def test_job_on_a_table(spark, sf01):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = judged_pages(spark, sf01).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], RULES)
