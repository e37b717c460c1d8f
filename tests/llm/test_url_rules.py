"""URL verdicts against a plain loop over all rules."""

import random
import re

from voltline.llm.url_rules import RULES, judge_urls

KINDS = "host string, path string, verdict string"


def _plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    rest = re.split("[?#]", rest)[0]
    host = rest.split("/")[0]
    path = rest[len(host) :]
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_equals_plain_loop(spark):
    """Made-up URLs: hot hosts, subdomains, look-alike hosts, odd and broken texts."""
    rng = random.Random(3)
    hosts = ["org", "example.org", "WWW.Example.org", "badexample.org", "a.b.example.org", "x.com", "com", "net", "é.com", "", "org."]
    paths = ["", "/", "/es/", "/es/1", "/en/12", "/en/2", "/fr/x?y=/de/", "/de/#a", "?q=://org/es/", "/es"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)] + [None, "", "no scheme/", "a://b://c/d", "http://x.com/fr/\nz", "http://a.org/x\x00y", "\x00://x.com/\x00"] + ["https://hot.example.org/es/1"] * 300
    rules = [*RULES, ("b.example.org", "/e", "allow"), ("x.com", "", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, KINDS)).collect()}
    assert got == {i: _plain(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    no_pages, no_rules = spark.createDataFrame([], "page_id int, url string"), spark.createDataFrame([], KINDS)
    assert judge_urls(no_pages, spark.createDataFrame(RULES, KINDS)).count() == 0
    row = judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string"), no_rules).first()
    assert (row.rule, row.verdict) == (None, "allow")
