"""URL verdicts against a direct version, on made-up addresses."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from larder.llm.queries import URL_RULES
from larder.llm.url_filter import judge_urls

URLS = [
    "http://example.org/es/a", "https://EXAMPLE.org/en/12?x=/es/", "http://a.example.org/en/1", "http://myexample.org/es/",
    "http://x.com/fr/1#b", "http://com/de/", "http://x.com/de", "http://x.net/", "ftp://x.net?q", "http://x.com", "mailto:a@b.org",
    "", None, "http://", "http://x.net/a?b://c.org/", "http://Bad.Net/p", "http://bad.net/p?utm=1", "http://x.com/de/x",
]
LISTED = ["http://bad.net/p", "http://x.com/fr/1", "http://x.net/"]


def plain(url: str | None) -> tuple:
    found = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best.host + best.path if best else None, best.verdict if best else None


def page(host: str, path: str) -> str:
    return re.sub(r"^www\.", "", host) + path.rstrip("/")


def test_verdicts(spark):
    pages = spark.createDataFrame([(k, u, "x", 1) for k, u in enumerate(URLS * 2)], "page_id long, url string, block string, listed int")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    rows = judge_urls(pages, listed, URL_RULES).collect()
    assert sorted(r.page_id for r in rows) == list(range(2 * len(URLS)))
    unwanted = {page(*plain(u)[:2]) for u in LISTED}
    for r in rows:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == (verdict or ("block" if page(host, path) in unwanted else "allow")), r.url
        assert (r["block"], r["listed"]) == ("x", 1)


def test_no_pages_or_no_list(spark):
    pages = spark.createDataFrame([(1, "http://x.net/a")], "page_id long, url string")
    none = spark.createDataFrame([], "url string")
    assert judge_urls(pages.where("false"), none, URL_RULES).count() == 0
    assert [r.verdict for r in judge_urls(pages, none, URL_RULES).select(F.col("verdict")).collect()] == ["allow"]
