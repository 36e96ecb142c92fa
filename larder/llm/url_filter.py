"""URL verdicts from rules and from a list of unwanted URLs.

Rules name a host with its subdomains and the start of a path; the longest
that fits decides. Other URLs are looked up in the list. A blocked Bloom
filter, small enough to send to every task, lets most of them pass at once.
What it holds for possible hits is joined with the list itself, so nothing is
blocked by mistake.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has four 64-bit words, and a URL one bit in each. Blocks: at most 10 MB.
WORDS, MOST_BLOCKS, URLS_PER_BLOCK = 4, 1 << 18, 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url_host: Column, url_path: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, query, fragment or closing slash."""
    return F.concat(F.regexp_replace(url_host, r"^www\.", ""), F.regexp_replace(url_path, "/+$", ""))


def _choose(rules: list[Rule], given: str) -> Column:
    """The name or the verdict of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.lit(rule.host + rule.path if given == "rule" else rule.verdict)).otherwise(chosen)
    return chosen


def _bits(url: Column) -> list[Column]:
    code = F.xxhash64(url)
    return [F.shiftrightunsigned(code, 20 + 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS)]


def _block(url: Column, blocks: int) -> Column:
    return F.xxhash64(url).bitwiseAND(F.lit(blocks - 1))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: ``__block`` and its words ``__w0`` to ``__w3``."""
    url = F.col("__listed")
    rows = listed.select(_block(url, blocks).alias("__block"), *[b.alias(f"b{k}") for k, b in enumerate(_bits(url))])
    return rows.groupBy("__block").agg(*[F.bit_or(F.expr(f"shiftleft(1L, b{k})")).alias(f"__w{k}") for k in range(WORDS)])


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``unwanted`` has one column of URLs in any spelling. A URL that is null or
    has no ``://`` has an empty host and path; it is never on the list.
    Repeated rows are judged one by one. Input columns with the names of the new
    ones are replaced; all others stay. An empty list blocks nothing.
    """
    given = F.col(unwanted.columns[0])
    listed = unwanted.select(canonical(host(given), path(given)).alias("__listed")).where("__listed <> ''").distinct()
    needed = max(1, -(-listed.count() // URLS_PER_BLOCK))
    blocks = min(MOST_BLOCKS, 1 << (needed - 1).bit_length())
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*columns, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ruled = parsed.select(
        "*",
        _choose(rules, "rule").alias("rule"),
        _choose(rules, "verdict").alias("verdict"),
        canonical(F.col("host"), F.col("path")).alias("__page"),
    )
    probe = ruled.withColumn("__block", F.when(F.col("rule").isNull() & (F.col("__page") != ""), _block(F.col("__page"), blocks)))
    probe = probe.join(F.broadcast(bloom_filter(listed, blocks)), "__block", "left")
    possible = F.lit(True)
    for k, bit in enumerate(_bits(F.col("__page"))):
        possible &= F.getbit(F.col(f"__w{k}"), bit) == 1
    probe = probe.withColumn("__possible", F.coalesce(possible, F.lit(False)))
    result = [*columns, "host", "path", "rule"]
    passed = probe.where("not __possible").select(*result, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    checked = probe.where("__possible").join(listed, F.col("__page") == F.col("__listed"), "left")
    return passed.union(checked.select(*result, F.when(F.col("__listed").isNull(), "allow").otherwise("block").alias("verdict")))
