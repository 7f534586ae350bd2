"""Allowing and blocking pages by url rules, also under their other addresses.

A rule names a host, which stands for its subdomains too, and how a path begins. A blocked page
often comes back under another url, so urls that redirect to each other or name each other as
their canonical address form groups, found as connected components, and a block spreads
through its group. An explicit allow always comes first: a url with a rule of its own keeps that
verdict, and a group with an allowed url passes no block on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.spread import join_back, slot, slots_used
from quayside.llm.workers import map_batches
from quayside.operators.components import components
from quayside.session import cut_lineage
from quayside.sources.tables import read_table

RULE_SCHEMA = "host string, path string, verdict string"
CRAWL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
# The url in a refresh such as "5; url=/new".
_REFRESH = re.compile(r"""^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, url, html) -> (page_id, host, path, rule, verdict), one row per input row.

    ``rules`` (host, path, verdict) fit a host and its subdomains if the url's path starts with
    the rule's. The longest rule, host and path together, wins; of equally long ones an allow,
    then the one with the longer host. ``rule`` is NULL if none fits; then ``verdict`` is
    ``block`` if an alias is blocked by a rule and none is allowed by one, else ``allow``.
    Aliases come from canonical links and refreshes in ``html`` and from ``redirects``
    (from_url, to_url), also over several steps and over urls that are no page.

    A url that is NULL or has no ``://`` has an empty host and path and no aliases. NULL html has
    no links. Repeated rows are judged alike; an empty table gives no rows.
    """
    rows = pages.select("page_id", *_address(F.col("url")), slot("page_id").alias("slot"))
    links = _links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(*_address(F.col("from_url")), F.col("to_url").alias("target")))
    to_host, to_path = _address(F.col("target"))
    edges = cut_lineage(links.filter("target is not null and host != ''").select("host", "path", to_host.alias("to_host"), to_path.alias("to_path"))
                        .filter("to_host != '' and (host != to_host or path != to_path)").distinct())
    # A host holds no slash and a path starts with one, so both together are one name.
    groups = components(edges.select(F.concat("host", "path").alias("a"), F.concat("to_host", "to_path").alias("b")))
    urls = rows.groupBy("host", "path").agg(slots_used().alias("slots"))
    both = edges.select("host", "path").unionByName(edges.select(F.col("to_host").alias("host"), F.col("to_path").alias("path")))
    judged = cut_lineage(_fitting_rules(urls.unionByName(both.distinct().withColumn("slots", F.lit(0).cast("long")))
                                        .groupBy("host", "path").agg(F.expr("bit_or(slots)").alias("slots")), rules))
    member = judged.withColumn("node", F.concat("host", "path")).join(groups, "node")
    spread = member.groupBy("root").agg(F.bool_or(F.col("own") == "block").alias("blocked"), F.bool_or(F.col("own") == "allow").alias("allowed")) \
        .filter("blocked and not coalesce(allowed, false)")
    blocked = member.join(spread, "root").select("host", "path", F.lit("block").alias("alias"))
    verdicts = judged.join(blocked, ["host", "path"], "left").select(
        "host", "path", "slots", "rule", F.coalesce("own", "alias", F.lit("allow")).alias("verdict"))
    return join_back(rows, verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def _address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (host, path, slots) with the winning rule's text and verdict (``own``), if any fits."""
    labels = F.split("host", r"\.")
    ending = F.transform(F.sequence(F.lit(1), F.size(labels)),
                         lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    given = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("start"), F.col("verdict").alias("own")) \
        .filter("rule_host is not null and start is not null and own is not null")
    text = F.concat("rule_host", "start")
    best = urls.select("host", "path", F.explode(ending).alias("rule_host")).join(given, "rule_host") \
        .filter(F.col("path").startswith(F.col("start"))).groupBy("host", "path").agg(F.max(F.struct(
            F.length(text).alias("size"), (F.col("own") == "allow").alias("allow"), F.length("rule_host").alias("host_size"),
            text.alias("rule"), "own")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select("host", "path", "slots", "best.rule", "best.own")


class _Aliases(HTMLParser):
    """Collects where a page's canonical links and refreshes point."""

    def __init__(self):
        super().__init__()
        self.found: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and "canonical" in given.get("rel", "").lower().split():
            self.found.append(given.get("href", ""))
        elif tag == "meta" and given.get("http-equiv", "").strip().lower() == "refresh":
            self.found += _REFRESH.findall(given.get("content", ""))


def page_aliases(url: str, html: str) -> list[str]:
    """The whole urls that a page names as its canonical address or sends its readers to."""
    parser = _Aliases()
    parser.feed(html)
    parser.close()
    out = []
    for target in filter(None, map(str.strip, parser.found)):
        try:
            out.append(urljoin(url, target))
        except ValueError:  # not a url, such as an unfinished IPv6 host
            continue
    return out


def _links(pages: DataFrame) -> DataFrame:
    """(host, path, target): canonical links and refreshes in the pages, as whole urls."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(url, to) for url, html in zip(*(c.to_pylist() for c in batch.columns)) for to in page_aliases(url, html)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["url", "target"])

    marked = pages.select(F.col("url").cast("string"), F.col("html").cast("string")) \
        .filter(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|http-equiv"))
    return map_batches(marked, rows, "url string, target string").select(*_address(F.col("url")), "target")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its verdict under the crawl's rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA))
