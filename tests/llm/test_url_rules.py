"""Url rules against a plain search, and verdicts that aliases pass on."""

import random

from quayside.llm.url_rules import CRAWL_RULES, RULE_SCHEMA, judge_urls, judged_pages, page_aliases

PAGES = "page_id long, url string, html string, host string, path string, slot int, rule string"


def judge(spark, pages, rules=CRAWL_RULES, redirects=None):
    rows = spark.createDataFrame([(k, u, h, "own", "own", 1, "own") for k, u, h in pages], PAGES)
    moved = redirects and spark.createDataFrame(redirects, "from_url string, to_url string")
    return judge_urls(rows, spark.createDataFrame(rules, RULE_SCHEMA), moved or None).collect()


def plain(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), v == "allow", len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_search(spark):
    draw = random.Random(3)
    hosts = ["example.org", "EXAMPLE.org", "a.b.example.org", "notexample.org", "x.com", "com", "example.org:80", "", "é.com", "net."]
    ends = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/de/#a", "/fr/\n", "?/de/", "#://", "/DE/"]
    urls = [f"{draw.choice(['http', 'HTTPS', '', 'a b'])}://{draw.choice(hosts)}{draw.choice(ends)}" for _ in range(300)]
    urls += [None, "", "example.org/es/", "://", "/x://example.org/es/"] * 2
    pages = [(k, u, None) for k, u in enumerate(urls)] + [(None, urls[0], ""), (1, urls[1], "")]
    got = sorted(((r.page_id or 0, *r[1:]) for r in judge(spark, pages)), key=repr)
    assert got == sorted(((k or 0, *plain(u, CRAWL_RULES)) for k, u, _ in pages), key=repr)


def test_each_crawl_rule_gives_its_own_verdict(spark, scratch_dir):
    expected = {
        "http://a.org/es/": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://www.example.org/en/2": ("org/", "allow"),
        "http://example.com/fr/1": ("com/fr/", "allow"),
        "http://example.com/de/1": ("com/de/", "block"),
    }
    urls = list(expected)
    spark.createDataFrame([(k, u, "") for k, u in enumerate(urls)], "page_id long, url string, html string") \
        .write.parquet(f"{scratch_dir}/pages.parquet")
    assert {urls[r.page_id]: (r.rule, r.verdict) for r in judged_pages(spark, scratch_dir).collect()} == expected


def canonical(url):
    return f'<head><LINK href="{url}" rel="nofollow Canonical"></head>'


def test_blocks_pass_to_aliases_unless_one_is_allowed(spark):
    pages = [
        (1, "http://bad.com/de/x", ""),
        (2, "http://copy.net/a", canonical("http://BAD.com/de/x?from=2")),
        (3, "http://far.net/b", '<meta http-equiv="refresh" content="0; url=//copy.net/a">'),
        (4, "http://good.com/fr/1", canonical("http://copy.net/a#top")),
        (5, "http://free.net/", canonical("http://bad.com/de/y")),
        (6, "http://free.net/sub/p", canonical("../")),
        (7, "http://alone.net/", "<!-- " + canonical("http://bad.com/de/x") + " -->"),
        (8, "http://old.net/", None),
    ]
    got = {r.page_id: (r.rule, r.verdict) for r in judge(spark, pages, redirects=[
        ("http://old.net/", "http://gone.net/"), ("http://gone.net/", "http://free.net/"), (None, "http://x.y/"), ("http://x.y/", None)])}
    assert got == {1: ("com/de/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("com/fr/", "allow"),
                   5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "block")}


def test_empty_table_and_odd_links(spark):
    assert judge(spark, []) == []
    html = canonical("http://[broken") + canonical(" ") + canonical("b?x") + '<link rel=canonical><meta http-equiv=refresh content=5>'
    assert page_aliases("http://a.net/c/d", html) == ["http://a.net/c/b?x"]
