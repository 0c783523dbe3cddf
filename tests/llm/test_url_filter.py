"""URL verdicts against a plain Python version, on addresses made up for the test."""

import random
import re

from tidewater.llm import url_filter

RULES = [("com", "/", "allow"), ("bad.org", "/", "block"), ("ok.bad.org", "/a", "allow"), ("net", "/x/", "block"), ("net", "/x/", "allow"), ("a.net", "/x", "block")]


def parts(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def address(url):
    if "://" in (url or ""):
        rest = re.search("://[^/?#]*([^#]*)", url)[1]
        return parts(url)[0] + (rest if rest.startswith("/") else "/" + rest)


def fitting(host, path):
    fits = [(len(h + p), verdict == "allow", h + p, verdict) for h, p, verdict in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def plain_verdicts(urls, links):
    group = {}
    for link in links:
        a, b = map(address, link)
        if a and b and a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            group |= dict.fromkeys(joined, joined)
    out = {}
    for url in urls:
        rule, verdict = fitting(*parts(url))
        aliases = group.get(address(url), ())
        out[url] = rule, verdict or ("block" if any(fitting(*parts("://" + a))[1] == "block" for a in aliases) else "allow")
    return out


def test_verdicts_equal_plain_version(spark):
    rng = random.Random(6)
    hosts = ["a.com", "B.Com", "bad.org", "www.bad.org", "ok.bad.org", "x.y.net", "a.net", "b.a.net", "free.de", "other.de", "com", ""]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/a', '/x/1', '/x', '?q=1', '/a?q#f', '#f'])}" for _ in range(80)]
    urls = sorted({*urls, "", "no-scheme", "mailto:someone", ".".join(["a"] * 60_000) + "://", "http://" + ".".join(["a"] * 60_000) + ".net/x/1"})
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(40)] + [("no-scheme", "http://bad.org/"), (None, "http://bad.org/"), ("http://free.de", None)]
    pages = spark.createDataFrame([(url,) for url in [*urls, None, None]], "url string")
    rules, edges = spark.createDataFrame(RULES, "host string, path string, verdict string"), spark.createDataFrame(links, "url string, target string")
    rows = url_filter.judge_urls(pages, rules, edges).collect()
    assert len(rows) == len(urls) + 2
    assert {row["url"]: (row["rule"], row["verdict"]) for row in rows} == plain_verdicts([*urls, None], links)


def test_no_pages_rules_or_links(spark):
    pages, rules, edges = "url string", "host string, path string, verdict string", "url string, target string"
    none = lambda schema: spark.createDataFrame([], schema)
    assert url_filter.judge_urls(none(pages), none(rules), none(edges)).collect() == []
    row = url_filter.judge_urls(spark.createDataFrame([("http://a.com/",)], pages), none(rules), none(edges)).first()
    assert (row["rule"], row["verdict"]) == (None, "allow")
