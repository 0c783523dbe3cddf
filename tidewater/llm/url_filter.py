"""Allow and block URLs by host and path, and carry blocks over to their aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import UPPER, broadcast_if_small, replacing
from tidewater.llm.components import connected_components

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What two spellings of one address share: host, path and query, without scheme and fragment; null without ``://``."""
    rest = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def resolved(target: Column, url: Column) -> Column:
    """The absolute address that a link target means on the page at ``url``; null if it has none, like ``mailto:`` links."""
    path = path_of(url)
    page = F.concat(F.lit("http://"), host_of(url))
    relative = (
        F.when(target.startswith("/"), F.concat(page, target))
        .when(target.startswith("?"), F.concat(page, path, target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(page, F.lit("/"), F.regexp_extract(path, "^/(.*/)?", 1), target))
    )
    absolute = F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
    absolute = absolute.when(~target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") & (host_of(url) != ""), relative)
    return F.concat(F.lit("http://"), host_of(absolute), _without_dots(path_of(absolute)), F.regexp_extract(absolute, r"://[^?#]*(\?[^#]*)?", 1))


def _without_dots(path: Column) -> Column:
    """Apply the ``.`` and ``..`` steps of a path."""
    steps = F.split(path, "/")
    steps = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
    walk = lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    walked = F.concat(F.lit("/"), F.array_join(F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), walk), "/"))
    return F.when(path.contains("/.") | ~path.startswith("/"), walked).otherwise(path)


def page_links(pages: DataFrame) -> DataFrame:
    """The edges ``(url, target)`` that pages declare in canonical-link and refresh tags.

    Relative targets are resolved against the page's own address.  Null pages and targets without a host are left out.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<link\b[^>]*\bcanonical\b[^>]*>|<meta\b[^>]*\brefresh\b[^>]*>)"))
    declared = pages.where(F.col("html").rlike(r"(?i)\b(canonical|refresh)\b")).select("url", F.explode(tags).alias("tag"))
    target = F.regexp_extract("tag", r"""(?i)\b(?:href|url)\s*=\s*["']?([^"'>\s]+)""", 1)
    plain = F.regexp_replace(target, "(?i)&(amp|#0*38|#x0*26);", "&")
    return declared.select("url", plain.alias("target")).where("target <> ''").select("url", resolved(F.col("target"), F.col("url")).alias("target")).where("target IS NOT NULL")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row with a ``url``.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the URL's path starts with the
    rule's; the longest one decides, allow before block among equals.  ``links`` ``(url, target)`` are redirects and canonical links.
    Addresses that they connect are aliases: a URL that no rule fits is blocked if a rule
    blocks any of its aliases.  A URL that a rule allows stays allowed whatever its aliases are.
    All other URLs are allowed.

    A null URL or one without a scheme has an empty host and path and no aliases.  Repeated rows are judged alike; input
    columns with the names of added ones are replaced.  Empty tables of pages, rules or links are fine.
    """
    parsed = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    edges = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"))
    aliases = connected_components(edges)
    node = F.concat(F.lit("://"), F.col("node"))
    ruled = _with_rule(aliases.select("component", host_of(node).alias("host"), path_of(node).alias("path")), rules)
    blocked = ruled.where(F.col("fit")["verdict"] == "block").select("component").distinct()
    blocked = aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))

    judged = _with_rule(parsed, rules).join(blocked.checkpoint(), "address", "left")
    verdict = F.coalesce(F.col("fit")["verdict"], F.col("inherited"), F.lit("allow"))
    return replacing(judged, "row", host=F.col("host"), path=F.col("path"), rule=F.col("fit")["rule"], verdict=verdict)


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the deciding rule as ``fit``.  Rules are matched once for each host, then narrowed down by path."""
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1  # a longer end of a host fits no rule
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
    rule = F.concat("host", "path")
    listed = rules.select(F.col("host").alias("suffix"), F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), "path", "verdict").alias("fit"))
    fitting = hosts.join(listed, "suffix").groupBy("host").agg(F.collect_list("fit").alias("fits")).checkpoint()
    fit = F.array_max(F.filter("fits", lambda f: F.col("path").startswith(f["path"])))
    return urls.join(broadcast_if_small(fitting, elements="fits"), "host", "left").withColumn("fit", fit).drop("fits")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the default rules and the links that the pages declare."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules, page_links(pages)).drop("url")
