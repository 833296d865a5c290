"""Blocking pages by address, whatever name a page goes by.

Rules name hosts and paths. A page that no rule names may still be the same page as one that
a rule does: it redirects there, names that address as its canonical one, or only spells it
differently. Such addresses form components of a graph, and a decision about one of them
holds for all; a rule that allows goes before one that blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .saved import saved
from .text import LOWER, UPPER

RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Parameters of an address that tell where a visitor came from, not which page is meant.
_TRACKING = r"^(utm_[a-z]+|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def host(url: Column) -> Column:
    """From the first ``://`` to the path, query, fragment or end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def plain(url: Column) -> Column:
    """One spelling for addresses that differ in scheme, ``www.``, tracking parameters, fragment or the path's end."""
    name = F.regexp_replace(host(url), r"^www\.", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: (p != "") & ~p.rlike(_TRACKING)), "&")
    page = F.concat(F.lit("//"), name, F.regexp_replace(path(url), r"(/index)?(\.html?|/)$", ""))
    return F.when(url.contains("?") & (query != ""), F.concat(page, F.lit("?"), query)).otherwise(page)


def without_dots(way: Column) -> Column:
    """A path with its ``.`` and ``..`` segments resolved."""
    way = F.regexp_replace(way, r"/\.\.?$", "$0/")
    step = lambda done, s: F.when(s == ".", done).when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(s)))
    return F.when(way.rlike(r"/\.\.?/"), F.array_join(F.aggregate(F.split(way, "/"), F.array().cast("array<string>"), step), "/")).otherwise(way)


def resolved(target: Column, page: Column) -> Column:
    """The full address of a link on a page; null for other schemes, such as ``mailto:``."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    way, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path(page), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (target == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, without_dots(way), rest))
        .when(way == "", F.concat(site, path(page), rest))
        .otherwise(F.concat(site, without_dots(F.concat(folder, way)), rest))
    )


def link(html: Column, tag: str, attribute: str, value: str) -> Column:
    """The address in the first tag of a kind as it is written, or empty if the page has none."""
    return F.regexp_extract(html, rf"(?is)<{tag}\b(?=[^>]*\b{attribute}\s*=\s*[\"']?{value}\b)[^>]*?(?:\bhref\s*=\s*[\"']?|\burl\s*=\s*[\"']?)([^\"'\s>]+)", 1)


def alias_links(pages: DataFrame) -> DataFrame:
    """``a`` and ``b`` for every redirect, canonical link and spelling that makes two addresses one."""
    pages = pages.where(F.col("url").contains("://"))
    written = (link(F.col("html"), "link", "rel", "canonical"), link(F.col("html"), "meta", "http-equiv", "refresh"))
    # Most pages have neither link; only those that do are resolved.
    linked = pages.select("url", F.explode(F.array(*written)).alias("written")).where("written <> ''")
    named = linked.select(F.col("url").alias("a"), resolved(F.col("written"), F.col("url")).alias("b")).where("b is not null")
    spelled = pages.select(F.col("url").alias("a")).union(named.select("b"))
    return named.union(spelled.select("a", plain(F.col("a")).alias("b"))).distinct()


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``ruling`` of the longest rule that fits each distinct address.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule fits its host and
    all of that host's subdomains where the address's path begins with the rule's. Of
    two equal rules with different actions the one that allows holds.
    """
    parts = F.split(host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = urls.where("url is not null").select("url", path(F.col("url")).alias("_path"), F.explode(suffixes).alias("host"))
    rule = F.concat("host", "path")
    fit = named.join(rules, "host").where(F.startswith("_path", "path"))
    best = F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), (F.col("action") == "allow").alias("allow"))).alias("best")
    return fit.groupBy("url").agg(best).select("url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("ruling"))


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether to allow or block every page, by its own rule or else by those of its aliases.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. A page with a rule
    of its own follows it. Any other page is allowed if a rule allows one of its aliases,
    blocked if rules only block them, and allowed if none has a rule. An address that is
    missing or has no ``://`` has an empty host and path, no rule and no aliases.
    """
    links = saved(alias_links(pages.select("url", "html")), "aliases")
    urls = links.select(F.col("a").alias("url")).distinct()
    decided = saved(ruled(urls, rules), "ruled")
    groups = saved(connected_components(links).select(F.col("node").alias("url"), "component"), "groups")
    verdicts = groups.join(decided, "url").groupBy("component").agg(F.min("ruling").alias("inherited"))
    known = groups.join(verdicts, "component").join(decided, "url", "left").select(F.col("url").alias("_url"), "rule", F.coalesce("ruling", "inherited").alias("known"))
    found = pages.select("page_id", "url").join(known, F.col("url") == F.col("_url"), "left")
    return found.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", F.coalesce("known", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page under the standing rules."""
    rules = spark.createDataFrame(list(RULES), "action string, host string, path string")
    return judge_pages(read_table(spark, data_dir, "pages"), rules)
