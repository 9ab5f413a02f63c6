"""URL filtering whose block decisions reach every alias of a page.

Redirects and canonical links say that two addresses are the same page. The
connected components of those links are the pages' aliases; one blocked alias
blocks all others that no rule allows. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.links import components
from tickerlake.llm.staging import stage

RULE_SCHEMA = "action string, host string, path string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without one."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, with its slash and without query or fragment; empty if there is none."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Canonical links and refresh redirects that pages declare: columns ``a`` and ``b``, without fragments."""
    tags = pages.where(F.col(url).isNotNull()).select(
        F.col(url).alias("page"), F.explode(F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), 0)).alias("tag")
    )
    target = F.when(
        F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    ).when(
        F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    )
    found = tags.select("page", target.alias("target")).where("target != ''")
    scheme = F.substring_index("page", "://", 1)
    site = F.concat(scheme, F.lit("://"), F.regexp_extract(_rest(F.col("page")), r"^[^/?#]*", 0))
    folder = F.concat(site, F.regexp_replace(url_path(F.col("page")), r"[^/]*$", ""))
    whole = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), F.col("target")))
        .when(F.col("target").startswith("/"), F.concat(site, F.col("target")))
        .otherwise(F.concat(folder, F.col("target")))
    )
    return found.select(_address(F.col("page")).alias("a"), _address(whole).alias("b"))


def _address(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The longest fitting rule of every distinct url that has one: ``url``, ``rule`` and ``action``.

    A rule fits its host and all subdomains where the url's path starts with the
    rule's. Among equally long rules the longer host wins, then allow.
    """
    labels = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("n")).first().n or 0
    parts = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    hosts = urls.select(F.col(url).alias("url")).where("url is not null").distinct()
    hosts = hosts.select("url", url_path(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host")) if labels else hosts.select("url", F.lit("").alias("url_path"), F.lit("").alias("host")).limit(0)
    rule = F.concat("host", "path")
    order = F.struct(F.length(rule), F.length("host"), F.col("action") == "allow")
    fitting = hosts.join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
    best = fitting.groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "action"), order).alias("best"))
    return best.select("url", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule that fits the page's own url decides, so an explicit allow is never
    overruled. Else the page is blocked if a rule blocks any of its aliases, and
    allowed otherwise. A null url fits no rule and has no alias. Repeated rows
    are judged alike; ``links`` may be empty.
    """
    aliases = stage(components(links).withColumnRenamed("node", "url"), "aliases")
    blocked = match_rules(aliases, rules).where("action = 'block'").join(aliases, "url").select("component").distinct()
    aliases = aliases.join(blocked, "component").select(F.col("url").alias("address"), F.lit("block").alias("by_alias"))
    judged = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), _address(F.col(url)).alias("address"))
    judged = judged.join(match_rules(judged, rules), "url", "left").join(aliases, "address", "left")
    return judged.select(
        F.col("page_id").alias(page_id), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("action", "by_alias", F.lit("allow")).alias("verdict"),
    )
