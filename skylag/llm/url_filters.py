"""URL block and allow rules that reach every address of the same page.

Redirects and canonical links tie addresses together.  A page whose own address
fits no rule takes the decision of the addresses it is tied to.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.components import connected_components
from skylag.session import write_and_reread

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host, then path, then query of an address.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_LINK_TAG = r"(?is)<(?:link|meta)\s[^>]*>"
# A value without quotes ends at white space.
_CANONICAL = r"(?is)\srel\s*=\s*(?:\"[^\">]*|'[^'>]*|[^\"'\s>]*)(?<![\w-])canonical(?![\w-])"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_HREF = r"(?is)\shref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)\shttp-equiv\s*=\s*[\"']?refresh\b"
_REFRESH_URL = r"(?is)\burl\s*=\s*'?([^\"'\s>]+)"
# Signs of addresses that HTML may write as character references; the ampersand
# comes last, so nothing is decoded twice.
_REFERENCES = (("/", "#0*47|#x0*2f"), (":", "#0*58|#x0*3a"), ("=", "#0*61|#x0*3d"), ("?", "#0*63|#x0*3f"), ("&", "amp|#0*38|#x0*26"))


class Rule(NamedTuple):
    """A decision (``allow`` or ``block``) on a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null URL or one without ``://``."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for a null URL or one without ``://``."""
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` (host and path) and ``verdict``; NULL if none fits.

    Made for a list short enough to test one by one.  Of two rules with the
    same host and path, the one that allows wins.
    """
    found: Column = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _decoded(link: Column) -> Column:
    for sign, names in _REFERENCES:
        link = F.regexp_replace(link, f"(?i)&(?:{names});", sign)
    return link


def page_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``source`` and ``target`` URLs of every canonical link and page refresh in the HTML.

    Targets may be whole URLs, start with ``//`` or ``/``, or be relative to the page's folder.
    Links in HTML comments do not count; repeated pages repeat theirs.
    """
    tags = F.explode(F.regexp_extract_all(F.regexp_replace(html, _COMMENT, ""), F.lit(_LINK_TAG), F.lit(0)))
    found = pages.filter(F.col(url).contains("://")).select(F.col(url).alias("source"), tags.alias("tag"))
    link = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _REFRESH_URL, 1)
    )
    found = found.select("source", _decoded(link).alias("link")).filter("link <> ''")
    scheme = F.regexp_extract("source", r"(?s)^(.*?:)//", 1)
    site = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(F.col("source")), r"[^/]*$", "")
    target = (
        F.when(F.col("link").contains("://"), F.col("link"))
        .when(F.col("link").startswith("//"), F.concat(scheme, "link"))
        .when(F.col("link").startswith("/"), F.concat(site, "link"))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), "link"))
    )
    return found.select("source", target.alias("target"))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments resolved."""

    def step(kept: Column, x: Column) -> Column:
        parent = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(x == ".", kept).when(x == "..", parent).otherwise(F.concat(kept, F.array(x)))

    # The path starts with a slash; one that ends in dots names a folder.
    names = F.split(F.substring(path, 2, 2**31 - 1), "/", -1)
    names = F.when(path.rlike(r"/\.\.?$"), F.concat(names, F.array(F.lit("")))).otherwise(names)
    kept = F.aggregate(names, F.array().cast("array<string>"), step)
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def _address(url: Column) -> Column:
    """What is left of a URL without scheme, fragment and dot segments, which never name another page."""
    return F.concat(F.lit("://"), host_of(url), _without_dots(_part(url, 2)), _part(url, 3))


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` holds redirects and canonical links as URLs ``source`` and
    ``target``.  A page's own longest rule decides; ``rule`` is NULL for all
    others.  Those are blocked if an address they are tied to is blocked and
    none is explicitly allowed, else allowed.  Addresses that only occur in
    links count too.  Repeated pages are each judged.  Columns of ``pages`` with the names of the results are replaced.
    """
    edges = links.select(_address(F.col("source")).alias("a"), _address(F.col("target")).alias("b"))
    groups, _ = write_and_reread(connected_components(edges, "a", "b"), "aliases")
    node = F.col("node")
    own = matching_rule(host_of(node), path_of(node), rules)["verdict"]
    decided = groups.groupBy(F.col("component").alias("_component")).agg(
        F.coalesce(F.bool_or(own == "block"), F.lit(False)).alias("_block"),
        F.coalesce(F.bool_or(own == "allow"), F.lit(False)).alias("_allow"),
    )
    blocked = decided.filter("_block AND NOT _allow").select("_component")
    aliases = groups.join(blocked, F.col("component") == F.col("_component")).select(F.col("node").alias("_alias"))
    page_url = F.col(url)
    judged = pages.withColumns({"host": host_of(page_url), "path": path_of(page_url), "_address": _address(page_url)})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(aliases, F.col("_address") == F.col("_alias"), "left")
    inherited = F.when(F.col("_alias").isNotNull(), "block").otherwise("allow")
    return judged.withColumns(
        {"rule": F.col("_rule")["rule"], "verdict": F.coalesce(F.col("_rule")["verdict"], inherited)}
    ).drop("_rule", "_address", "_alias")
