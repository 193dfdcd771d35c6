"""URL filtering with decisions that follow redirects and canonical links.

Block and allow rules judge the addresses they name. A blocked page is often
reachable under other addresses too, so addresses joined by a canonical link,
an instant redirect of the page, or a redirect that web servers make by habit
(scheme, ``www.`` and ``m.`` hosts, trailing slash, tracking parameters) form
one group, found by distributed connected components. An address without a
rule of its own takes its group's decision. The rules also judge link targets that are no
pages themselves.
"""

from __future__ import annotations

from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.graph import connected_components
from storelens.operators.joins import broadcast_if_small
from storelens.sources.tables import materialize


class Rule(NamedTuple):
    """A decision for a host, all its subdomains, and paths that start so."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

_CANONICAL = (
    r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """The address that servers commonly redirect the variants of ``url`` to."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|gclid|fbclid|ref)="))
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    return F.concat(F.lit("https://"), host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def _resolve(url: str, link: str) -> str | None:
    """The address that ``link`` means on the page ``url``; NULL if it is malformed."""
    try:
        return urljoin(url, unescape(link))
    except ValueError:
        return None


def _ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each url: ``url, rule, verdict``."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fits = urls.select("url", "path", F.explode(suffixes).alias("rule_host")).join(
        broadcast_if_small(rules), "rule_host"
    ).where(F.startswith("path", "rule_path"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict") == "allow"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge the url of every page.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``: the longest fitting rule's; else ``allow`` if a rule allows
    an alias of the page, ``block`` if one blocks an alias, and ``allow``
    otherwise. Relative links count from the page's url. Of two equal rules that disagree, the one that allows counts.

    A NULL url, or one without ``://``, has an empty host and path, no
    aliases, and is allowed. Repeated rows each get the same verdict.
    """
    rules = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), "verdict",
    )
    addressed = pages.where(F.contains("url", F.lit("://")))
    links = F.array(*[F.regexp_extract("html", p, 1) for p in _CANONICAL])
    found = addressed.select("url", F.explode(F.filter(links, lambda u: u != "")).alias("link")).distinct()
    resolved = found.select("url", F.udf(_resolve, "string", useArrow=False)("url", "link").alias("to"))
    linked = materialize(resolved.where(F.contains("to", F.lit("://"))), "url-links")
    nodes = addressed.select("url").unionByName(linked.select(F.col("to").alias("url"))).distinct()
    edges = nodes.select("url", usual_address(F.col("url")).alias("to")).unionByName(
        linked.select("url", usual_address(F.col("to")).alias("to"))
    )
    groups = materialize(connected_components(edges.distinct(), "url", "to", "url-aliases"), "url-aliases")

    urls = nodes.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = materialize(urls.join(_ruled(urls, rules), "url", "left"), "url-rules")
    grouped = ruled.join(groups.withColumnRenamed("node", "url"), "url", "left")
    decided = grouped.where(F.col("verdict").isNotNull() & F.col("component").isNotNull()).groupBy("component").agg(
        F.min("verdict").alias("inherited")  # "allow" sorts before "block"
    )
    verdicts = grouped.join(decided, "component", "left").select(
        F.col("url").alias("__url"), "rule",
        F.coalesce("verdict", "inherited").alias("__verdict"),
    )
    return pages.select("page_id", "url").join(verdicts, F.col("url") == F.col("__url"), "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("__verdict", F.lit("allow")).alias("verdict"),
    )
