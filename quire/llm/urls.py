"""URL filters that see through redirects and canonical links.

Explicit rules judge the URLs they fit.  URLs that redirect to each other or
name each other as canonical are aliases, and a block of one reaches all that
have no rule of their own, unless one of them is explicitly allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.graph import components
from quire.llm.tables import read, staged


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_TRACKING = r"(?<=[?&])(?:utm_[^=&#]*|ref)=[^&#]*&?"


def host(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def plain(url: Column) -> Column:
    """The URL without fragment and tracking parameters."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), _TRACKING, "")
    return F.regexp_replace(bare, r"[?&]$", "")


def _target(url: Column, link: Column) -> Column:
    """Absolute form of a link on the page ``url``; null if it is empty or leads to no host, like ``mailto:``."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host(url))
    own = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(url), r"(?s)^/(.*/)?", 1))
    whole = _without_dots(F.when(link.startswith("/"), own).otherwise(F.concat(folder, own)))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when((link == "") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (scheme == ""), None)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("#"), F.concat(F.regexp_replace(url, r"(?s)#.*$", ""), link))
            .when(link.startswith("?"), F.concat(site, path(url), link))
            .otherwise(F.concat(site, whole, F.regexp_extract(link, r"(?s)[?#].*$", 0))))


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` segments resolved."""
    names = F.split(F.regexp_replace(path, r"(?<=/)(\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(names, 2, F.size(names)), F.array().cast("array<string>"), lambda done, name: (
        F.when(name == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(name == ".", done).otherwise(F.concat(done, F.array(name)))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def aliases(pages: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between URLs of ``pages (url, html)`` and the URLs they stand for."""
    url = F.col("url")
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    ends = F.array(plain(url), _target(url, canonical), _target(url, refresh))
    return pages.select(url.alias("a"), F.explode(ends).alias("b")).where("a != b")


def _rules_of(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``urls (url)`` with the rule that fits best, or null.

    The longest rule wins, of equally long ones an allow.  Each URL meets the
    rules of its host and parent domains only.
    """
    table = urls.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(r.host).alias("domain"), F.lit(r.path).alias("start"), F.lit(r.verdict).alias("own"))
        for r in rules))))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .select("url", "path", F.explode(domains).alias("domain")).join(table, "domain")
            .where("startswith(path, start)"))
    rule = F.struct(F.length(F.concat("domain", "start")), F.col("own") == "allow", F.length("domain"),
                    F.concat("domain", "start").alias("rule"), "own")
    return fits.groupBy("url").agg(F.max(rule).alias("best")).select("url", "best.rule", "best.own")


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, edges: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs url and html; ``edges (a, b)`` adds redirects known from
    elsewhere.  A null URL, or one without ``://``, has an empty host and path
    and is allowed.  Rows are neither added nor lost; columns with the added
    names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    links = aliases(pages)
    classes = staged(components(links if edges is None else links.union(edges.select("a", "b"))), "url-classes")
    urls = pages.select("url").union(classes.select("node")).where("url IS NOT NULL").distinct()
    own = staged(_rules_of(urls, rules), "url-rules").withColumnRenamed("own", "_own")
    blocked = (own.join(classes, own.url == classes.node).groupBy("component")
               .agg(F.bool_or(F.col("_own") == "allow").alias("spared")).where("NOT spared"))
    reached = classes.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("_reached"))
    return (pages.join(own, "url", "left").join(reached, "url", "left")
            .withColumns({"host": host(F.col("url")), "path": path(F.col("url")),
                          "verdict": F.coalesce("_own", "_reached", F.lit("allow"))}).drop("_own", "_reached"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    judged = judge(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
