"""Allow and block rules for web pages, extended to aliases of the same page.

A page is often reached by several addresses: with and without ``www`` or a
mobile host, over http or https, through a redirect, or under another address
that names it as canonical. Such addresses form a connected component. A page
that no rule fits takes the decision made for its aliases; one that is
explicitly allowed clears them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import UPPER, LOWER, stored
from tableprofile.llm.components import components


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: An example set: decisions for whole top-level domains and for single language sections.
RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))

_LINK = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*http-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A to Z in lower case) and the path of an address; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _resolved(link: Column, host: Column, path: Column) -> Column:
    """The address that ``link`` means on the page at ``host`` and ``path``; the scheme may be left out."""
    site = F.concat(F.lit("://"), host)
    # Only the path of the link is joined with the page's; what follows names no other page.
    to = F.regexp_extract(link, r"^([^?#]*)", 1)
    whole = F.when(to == "", path).when(to.startswith("/"), to).otherwise(
        F.concat(F.regexp_replace(F.when(path == "", "/").otherwise(path), r"[^/]*$", ""), to))
    # A step up at the top stays there; a step at the end leads to a folder.
    steps = F.split(F.regexp_replace(whole, r"/(\.\.?)$", "/$1/"), "/")
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.expr("cast(array() as array<string>)"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step)))))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.lit(":"), link))
            .otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"))))


def _page_key(host: Column, path: Column) -> Column:
    """One name for the usual addresses of a page; null without a host."""
    site = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^(www|m)\.(?=.*\.)", "")
    page = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(site, page))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow", url: str = "url",
               html: str | None = "html") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    Of the rules that fit, the longest (host and path together) decides and is
    named in ``rule``. Where none fits, ``rule`` is null and the page's aliases
    decide: allowed if a rule allows any of them, else blocked if one is
    blocked, else ``default``. Aliases are the usual other addresses of a page,
    canonical links and redirects by refresh in ``html`` (relative ones start
    from the page's own address), and whatever these join in turn. A null address has no aliases.
    """
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", html)]
    rows = pages.select(F.struct(*[pages[c] for c in others]).alias("page"), pages[url].cast("string").alias("url"),
                        *([pages[html].alias("html")] if html else []))
    rows = rows.withColumn("url", F.coalesce("url", F.lit("")))
    host, path = host_and_path(F.col("url"))
    targets = [F.regexp_extract(F.coalesce("html", F.lit("")), p, 1) for p in (_LINK, _REFRESH)] if html else []
    rows = rows.select("page", host.alias("host"), path.alias("path"), F.array(*targets).cast("array<string>").alias("to"))
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    rows = rows.withColumn("own", F.coalesce(*fits)).withColumn("key", _page_key(F.col("host"), F.col("path")))
    rows = stored(rows, "pages")

    links = rows.select("key", "host", "path", F.explode("to").alias("url")).filter("key is not null and url != ''")
    links = links.select("key", _resolved(F.col("url"), F.col("host"), F.col("path")).alias("url"))
    host, path = host_and_path(F.col("url"))
    joined = components(links.select(F.col("key").alias("a"), _page_key(host, path).alias("b")))
    # Pages with the same key are aliases without a link, so only linked keys need a component.
    keyed = rows.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "group", F.coalesce("root", "key"))
    told = keyed.filter("own is not null").groupBy("group").agg(F.min("own.verdict").alias("told"))
    return keyed.join(told, "group", "left").select(
        "page.*", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "told", F.lit(default)).alias("verdict"))
