"""URL allow and block rules that also hold for a page's other addresses.

A rule such as ``example.com/en/`` fits a host with all its subdomains and the paths that
start like its own; of several that fit, the longest decides. Addresses joined by redirects
or canonical links are one page, so the decisions spread over the connected components of
those links: an address without a rule of its own is blocked when another address of its page is
blocked, unless one is explicitly allowed, which takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>"
ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*://"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative targets as full addresses, seen from their source; malformed ones stay as they are."""

    def full(source: str | None, target: str) -> str:
        try:
            return target if re.match(ABSOLUTE, target) else urljoin(source or "", target)
        except ValueError:
            return target

    for batch in batches:
        targets = map(full, batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], ["source", "target"])


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) of the canonical links and refresh redirects in pages; relative targets are resolved, those without a host left out."""
    tags = F.array(F.regexp_extract(html_col, CANONICAL, 0), F.regexp_extract(html_col, REFRESH, 0))
    found = pages.select(F.col(url_col).alias("source"), F.explode(tags).alias("tag")).where("tag <> ''")
    target = F.regexp_extract("tag", r"(?i)(?:href=[\"']?|\burl=[\"']?)([^\"'\s>]+)", 1)
    found = found.select("source", target.alias("target")).where("target <> ''")
    return found.mapInArrow(_resolved, "source string, target string").where(F.col("target").rlike(ABSOLUTE))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict): the longest rule that fits each distinct ``url``; those without one are not listed."""
    rules = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.expr("substring(rule, instr(rule, '/'))").alias("start"),
        "rule",
        "verdict",
    )
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    each = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    each = each.select("url", "path", F.explode(F.array_distinct(domains)).alias("domain"))
    fits = each.join(rules, "domain").where(F.startswith("path", F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row: its own rule and verdict, or the verdict its aliases give it.

    ``rules`` has (rule, verdict): a host, then a path from its first slash, and ``allow`` or ``block``. ``links`` has
    (source, target) addresses of one page. An address that neither a rule nor an alias decides is
    allowed, as are NULLs and texts without ``://``, whose host and path are empty. Repeated rows are
    judged each; other columns are not read.
    """
    source = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"))
    ends = links.select(F.col("source").alias("url")).union(links.select("target"))
    own = fitting_rules(source.select("url").union(ends).where("url IS NOT NULL").distinct(), rules)
    classes = connected_components(links, "source", "target").withColumnRenamed("node", "url")
    decided = own.join(classes, "url").groupBy("component").agg(F.min("verdict").alias("shared"))  # allow before block
    spread = classes.join(decided, "component").select("url", "shared")
    out = source.join(own, "url", "left").join(spread, "url", "left")
    return out.select(
        F.col("id").alias(id_col),
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"),
    )
