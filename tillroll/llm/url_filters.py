"""Filtering of crawled pages by dated block lists.

A list changes over time: entries are added, removed and added again. Its history becomes
intervals in which each entry was valid, and every capture is judged by the entries that
were valid when it was fetched, so a crawl can be filtered again later with equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host(url: Column) -> Column:
    """Lower-case host of a URL without user and port; null if there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(authority), F.lit(".")), F.lit(""))


def _path(url: Column) -> Column:
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.when(path == "", F.lit("/")).otherwise(path)


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` of each list's entries from their dated changes.

    ``changes`` has ``list_name``, ``rule`` (a domain, or a domain with a path prefix),
    ``listed`` (true when the change adds the entry, false when it removes it) and
    ``changed_at``. The last change before a time decides; of changes at the same time a
    removal wins. Changes with a null rule, flag or time are ignored. An interval without
    an end has a null ``valid_to``.
    """
    dated = changes.where("rule IS NOT NULL AND listed IS NOT NULL AND changed_at IS NOT NULL")
    # Domains are alike in either case, paths are not.
    rule = F.trim("rule")
    rule = F.concat(F.lower(F.substring_index(rule, "/", 1)), F.regexp_extract(rule, "(?s)(/.*)?$", 0))
    once = dated.groupBy("list_name", rule.alias("rule"), "changed_at").agg(
        F.min("listed").alias("listed")
    )
    later = Window.partitionBy("list_name", "rule").orderBy("changed_at")
    return (
        once.withColumn("valid_to", F.lead("changed_at").over(later)).where("listed")
        .select(
            "list_name", "rule", F.col("changed_at").alias("valid_from"), "valid_to",
            F.substring_index("rule", "/", 1).alias("domain"),
            F.regexp_extract("rule", "(/.*)?$", 0).alias("prefix"),
        )
    )


def judged(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``matched_rule`` and ``matched_list`` to every capture.

    A rule matches its domain and all subdomains, and with a path every path that begins
    with it. Of several valid rules the longest is named, then the first in alphabetical
    order. Captures without a URL, host or fetch time are not blocked. Every row stays,
    repeated ones too; columns of the three names are replaced.
    """
    pages = captures.select(F.col(url).alias("u"), F.col(fetched_at).alias("t")).where("u IS NOT NULL AND t IS NOT NULL")
    rules = validity(changes)
    # Domains are looked up once per host, however many captures it has. Only the pages
    # of listed hosts go on, and a host with very many is split by the join.
    hosts = pages.select(_host(F.col("u")).alias("host")).distinct().where("host IS NOT NULL")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    listed = hosts.select("host", F.explode(parents).alias("domain")).join(rules, "domain")
    found = (
        pages.withColumns({"host": _host(F.col("u")), "path": _path(F.col("u"))})
        .join(listed, "host")
        .where("t >= valid_from AND (valid_to IS NULL OR t < valid_to) AND startswith(path, prefix)")
        .groupBy("u", "t")
        .agg(F.min_by(F.struct("rule", "list_name"), F.struct(-F.length("rule"), "rule", "list_name")).alias("_tillroll_match"))
        .select(F.col("u").alias("_tillroll_u"), F.col("t").alias("_tillroll_t"), "_tillroll_match")
    )
    same = (F.col(url) == F.col("_tillroll_u")) & (F.col(fetched_at) == F.col("_tillroll_t"))
    return (
        captures.join(found, same, "left")
        .withColumns({
            "blocked": F.col("_tillroll_match").isNotNull(),
            "matched_rule": F.col("_tillroll_match.rule"),
            "matched_list": F.col("_tillroll_match.list_name"),
        })
        .drop("_tillroll_u", "_tillroll_t", "_tillroll_match")
    )
