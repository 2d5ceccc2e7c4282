"""URL filter by hand-kept rules and trust that spreads over links between hosts.

Where no rule fits, the page's host decides.  Trust flows from hosts with allowed pages along links,
as personalised PageRank.  Distrust flows from hosts with blocked pages against the links, since a
host that links to bad pages is suspect while one that they link to is not.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.tables import read_table
from crimescope.session import checkpoint_root

FOLLOW, TOLERANCE = 0.85, 1e-3
LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for the pages of a host and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


# The rules in force.
RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_of(url: Column) -> Column:
    """After the first `://` (or a leading `//`) up to `/`, `?`, `#` or the end, A to Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^(?:.*?:)?//([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def _address(url: Column) -> tuple[Column, Column]:
    """Host and path of a full URL; both are empty without `://`."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, whole, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, whole, 2), F.lit(""))


def spread(edges: DataFrame, seeds: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: kind, host and rank.

    `edges` has kind, source, target and share (the part of the source's rank that goes there) and
    `seeds` has kind, host and weight, adding up to 1 for each kind.  Rank without links to follow
    returns to the seeds, which only scales all ranks of a kind.  So hosts collect what reaches them and each round pass
    on what is new, until no host holds back more than `tolerance` of what it has: small seeds reach
    as far as large ones, and hosts that have settled cost nothing.  Ranks too small for a normal double count as none.
    """
    checkpoint_root(edges.sparkSession)
    hosts = seeds.select("kind", "host", F.lit(0.0).alias("rank"), F.col("weight").alias("held"))
    news = (F.col("held") > F.greatest(F.col("rank") * tolerance, F.lit(sys.float_info.min))).alias("news")
    hosts = hosts.select("*", news).checkpoint()
    while not hosts.filter("news").isEmpty():
        passing = hosts.filter("news").select("kind", F.col("host").alias("source"), "held")
        passed = edges.join(passing, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), F.lit(0.0).alias("rank"), (F.col("held") * F.col("share") * follow).alias("held"))
        kept = hosts.select("kind", "host", F.when(F.col("news"), F.col("rank") + F.col("held")).otherwise(F.col("rank")).alias("rank"),
                            F.when(F.col("news"), 0.0).otherwise(F.col("held")).alias("held"))
        hosts = (kept.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("held").alias("held"))
                 .select("*", news).checkpoint())
    whole = hosts.groupBy("kind").agg(F.sum(F.col("rank") + F.col("held")).alias("whole"))
    return hosts.join(F.broadcast(whole), "kind").select(
        "kind", "host", ((F.col("rank") + F.col("held")) / F.col("whole")).alias("rank"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict on each page (page_id, url, html): page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides; `rules` is a list short enough to be one expression.  Else the
    page is blocked if its host has more distrust than trust, both as shares of all there is.  A null
    or malformed url has an empty host and path, which no rule fits and no link reaches; a null html
    has no links.
    """
    host, path = _address(F.col("url"))
    placed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = [((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
            for rule in ordered]
    name = F.coalesce(*[F.when(fit, rule.host + rule.path) for fit, rule in zip(fits, ordered, strict=True)],
                      F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(fit, rule.verdict) for fit, rule in zip(fits, ordered, strict=True)],
                         F.lit(None).cast("string"))
    judged = placed.select("page_id", "host", "path", name.alias("rule"), verdict.alias("verdict"))

    counted = (judged.filter("verdict IS NOT NULL AND host != ''").groupBy("verdict", "host").count().checkpoint())
    totals = {row["verdict"]: row["n"] for row in counted.groupBy("verdict").agg(F.sum("count").alias("n")).collect()}
    total = F.when(F.col("verdict") == "allow", totals.get("allow", 1)).otherwise(totals.get("block", 1))
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = counted.select(kind.alias("kind"), "host", (F.col("count") / total).alias("weight"))

    links = (placed.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
             .select("host", host_of(F.col("link")).alias("target"))
             .filter("host != '' AND target != '' AND host != target").groupBy("host", "target").count())
    both = links.select(F.lit("trust").alias("kind"), F.col("host").alias("source"), "target", "count").union(
        links.select(F.lit("distrust"), "target", "host", "count")).checkpoint()
    leaving = both.groupBy("kind", "source").agg(F.sum("count").alias("leaving"))
    edges = both.join(leaving, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("count") / F.col("leaving")).alias("share")).checkpoint()
    ranks = spread(edges, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judge_corpus_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
