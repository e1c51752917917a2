"""URL filtering: path rules, and for other urls a verdict on the host from the links between hosts.

Trust spreads along links from every host with pages that a rule allows; distrust spreads against the links
from every host with pages that a rule blocks, to whoever links to them.  Both are personalised PageRanks that
start with the share of such pages.  A host is blocked if more distrust than trust reaches it, unless that
distrust comes from hosts with few blocked pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from buildledger.llm.common import prepare

DAMPING = 0.85
# Rounds until what is still under way is below this share.
TOLERANCE = 0.01
ROUNDS_A_CHECKPOINT = 5
# Up to this share of blocked pages a host has few of them.
FEW_BLOCKED = 0.25


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (``rule``, ``verdict``), else null.

    A rule is a host, a path prefix and a verdict.  It fits the host and all its subdomains.  The list is
    part of the plan, so it is meant for rules that people write.
    """
    fits = lambda rule: ((host == rule.partition("/")[0]) | host.endswith("." + rule.partition("/")[0])) & path.startswith("/" + rule.partition("/")[2])
    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
             for rule, verdict in sorted(rules, key=lambda r: -len(r[0]))]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: how many pages of one host name another.

    Besides absolute links, a host is tied to the host above it (``blog.a.example`` to ``a.example``) if
    the table has pages of both, since the same people answer for them.
    """
    own = pages.select(host_of(F.col("url")).alias("source"), "html")
    named = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*(https?://[^\s"'>]+)"""), F.lit(1)))
    links = (own.select("source", F.explode(named).alias("url")).select("source", host_of(F.col("url")).alias("target"))
             .groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    hosts = own.select("source").distinct()
    above = hosts.select("source", F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1).alias("target")).join(
        hosts.select(F.col("source").alias("target")), "target", "left_semi").select("source", "target", F.lit(1.0).alias("weight"))
    ties = above.union(above.select("target", "source", "weight"))
    return links.union(ties).where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for every host that some trust or distrust reaches.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, on any scale, which the result keeps.  Both kinds run in one pass
    over edges that carry a share of their start's rank: along the links for trust, against them for distrust.
    """
    edges = links.select("source", "target", "weight", F.lit(True).alias("good")).union(
        links.select("target", "source", "weight", F.lit(False)))
    out = edges.groupBy("source", "good").agg(F.sum("weight").alias("total"))
    edges = edges.join(out, ["source", "good"]).select("source", "target", "good", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit(True), "trust", F.lit(False), "distrust")).alias("good", "rank")).where("rank > 0").checkpoint()
    ranks = start
    for step in range(1, math.ceil(math.log(TOLERANCE) / math.log(DAMPING)) + 1):
        moved = (ranks.withColumnRenamed("host", "source").join(edges, ["source", "good"])
                 .select(F.col("target").alias("host"), "good", (DAMPING * F.col("rank") * F.col("share")).alias("rank")))
        ranks = moved.union(start.select("host", "good", (1 - DAMPING) * F.col("rank"))).groupBy("host", "good").agg(F.sum("rank").alias("rank"))
        if step % ROUNDS_A_CHECKPOINT == 0:
            ranks = ranks.checkpoint()
    return ranks.groupBy("host").agg(F.sum(F.when(F.col("good"), F.col("rank")).otherwise(0.0)).alias("trust"),
                                     F.sum(F.when(~F.col("good"), F.col("rank")).otherwise(0.0)).alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], margin: float = 1.0, few_blocked: float = FEW_BLOCKED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    A rule that fits decides.  Other pages are blocked if their host's distrust exceeds ``margin`` times its
    trust and the hosts it comes from have more than ``few_blocked`` of their pages blocked, on average by how
    much of each reaches the host.  They are allowed otherwise, as are urls that are missing or have no ``://``.
    Repeated rows are kept.
    """
    prepare(pages.sparkSession)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.groupBy("host").agg(*((F.count_if(F.col("_rule.verdict") == v) / F.count(F.lit(1))).alias(n)
                                         for v, n in (("allow", "trust"), ("block", "distrust")))).checkpoint()
    links = host_links(pages).checkpoint()
    # What would reach each host if the hosts that distrust comes from had all their pages blocked.
    utmost = spread(links, seeds.where("distrust > 0").select("host", F.lit(0.0).alias("trust"), F.lit(1.0).alias("distrust")))
    ranks = spread(links, seeds).join(utmost.select("host", F.col("distrust").alias("utmost")), "host", "left").checkpoint()
    blocked = (F.col("distrust") > margin * F.col("trust")) & (F.col("distrust") > few_blocked * F.col("utmost"))
    verdict = F.when(blocked, "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
