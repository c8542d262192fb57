"""URL filtering by rules, and by trust that spreads over links for hosts that no rule covers.

A rule is a host and the beginning of a path; the longest that fits a URL
decides.  The other URLs are judged by their host.  Hosts are linked by the
hyperlinks on their pages, and to the domain they belong to.  Trust starts at
hosts with allowed pages and follows the links (personalised PageRank);
distrust starts at hosts with blocked pages and follows them backwards, since
who links to bad hosts is suspect.  A host is blocked when its distrust exceeds
its trust by more than a threshold.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
LINK = r"""(?i)\bhref\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/"'?#\s<>]{1,253})"""


def _lower(column):
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def rule_verdicts(pages: DataFrame, rules: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``pages`` (page_id, url) as page_id, host, path, and the rule and verdict that decide, if any."""
    url = F.coalesce("url", F.lit(""))
    parts = pages.select(
        "page_id",
        _lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    parts = scratch.save(parts)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select("verdict", "rule", F.substring_index("rule", "/", 1).alias("suffix"), F.expr("substr(rule, instr(rule, '/'))").alias("start"))
    fitting = parts.select("host").distinct().select("host", F.explode(suffixes).alias("suffix")).join(rules, "suffix")
    by_host = scratch.save(fitting.groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "verdict", "start")).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["start"])))
    return parts.join(by_host, "host", "left").withColumn("best", best).select("page_id", "host", "path", "best.rule", "best.verdict")


def host_scores(edges: DataFrame, seeds: DataFrame, scratch: ScratchTables, tolerance: float = 1e-4, damping: float = 0.85) -> DataFrame:
    """Spread trust and distrust over ``edges`` (source, target) from ``seeds`` (host, trust, distrust).

    Ends when no score changes by more than ``tolerance`` of itself, so hosts
    far from any seed are reached and settled too.
    """
    both = edges.select(F.lit("trust").alias("kind"), "source", "target").union(edges.select(F.lit("distrust"), "target", "source"))
    degrees = both.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    both = scratch.save(both.join(degrees, ["kind", "source"]))
    start = seeds.select("host", F.expr("stack(2, 'trust', double(trust), 'distrust', double(distrust)) as (kind, mass)")).filter("mass > 0")
    total = start.groupBy("kind").agg(F.sum("mass").alias("total"))
    start = scratch.save(start.join(total, "kind").select("kind", "host", (F.col("mass") / F.col("total")).alias("score")))
    scores = start
    unsettled = True
    while unsettled:
        moved = both.join(scores.withColumnRenamed("host", "source"), ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (damping * F.col("score") / F.col("degree")).alias("score"))
        fresh = start.select("kind", "host", ((1 - damping) * F.col("score")).alias("score"))
        parts = moved.union(fresh).withColumn("before", F.lit(0.0)).union(scores.select("kind", "host", F.lit(0.0), "score"))
        settling = scratch.save(parts.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        unsettled = not settling.filter(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty()
        scores = settling.drop("before")
    return scores.groupBy("host").pivot("kind", ["trust", "distrust"]).sum("score").na.fill(0.0)


def judged_urls(pages: DataFrame, rules: DataFrame, scratch: ScratchTables, threshold: float = 0.0) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    A URL that is null or has no ``://`` has an empty host and path.  It is
    allowed, like any host that neither trust nor distrust reaches.  Null pages have no links.
    Repeated rows are judged alike.
    """
    ruled = scratch.save(rule_verdicts(pages, rules, scratch))
    counts = {v: F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)) for v in ("allow", "block")}
    seeds = ruled.filter("host <> ''").groupBy("host").agg(counts["allow"].alias("trust"), counts["block"].alias("distrust"))
    source = _lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    links = pages.select(source.alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
    links = links.select("source", _lower(F.col("target")).alias("target"))
    domain = F.expr("substr(host, instr(host, '.') + 1)")
    parents = seeds.select(F.col("host").alias("source"), domain.alias("target")).filter("target like '%.%'")
    edges = links.union(parents).union(parents.select("target", "source")).filter("source <> target and source <> '' and target <> ''").distinct()
    scores = host_scores(edges, scratch.save(seeds), scratch)
    blocked = scratch.save(scores.filter(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit("block").alias("judged")))
    return ruled.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "judged", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the default rules and the link graph of all pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judged_urls(pages, spark.createDataFrame(RULES, "verdict string, rule string"), ScratchTables(spark, "urls"))
