"""Summary figures per project and per group, true merge means and change counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow, seconds_between
from patchpulse.operators.measures import merged_in_window

GROUP = ["group_kind", "group_name"]
MEMBER = ["system", "project"]

SUMMARY_SUMS = ("created", "updated", "merged", "promotion_success", "promotion_failure", "recheck", "reverify")
SUMMARY_COLUMNS = (
    "created",
    "updated",
    "merged",
    "promotion_success",
    "promotion_failure",
    "pct_promotion_success",
    "mean_revisions",
    "ci_total_time_min",
    "ci_longest_time_min",
    "pct_ci_success",
    "pct_ci_failure",
    "mean_lifespan_hours",
    "mean_recheck",
    "mean_reverify",
    "recheck",
    "reverify",
)


def _project_totals(facts: DataFrame) -> DataFrame:
    """Additive totals per member: sums, the maximum and the fact row count."""
    return facts.groupBy(*MEMBER).agg(
        *[F.sum(m).alias(m) for m in SUMMARY_SUMS],
        F.sum("ci_success").alias("ci_success"),
        F.sum("ci_failure").alias("ci_failure"),
        F.sum("ci_total_time_sec").alias("ci_total_time_sec"),
        F.max("ci_longest_time_sec").alias("ci_longest_time_sec"),
        F.sum("revisions").alias("revisions_sum"),
        F.sum("lifespan_sec").alias("lifespan_sum"),
        F.count("*").alias("rows"),
    )


def _pct(part: str, other: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(part) * 100.0, F.col(part) + F.col(other)), F.lit(0.0))


def _mean(total: str) -> F.Column:
    return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col("rows")), F.lit(0.0))


def _figures(totals: DataFrame, keys) -> DataFrame:
    zero = totals.fillna(0)
    return zero.select(
        *keys,
        *[F.col(m).cast("bigint").alias(m) for m in ("created", "updated", "merged", "promotion_success", "promotion_failure")],
        _pct("promotion_success", "promotion_failure").alias("pct_promotion_success"),
        _mean("revisions_sum").alias("mean_revisions"),
        (F.col("ci_total_time_sec") / 60.0).alias("ci_total_time_min"),
        (F.col("ci_longest_time_sec") / 60.0).alias("ci_longest_time_min"),
        _pct("ci_success", "ci_failure").alias("pct_ci_success"),
        _pct("ci_failure", "ci_success").alias("pct_ci_failure"),
        (_mean("lifespan_sum") / 3600.0).alias("mean_lifespan_hours"),
        _mean("recheck").alias("mean_recheck"),
        _mean("reverify").alias("mean_reverify"),
        F.col("recheck").cast("bigint").alias("recheck"),
        F.col("reverify").cast("bigint").alias("reverify"),
    )


def project_summary(facts: DataFrame, reportable: DataFrame) -> DataFrame:
    """The sixteen figures per reportable project over all its fact rows; no facts give zeros."""
    members = reportable.select(*MEMBER).distinct()
    return _figures(members.join(_project_totals(facts), MEMBER, "left"), MEMBER)


def group_summary(facts: DataFrame, reportable: DataFrame) -> DataFrame:
    """The sixteen figures of each group, pooled over its members' fact rows."""
    totals = reportable.select(*GROUP, *MEMBER).distinct().join(_project_totals(facts), MEMBER, "left").fillna(0)
    pooled = totals.groupBy(*GROUP).agg(
        *[F.sum(m).alias(m) for m in SUMMARY_SUMS],
        F.sum("ci_success").alias("ci_success"),
        F.sum("ci_failure").alias("ci_failure"),
        F.sum("ci_total_time_sec").alias("ci_total_time_sec"),
        F.max("ci_longest_time_sec").alias("ci_longest_time_sec"),
        F.sum("revisions_sum").alias("revisions_sum"),
        F.sum("lifespan_sum").alias("lifespan_sum"),
        F.sum("rows").alias("rows"),
    )
    return _figures(pooled, GROUP)


def merge_means(selected: DataFrame, retriggers: DataFrame, reportable: DataFrame, w: ReportWindow) -> DataFrame:
    """Per reportable project, the means per change merged in window (each change counted once)."""
    merged = merged_in_window(selected, w).join(retriggers, ["system", "change_key"], "left")
    per_project = merged.groupBy(*MEMBER).agg(
        F.count("*").alias("merged_changes"),
        F.avg("revision_count").alias("mean_revisions"),
        (F.avg(seconds_between(F.col("merge_ts"), F.col("created_ts"))) / 3600.0).alias("mean_lifespan_hours"),
        F.avg(F.coalesce("recheck", F.lit(0))).alias("mean_recheck"),
        F.avg(F.coalesce("reverify", F.lit(0))).alias("mean_reverify"),
    )
    members = reportable.select(*MEMBER).distinct()
    return members.join(per_project, MEMBER, "left").select(
        *MEMBER,
        F.coalesce("merged_changes", F.lit(0)).cast("bigint").alias("merged_changes"),
        *[
            F.coalesce(c, F.lit(0.0)).cast("double").alias(c)
            for c in ("mean_revisions", "mean_lifespan_hours", "mean_recheck", "mean_reverify")
        ],
    )


def change_counts(selected: DataFrame) -> DataFrame:
    """Selected changes per project, per system and overall; the overall row always exists."""
    keyed = selected.select("system", "change_key", "project")
    per_project = keyed.groupBy("system", "project").agg(F.count_distinct("change_key").alias("changes"))
    per_project = per_project.select(F.lit("project").alias("level"), "system", "project", "changes")
    per_system = per_project.groupBy("system").agg(F.sum("changes").alias("changes")).select(
        F.lit("system").alias("level"), "system", F.lit(None).cast("string").alias("project"), "changes"
    )
    overall = keyed.agg(F.count_distinct("system", "change_key").alias("changes")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("system"),
        F.lit(None).cast("string").alias("project"),
        "changes",
    )
    return per_project.unionByName(per_system).unionByName(overall).select(
        "level", "system", "project", F.col("changes").cast("bigint").alias("changes")
    )
