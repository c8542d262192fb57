"""Choosing the changes a report covers.

``changes`` is the unified change table (both systems, one row per current
snapshot).  The catalog side of every join here is catalog-sized, so the
planner broadcasts it; the filters on ``updated_ts`` are plain predicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow

KEY = ["system", "change_key"]
MEMBER = ["system", "project"]


def filter_projects(changes: DataFrame, catalog_pairs: DataFrame | None) -> DataFrame:
    """Keeps changes whose project is catalogued for the same system; ``None`` keeps every change."""
    if catalog_pairs is None:
        return changes
    return changes.join(catalog_pairs.select(*MEMBER), MEMBER, "left_semi")


def project_pairs(spark, projects: Iterable[tuple[str, str]]) -> DataFrame | None:
    """A (system, project) table from an explicit list; an empty list means no project filter."""
    rows = list(projects)
    if not rows:
        return None
    return spark.createDataFrame(rows, "system string, project string")


def filter_branches(changes: DataFrame, branches: Iterable[str] | None) -> DataFrame:
    """Keeps changes whose target branch is exactly one of ``branches``; empty keeps all."""
    names = list(branches or [])
    if not names:
        return changes
    return changes.where(F.col("branch").isin(names))


def filter_active(changes: DataFrame, w: ReportWindow) -> DataFrame:
    """Keeps changes updated at or after the window start (no upper bound)."""
    return changes.where(F.col("updated_ts") >= w.start_col())


def drop_projects(changes: DataFrame, excluded: DataFrame) -> DataFrame:
    return changes.join(excluded.select(*MEMBER), MEMBER, "left_anti")


def latest_changes(changes: DataFrame, max_changes: int | None) -> DataFrame:
    """Caps Gerrit changes at the ``max_changes`` most recently updated; GitHub is never capped.

    Ties are broken by the smaller change key.  ``None`` or 0 means no cap.  The
    cap is a top-k (each task keeps its best ``max_changes``), not a full sort.
    """
    if not max_changes:
        return changes
    gerrit = changes.where(F.col("system") == "gerrit").orderBy(F.desc("updated_ts"), F.asc("change_key")).limit(
        int(max_changes)
    )
    return gerrit.unionByName(changes.where(F.col("system") != "gerrit"))


def with_merge_time(changes: DataFrame) -> DataFrame:
    """``merge_ts``: the merge time of a merged change (Gerrit needs status MERGED and a submit time)."""
    return changes.withColumn("merge_ts", F.when(F.col("is_merged"), F.col("merged_ts")))


def change_timeline(
    selected: DataFrame, gerrit_messages: DataFrame, gerrit_revisions: DataFrame, github_comments: DataFrame
) -> DataFrame:
    """Every comment of a selected change with its change, revision and place in review order.

    Gerrit comments are ordered by revision number then arrival, GitHub ones by
    position.  A comment naming a revision the change does not list keeps a
    null revision time.
    """
    revs = gerrit_revisions.select(
        "change_key", "revision_number", F.col("created_ts").alias("revision_created_ts")
    ).dropDuplicates(["change_key", "revision_number"])
    gerrit = gerrit_messages.join(revs, ["change_key", "revision_number"], "left").select(
        F.lit("gerrit").alias("system"),
        "change_key",
        F.col("message_id").cast("string").alias("message_id"),
        "message_ts",
        "revision_number",
        "revision_created_ts",
        F.struct(F.col("revision_number"), F.col("position")).alias("order"),
    )
    github = github_comments.select(
        F.lit("github").alias("system"),
        "change_key",
        F.col("comment_id").cast("string").alias("message_id"),
        "message_ts",
        F.lit(None).cast("int").alias("revision_number"),
        F.lit(None).cast("timestamp").alias("revision_created_ts"),
        F.struct(F.lit(None).cast("int").alias("revision_number"), F.col("position")).alias("order"),
    )
    comments = gerrit.unionByName(github).join(selected.select(*KEY, "project"), KEY, "inner")
    # Numbering is per change; one change's comments are one small partition.
    per_change = Window.partitionBy(*KEY).orderBy(F.col("order"), F.col("message_id"))
    return comments.select(
        "system",
        "change_key",
        "project",
        "message_id",
        "message_ts",
        "revision_number",
        "revision_created_ts",
        F.row_number().over(per_change).cast("int").alias("seq"),
    )
