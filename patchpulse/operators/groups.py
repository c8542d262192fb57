"""Report groups: membership, reportable members, page order and conflicts.

These tables are bounded by the catalog (a single document), not by the review
history, so joins against them are broadcast by the planner's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.functions.names import ALL_GROUP, group_order, slug
from patchpulse.sources.catalog import catalogued

GROUP = ["group_kind", "group_name"]
MEMBER = ["system", "project"]


def group_projects(catalog: DataFrame) -> DataFrame:
    """Each catalogued project in the All group, its system's group and every team that lists it."""
    entries = catalog.where(F.col("project").isNotNull())
    memberships = F.array(
        F.struct(F.lit("all").alias("group_kind"), F.lit(ALL_GROUP).alias("group_name")),
        F.struct(F.lit("system").alias("group_kind"), F.col("system").alias("group_name")),
        F.struct(F.lit("team").alias("group_kind"), F.col("team").alias("group_name")),
    )
    rows = entries.select(F.inline(memberships), "system", "project")
    return rows.where(F.col("group_name").isNotNull()).distinct()


def excluded_projects(inaccessible: DataFrame) -> DataFrame:
    """(system, project) pairs whose data is dropped: GitHub repositories that refused access."""
    return inaccessible.select(F.lit("github").alias("system"), "project")


def reportable_pairs(catalog: DataFrame, selected: DataFrame, inaccessible: DataFrame) -> DataFrame:
    """Members that get a frame: Gerrit projects with a selected change, accessible GitHub projects."""
    pairs = catalogued(catalog)
    gerrit = pairs.where(F.col("system") == "gerrit").join(
        selected.where(F.col("system") == "gerrit").select(*MEMBER), MEMBER, "left_semi"
    )
    github = pairs.where(F.col("system") == "github").join(excluded_projects(inaccessible), MEMBER, "left_anti")
    return gerrit.unionByName(github)


def reportable_projects(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """The group memberships whose (system, project) is reportable."""
    return groups.join(pairs, MEMBER, "left_semi").select(*GROUP, *MEMBER)


def conflicting_projects(reportable: DataFrame) -> DataFrame:
    """Project names reportable in both systems at once."""
    gerrit = reportable.where(F.col("system") == "gerrit").select("project")
    github = reportable.where(F.col("system") == "github").select("project")
    return gerrit.intersect(github)


def group_index(groups: DataFrame, reportable: DataFrame) -> DataFrame:
    """All groups in page order with file slug, an is-empty flag and a slug-collision flag."""
    names = groups.select(*GROUP).distinct()
    members = reportable.groupBy(*GROUP).agg(F.count("*").alias("members"))
    with_slug = names.join(members, GROUP, "left").withColumn("slug", slug(F.col("group_kind"), F.col("group_name")))
    # The group table has one row per catalog team, so these windows are small.
    page_order = Window.orderBy(group_order(F.col("group_kind")), F.col("group_name"))
    same_slug = Window.partitionBy("slug")
    return with_slug.select(
        *GROUP,
        F.row_number().over(page_order).cast("int").alias("position"),
        "slug",
        F.col("members").isNull().alias("is_empty"),
        (F.count("*").over(same_slug) > 1).alias("slug_collision"),
    )


def numbered_summary(reportable: DataFrame) -> DataFrame:
    """Numbers each group's members from 1 by case-insensitive name, then exact name, then system."""
    order = Window.partitionBy(*GROUP).orderBy(F.lower("project"), F.col("project"), F.col("system"))
    members = reportable.select(*GROUP, *MEMBER).distinct()
    return members.select(*GROUP, *MEMBER, F.row_number().over(order).cast("int").alias("row_no"))
