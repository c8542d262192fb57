"""The landed pages that current snapshots still need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from patchpulse.sources.landed import LandedTables
from patchpulse.sources.pages import exploded
from patchpulse.sources.snapshots import gerrit_snapshots, github_snapshots

PAGE, CHILD_PAGE = ["fetch_id", "page", "attempt"], ["fetch_id", "pr_id", "page", "attempt"]


def needed_pages(tables: LandedTables) -> dict[str, DataFrame]:
    """The keys of the needed rows of each page table.

    A page of changes is needed if a current snapshot comes from it.  A page of
    comments or commits is needed if it has any, and belongs to the fetch of its
    pull request's current snapshot.
    """
    pulls = github_snapshots(tables.github_pull_pages)
    fetches = pulls.select("fetch_id", "pr_id")

    def children(pages: DataFrame) -> DataFrame:
        filled = exploded(pages, ArrayType(StringType()), guarded=False).select(*CHILD_PAGE).distinct()
        return filled.join(fetches, ["fetch_id", "pr_id"], "left_semi")

    return {
        "gerrit_change_pages": gerrit_snapshots(tables.gerrit_change_pages).select(*PAGE).distinct(),
        "github_pull_pages": pulls.select(*PAGE).distinct(),
        "github_comment_pages": children(tables.github_comment_pages),
        "github_commit_pages": children(tables.github_commit_pages),
    }


def write_needed_pages(tables: LandedTables, out_dir: str) -> DataFrame:
    """Write the needed rows of each page table, whole and once each, to ``<out_dir>/<table>.parquet``; returns their keys."""
    found = []
    for name, needed in needed_pages(tables).items():
        pages, path = tables.table(name), f"{out_dir}/{name}.parquet"
        readable = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
        readable.join(needed, needed.columns, "left_semi").select(*pages.columns).dropDuplicates(needed.columns).write.mode("overwrite").parquet(path)
        written = pages.sparkSession.read.parquet(path)
        pr_id = F.col("pr_id") if "pr_id" in needed.columns else F.lit(None).cast("bigint")
        found.append(written.select(F.lit(name).alias("source"), "fetch_id", pr_id.alias("pr_id"), "page", "attempt"))
    return found[0].union(found[1]).union(found[2]).union(found[3])
