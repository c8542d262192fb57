"""The review model: landed tables turned into the tables every report is built from.

``ReviewModel`` holds the window-independent tables (current snapshots, the
unified change table, comment events, the catalog).  ``WindowModel`` adds one
report window and derives the selected changes, measures, facts, series and
summaries.  Every attribute is a lazily built DataFrame; building the same
attribute twice returns the same object, so a job that writes several outputs
shares one plan (and Spark reuses its exchanges) instead of re-deriving it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow, gerrit_ts
from patchpulse.operators import extract as X
from patchpulse.operators import groups as G
from patchpulse.operators import measures as M
from patchpulse.operators import selection as S
from patchpulse.operators import series as R
from patchpulse.operators import summaries as U
from patchpulse.sources import catalog as C
from patchpulse.sources import github as GH
from patchpulse.sources.landed import LandedTables
from patchpulse.sources.scratch import ScratchTables, shared_folder
from patchpulse.sources.snapshots import DEFAULT_GERRIT_URL, children_of_current, gerrit_snapshots, github_snapshots

EVENT_COLUMNS = (
    "system",
    "change_key",
    "message_id",
    "message_ts",
    "patch_set",
    "vote",
    "status",
    "outcome",
    "jobs",
    "promotion",
    "retrigger",
)


def shared_dir(spark, name: str) -> str:
    """A fresh folder in the storage that all executors share."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class ReviewModel:
    """Window-independent tables derived from one set of landed tables.

    With ``materialized`` (the default) the snapshots and the comment events are
    written once to the shared checkpoint folder the first time they are
    needed, so every report branch reads them instead of parsing the landed
    pages again.  Without ``comments``, comment texts are skipped by the parser;
    that is for reports that say nothing about CI, promotions or retriggers.
    """

    def __init__(self, tables: LandedTables, base_url: str = DEFAULT_GERRIT_URL, materialized: bool = True, comments: bool = True):
        self.tables = tables
        self.base_url = base_url
        self.materialized = materialized
        self.comments = comments

    @cached_property
    def _scratch(self) -> ScratchTables:
        return ScratchTables(self.spark, "report")

    def stored(self, df: DataFrame) -> DataFrame:
        return self._scratch.save(df) if self.materialized else df

    def release(self) -> None:
        """Delete the tables that were written for this model, once its results are no longer needed."""
        self._scratch.keep()

    @property
    def spark(self):
        return self.tables.spark

    # -- catalog -----------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return C.project_catalog(self.tables.catalog_files)

    @cached_property
    def catalog_pairs(self) -> DataFrame:
        return C.catalogued(self.catalog)

    @cached_property
    def groups(self) -> DataFrame:
        return G.group_projects(self.catalog)

    @cached_property
    def inaccessible(self) -> DataFrame:
        return C.inaccessible_projects(self.catalog, self.tables.fetch_log)

    # -- snapshots ---------------------------------------------------------
    @cached_property
    def gerrit_snapshots(self) -> DataFrame:
        """Current Gerrit snapshots, with what their comments report as ``messages``."""
        read = (lambda m: X.comment_events(m, "gerrit")) if self.comments else None
        return self.stored(gerrit_snapshots(self.tables.gerrit_change_pages, base_url=self.base_url, messages=read))

    @cached_property
    def github_pulls(self) -> DataFrame:
        return self.stored(github_snapshots(self.tables.github_pull_pages))

    @cached_property
    def github_telling_comments(self) -> DataFrame:
        """Comments of readable comment pages that report something, as typed values."""
        return GH.telling_comments(self.tables.github_comment_pages)

    @cached_property
    def github_commit_elements(self) -> DataFrame:
        return GH.commit_elements(self.tables.github_commit_pages)

    # -- unified tables ----------------------------------------------------
    @cached_property
    def changes(self) -> DataFrame:
        """Both systems' current changes.

        The revisions of a GitHub change are its commits, which lie in pages of
        their own.  Its ``revision_count`` is null here; see ``with_commits``.
        """
        columns = ["change_key", "number", "project", "branch", "status", "is_merged", "created_ts", "updated_ts", "merged_ts", "fetch_id"]
        gerrit = self.gerrit_snapshots.select(F.lit("gerrit").alias("system"), *columns, "revision_count")
        github = self.github_pulls.withColumnRenamed("state", "status")
        github = github.select(F.lit("github").alias("system"), *columns, F.lit(None).cast("bigint").alias("revision_count"))
        return S.with_merge_time(gerrit.unionByName(github))

    def with_commits(self, changes: DataFrame) -> DataFrame:
        """``changes`` with the number of distinct commits as the revisions of those on GitHub."""
        commits = self.github_commit_elements.groupBy("fetch_id", "pr_id").agg(F.count_distinct("sha").alias("commits"))
        commits = commits.select(F.lit("github").alias("system"), F.col("pr_id").cast("string").alias("change_key"), "fetch_id", "commits")
        counted = changes.join(commits, ["system", "change_key", "fetch_id"], "left")
        revisions = F.coalesce("revision_count", "commits", F.lit(0)).alias("revision_count")
        return counted.select(*[revisions if c == "revision_count" else c for c in changes.columns])

    @cached_property
    def events(self) -> DataFrame:
        """Comments of current snapshots that are CI runs, promotions or retriggers, as small typed rows."""
        gerrit = self.gerrit_snapshots.select(F.lit("gerrit").alias("system"), "change_key", F.inline("messages")).select(*EVENT_COLUMNS)
        github = children_of_current(self.github_telling_comments, self.github_pulls, "comment_id")
        github = github.withColumn("system", F.lit("github")).withColumn("message_id", F.col("comment_id").cast("string"))
        return self.stored(gerrit.unionByName(github.select(*EVENT_COLUMNS)).select("*", *X.job_totals()))

    @cached_property
    def retriggers(self) -> DataFrame:
        return M.retriggers_per_change(self.events)

    # -- runs with their job text, the only comment text that is shuffled ----
    @cached_property
    def gerrit_run_texts(self) -> DataFrame:
        snaps = gerrit_snapshots(self.tables.gerrit_change_pages, base_url=self.base_url, messages=lambda m: X.comment_runs(m, "gerrit"))
        return snaps.select("change_key", F.inline("messages"))

    @cached_property
    def github_run_texts(self) -> DataFrame:
        runs = GH.telling_comments(self.tables.github_comment_pages, X.comment_runs)
        return children_of_current(runs, self.github_pulls, "comment_id").withColumnRenamed("comment_id", "message_id")

    def window(
        self,
        w: ReportWindow | None = None,
        *,
        branches: Iterable[str] | None = None,
        max_changes: int | None = None,
        projects: Iterable[tuple[str, str]] | None = None,
    ) -> WindowModel:
        return WindowModel(self, w or ReportWindow(), branches=branches, max_changes=max_changes, projects=projects)


class WindowModel:
    """Tables of one report window over a ``ReviewModel``."""

    def __init__(self, model: ReviewModel, w: ReportWindow, *, branches=None, max_changes=None, projects=None):
        self.model = model
        self.w = w
        self.branches = list(branches or [])
        self.max_changes = max_changes
        self.projects = None if projects is None else list(projects)

    @cached_property
    def catalogued_changes(self) -> DataFrame:
        m = self.model
        pairs = m.catalog_pairs if self.projects is None else S.project_pairs(m.spark, self.projects)
        return S.filter_projects(m.changes, pairs)

    @cached_property
    def selected(self) -> DataFrame:
        """Selected changes: catalogued, accessible, on the branches, active in the window, capped."""
        kept = S.filter_branches(self.catalogued_changes, self.branches)
        kept = S.drop_projects(kept, G.excluded_projects(self.model.inaccessible))
        return self.model.stored(S.latest_changes(S.filter_active(kept, self.w), self.max_changes))

    @cached_property
    def counted(self) -> DataFrame:
        """Selected changes with the commits of those on GitHub counted."""
        return self.model.stored(self.model.with_commits(self.selected))

    @cached_property
    def ci(self) -> DataFrame:
        return M.ci_per_change(self.model.events, self.w)

    @cached_property
    def activity(self) -> DataFrame:
        return M.activity_frame(self.counted, self.model.retriggers, self.w)

    @cached_property
    def ci_frame(self) -> DataFrame:
        return M.ci_frame(self.selected, self.ci, self.model.events, self.w)

    @cached_property
    def facts(self) -> DataFrame:
        return self.model.stored(M.project_facts(self.activity, self.ci_frame))

    @cached_property
    def reportable_pairs(self) -> DataFrame:
        return G.reportable_pairs(self.model.catalog, self.selected, self.model.inaccessible)

    @cached_property
    def reportable(self) -> DataFrame:
        return self.model.stored(G.reportable_projects(self.model.groups, self.reportable_pairs))

    @cached_property
    def series(self) -> DataFrame:
        return R.resample_series(self.facts, self.reportable, self.w)

    @cached_property
    def filled(self) -> DataFrame:
        return R.fill_series_gaps(self.series, self.w)

    @cached_property
    def rates(self) -> DataFrame:
        return self.model.stored(R.series_rates(self.filled))

    @cached_property
    def project_summary(self) -> DataFrame:
        return U.project_summary(self.facts, self.reportable)

    @cached_property
    def group_summary(self) -> DataFrame:
        return U.group_summary(self.facts, self.reportable)

    @cached_property
    def group_index(self) -> DataFrame:
        return self.model.stored(G.group_index(self.model.groups, self.reportable))
