"""Named jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
Parquet tables (``<folder>/<table>.parquet``), plus keyword parameters with the
report defaults, and returns the job's result as a lazy DataFrame.  They are
the command-line-free entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.functions.times import DEFAULT_AS_OF, DEFAULT_RANGES, ReportWindow
from patchpulse.operators import ci_jobs as J
from patchpulse.operators import comment_formats as CF
from patchpulse.operators import extract as X
from patchpulse.operators import flow as FL
from patchpulse.operators import groups as G
from patchpulse.operators import measures as M
from patchpulse.operators import selection as S
from patchpulse.operators import series as R
from patchpulse.operators import summaries as U
from patchpulse.plans import report as P
from patchpulse.plans.model import ReviewModel, WindowModel, shared_dir
from patchpulse.sources import catalog as C
from patchpulse.sources import gerrit as GE
from patchpulse.sources import github as GH
from patchpulse.sources import pages as PG
from patchpulse.sources import responses as RS
from patchpulse.sources import sinks
from patchpulse.sources import snapshots as SN
from patchpulse.sources.landed import PAGE_TABLES, LandedTables
from patchpulse.sources.prune import write_needed_pages

AS_OF = DEFAULT_AS_OF


def model(spark: SparkSession, folder: str, since: datetime | None = None) -> ReviewModel:
    return ReviewModel(LandedTables(spark, folder, since=since))


def window(spark: SparkSession, folder: str, as_of: datetime = AS_OF, range_hours: int = 168, comments: bool = True, **kw) -> WindowModel:
    w = ReportWindow(as_of, range_hours)
    return ReviewModel(LandedTables(spark, folder, since=w.start), comments=comments).window(w, **kw)


def changes_window(spark: SparkSession, folder: str, *args, **kw) -> WindowModel:
    """A window for jobs that need nothing from comments."""
    return window(spark, folder, *args, comments=False, **kw)


def events(spark: SparkSession, folder: str) -> DataFrame:
    """What the comments of all current changes report."""
    return ReviewModel(LandedTables(spark, folder), materialized=False).events


# -- sources ---------------------------------------------------------------
def project_catalog(spark, folder):
    return C.project_catalog(LandedTables(spark, folder).catalog_files)


def gerrit_pages(spark, folder):
    return PG.gerrit_pages(LandedTables(spark, folder).gerrit_change_pages)


def gerrit_changes(spark, folder, base_url: str = SN.DEFAULT_GERRIT_URL):
    return GE.gerrit_changes(LandedTables(spark, folder).gerrit_change_pages, base_url)


def gerrit_revisions(spark, folder, base_url: str = SN.DEFAULT_GERRIT_URL):
    return GE.gerrit_revisions(LandedTables(spark, folder).gerrit_change_pages, base_url)


def gerrit_messages(spark, folder):
    return GE.gerrit_messages(LandedTables(spark, folder).gerrit_change_pages)


def revision_files(spark, folder):
    t = LandedTables(spark, folder)
    return GE.revision_files(t.gerrit_change_pages, t.gerrit_file_bodies)


def github_pull_requests(spark, folder):
    return GH.github_pull_requests(LandedTables(spark, folder).github_pull_pages)


def github_comments(spark, folder):
    t = LandedTables(spark, folder)
    return GH.github_comments(t.github_pull_pages, t.github_comment_pages)


def github_commits(spark, folder):
    t = LandedTables(spark, folder)
    return GH.github_commits(t.github_pull_pages, t.github_commit_pages)


def dedupe_changes(spark, folder):
    t = LandedTables(spark, folder)
    return SN.dedupe_changes(t.gerrit_change_pages, t.github_pull_pages)


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def page_validation(spark, folder, out_dir: str | None = None, tables=PAGE_TABLES):
    """Writes the table of unusable page rows (``quarantine``) and returns it."""
    t = LandedTables(spark, folder)
    out = out_dir or shared_dir(spark, "validation")
    return _saved(PG.page_validation({n: t.table(n) for n in tables}), f"{out}/quarantine")


def ingest_gerrit_pages(spark, folder, base_url: str = SN.DEFAULT_GERRIT_URL, out_dir: str | None = None):
    """Writes ``changes``, ``revisions``, ``messages`` and ``quarantine``, and returns the changes."""
    pages, out = LandedTables(spark, folder).gerrit_change_pages, out_dir or shared_dir(spark, "gerrit")
    GE.gerrit_revisions(pages, base_url).write.mode("overwrite").parquet(f"{out}/revisions")
    GE.gerrit_messages(pages).write.mode("overwrite").parquet(f"{out}/messages")
    page_validation(spark, folder, out, ("gerrit_change_pages",))
    return _saved(GE.ingest_gerrit_pages(pages, base_url), f"{out}/changes")


def ingest_github_pages(spark, folder, out_dir: str | None = None):
    """Writes ``changes``, ``commits``, ``comments``, ``quarantine`` and ``refused`` (listings that gave 404).

    Returns the changes.
    """
    t, out = LandedTables(spark, folder), out_dir or shared_dir(spark, "github")
    GH.github_commits(t.github_pull_pages, t.github_commit_pages).write.mode("overwrite").parquet(f"{out}/commits")
    GH.github_comments(t.github_pull_pages, t.github_comment_pages).write.mode("overwrite").parquet(f"{out}/comments")
    t.github_pull_pages.where("http_status = 404").select("project").distinct().write.mode("overwrite").parquet(f"{out}/refused")
    page_validation(spark, folder, out, PAGE_TABLES[1:])
    return _saved(GH.ingest_github_pages(t.github_pull_pages, t.github_comment_pages, t.github_commit_pages), f"{out}/changes")


def unified_changes(spark, folder):
    t = LandedTables(spark, folder)
    gerrit = GE.ingest_gerrit_pages(t.gerrit_change_pages).select(
        F.lit("gerrit").alias("system"),
        "change_key",
        "number",
        "project",
        "branch",
        "status",
        "is_merged",
        "created_ts",
        "updated_ts",
        "merged_ts",
        "revision_count",
        F.col("message_count").alias("comment_count"),
    )
    github = GH.ingest_github_pages(t.github_pull_pages, t.github_comment_pages, t.github_commit_pages).select(
        F.lit("github").alias("system"),
        "change_key",
        "number",
        "project",
        "branch",
        F.col("state").alias("status"),
        "is_merged",
        "created_ts",
        "updated_ts",
        "merged_ts",
        "revision_count",
        "comment_count",
    )
    return gerrit.unionByName(github)


# -- catalog and groups ----------------------------------------------------
def group_projects(spark, folder):
    return model(spark, folder).groups.select("group_kind", "group_name", "system", "project")


def inaccessible_projects(spark, folder):
    return model(spark, folder).inaccessible


def reportable_projects(spark, folder, **kw):
    return changes_window(spark, folder, **kw).reportable


def conflicting_projects(spark, folder, **kw):
    return G.conflicting_projects(changes_window(spark, folder, **kw).reportable)


def numbered_summary(spark, folder, **kw):
    return G.numbered_summary(changes_window(spark, folder, **kw).reportable)


def group_index(spark, folder, **kw):
    return changes_window(spark, folder, **kw).group_index


# -- selection -------------------------------------------------------------
def filter_projects(spark, folder, projects=None):
    wm = ReviewModel(LandedTables(spark, folder), materialized=False, comments=False).window(projects=projects)
    return wm.catalogued_changes.select("system", "change_key", "project")


def filter_branches(spark, folder, branches=None, projects=None):
    wm = ReviewModel(LandedTables(spark, folder), materialized=False, comments=False).window(projects=projects)
    return S.filter_branches(wm.catalogued_changes, branches).select("system", "change_key", "branch")


def filter_active(spark, folder, as_of: datetime = AS_OF, range_hours: int = 168):
    wm = changes_window(spark, folder, as_of, range_hours)
    return S.filter_active(wm.catalogued_changes, wm.w).select("system", "change_key", "updated_ts")


def latest_changes(spark, folder, as_of: datetime = AS_OF, range_hours: int = 168, max_changes=None):
    wm = changes_window(spark, folder, as_of, range_hours, max_changes=max_changes)
    return wm.selected.select("system", "change_key", "updated_ts")


def change_timeline(spark, folder, **kw):
    wm = changes_window(spark, folder, **kw)
    t = wm.model.tables
    msgs = GE.gerrit_messages(t.gerrit_change_pages, text=False)
    revs = GE.gerrit_revisions(t.gerrit_change_pages)
    comments = GH.github_comments(t.github_pull_pages, t.github_comment_pages, text=False)
    return S.change_timeline(wm.selected, msgs, revs, comments)


# -- comment extraction ----------------------------------------------------
RUN_COLUMNS = ("change_key", "message_id", "message_ts", "patch_set", "vote", "status", "jobs_text")


def gerrit_ci_runs(spark, folder):
    return ReviewModel(LandedTables(spark, folder), materialized=False).gerrit_run_texts.select(*RUN_COLUMNS)


def github_ci_runs(spark, folder):
    return ReviewModel(LandedTables(spark, folder), materialized=False).github_run_texts.select(*RUN_COLUMNS)


def ci_run_outcomes(spark, folder):
    return X.ci_run_outcomes(events(spark, folder))


def ci_jobs_jenkins(spark, folder):
    return X.ci_jobs_jenkins(events(spark, folder))


def ci_jobs_log_url(spark, folder):
    return X.ci_jobs_log_url(events(spark, folder))


def ci_jobs(spark, folder):
    return X.ci_jobs(events(spark, folder))


def malformed_ci_jobs(spark, folder, strict: bool = False):
    return X.malformed_ci_jobs(events(spark, folder), strict)


def promotion_events(spark, folder):
    return X.promotion_events(events(spark, folder))


def retrigger_comments(spark, folder):
    return X.retrigger_comments(events(spark, folder))


def ci_comment_formats(spark, folder):
    """Over all comments of current changes, of any project and date."""
    t = LandedTables(spark, folder)
    gerrit = SN.gerrit_snapshots(t.gerrit_change_pages, messages=lambda m: CF.unread_formats(m, "gerrit")).select(F.inline("messages"))
    github = SN.children_of_current(GH.telling_comments(t.github_comment_pages, CF.unread_formats), SN.github_snapshots(t.github_pull_pages), "comment_id")
    columns = ["message_ts", "is_run", "formats"]
    return CF.comment_formats(gerrit.select(F.lit("gerrit").alias("system"), *columns).union(github.select(F.lit("github"), *columns)))


# -- single CI jobs ---------------------------------------------------------
def ci_job_report(spark, folder, max_minutes: float = 15, **kw):
    wm = window(spark, folder, **kw)
    return J.job_report(wm.selected, wm.model.events, wm.reportable, wm.w, max_minutes)


def _catalogued_gerrit(spark, folder, since: datetime | None, messages, revisions: bool = False) -> DataFrame:
    """Current snapshots of catalogued Gerrit projects."""
    t = LandedTables(spark, folder, since=since)
    snaps = SN.gerrit_snapshots(t.gerrit_change_pages, messages=messages, revisions=revisions).withColumn("system", F.lit("gerrit"))
    return S.filter_projects(snaps, C.catalogued(C.project_catalog(t.catalog_files)))


def flaky_ci_jobs(spark, folder):
    snaps = _catalogued_gerrit(spark, folder, None, lambda m: X.comment_events(m, "gerrit"))
    return J.flaky_jobs(snaps.select("project", "change_key", F.inline("messages")))


def ci_feedback_times(spark, folder, as_of: datetime = AS_OF, range_hours: int = 168):
    w = ReportWindow(as_of, range_hours)

    def run_times(messages):
        return F.transform(X.comment_runs(messages, "gerrit"), lambda r: F.struct(r["patch_set"].alias("patch_set"), r["message_ts"].alias("message_ts")))

    snaps = S.filter_active(_catalogued_gerrit(spark, folder, w.start, run_times, revisions=True), w)
    return J.feedback_times(snaps.select("project", F.col("messages").alias("runs"), GE.patch_sets().alias("patch_sets")), w)


# -- flow of changes ---------------------------------------------------------
def delivery_metrics(spark, folder, as_of: datetime = AS_OF, range_hours: int = 2160):
    wm = window(spark, folder, as_of, range_hours)
    return FL.delivery_metrics(wm.selected, wm.model.events, wm.reportable, wm.w)


def ci_utilisation(spark, folder, daily_ci_hours: float = 504, **kw):
    wm = window(spark, folder, **kw)
    return FL.ci_utilisation(wm.selected, wm.model.events, wm.reportable, wm.w, daily_ci_hours)


def open_change_backlog(spark, folder):
    t = LandedTables(spark, folder)
    catalog = C.project_catalog(t.catalog_files)
    copies = S.filter_projects(SN.copies_by_run(t.gerrit_change_pages, t.github_pull_pages), C.catalogued(catalog))
    copies = S.drop_projects(copies, G.excluded_projects(C.inaccessible_projects(catalog, t.fetch_log)))
    return FL.open_change_backlog(copies, t.fetch_log.select("system", "run_ts"))


def review_response_times(spark, folder, gerrit_bots=RS.GERRIT_BOTS, github_bots: str = RS.GITHUB_BOTS, **kw):
    """Comments by the accounts ``gerrit_bots``, and by logins that match the pattern ``github_bots``, are no responses."""
    wm = changes_window(spark, folder, **kw)
    t = wm.model.tables
    gerrit = RS.gerrit_first_responses(t.gerrit_change_pages, gerrit_bots).withColumn("system", F.lit("gerrit"))
    github = RS.github_first_responses(t.github_pull_pages, t.github_comment_pages, github_bots).withColumn("system", F.lit("github"))
    return FL.review_response_times(wm.selected, gerrit.unionByName(github), wm.reportable, wm.w)


def prune_landed_pages(spark, folder, out_dir: str | None = None):
    """Writes the page rows that current snapshots need, leaves the landed tables as they are, and returns the keys."""
    return write_needed_pages(LandedTables(spark, folder), out_dir or shared_dir(spark, "pruned"))


# -- measures and frames ---------------------------------------------------
def changes_created(spark, folder, **kw):
    wm = changes_window(spark, folder, **kw)
    return M.changes_created(wm.selected, wm.w)


def changes_updated(spark, folder, **kw):
    return M.changes_updated(changes_window(spark, folder, **kw).selected)


def changes_merged(spark, folder, **kw):
    wm = changes_window(spark, folder, **kw)
    return M.changes_merged(wm.selected, wm.w)


def merge_revisions(spark, folder, **kw):
    wm = changes_window(spark, folder, **kw)
    return M.merge_revisions(wm.counted, wm.w)


def merge_lifespans(spark, folder, **kw):
    wm = changes_window(spark, folder, **kw)
    return M.merge_lifespans(wm.selected, wm.w)


def retrigger_counts(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return M.retrigger_counts(wm.selected, wm.model.retriggers, wm.w)


def ci_run_counts(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return M.ci_run_counts(wm.selected, wm.ci)


def ci_total_time(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return M.ci_total_time(wm.selected, wm.ci)


def ci_longest_job(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return M.ci_longest_job(wm.selected, wm.ci)


def promotion_counts(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return M.promotion_counts(wm.selected, wm.model.events, wm.w)


def activity_frame(spark, folder, **kw):
    return window(spark, folder, **kw).activity


def ci_frame(spark, folder, **kw):
    return window(spark, folder, **kw).ci_frame


def project_facts(spark, folder, **kw):
    return window(spark, folder, **kw).facts


# -- series, summaries and trends -----------------------------------------
def resample_series(spark, folder, **kw):
    return window(spark, folder, **kw).series


def fill_series_gaps(spark, folder, **kw):
    return window(spark, folder, **kw).filled


def series_rates(spark, folder, **kw):
    return window(spark, folder, **kw).rates


def project_summary(spark, folder, **kw):
    return window(spark, folder, **kw).project_summary


def group_summary(spark, folder, **kw):
    return window(spark, folder, **kw).group_summary


def merge_means(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return U.merge_means(wm.counted, wm.model.retriggers, wm.reportable, wm.w)


def change_counts(spark, folder, max_changes=None, **kw):
    return U.change_counts(changes_window(spark, folder, max_changes=max_changes, **kw).selected)


def throughput_trend(spark, folder, **kw):
    return R.throughput_trend(window(spark, folder, **kw).rates)


def ci_status_trend(spark, folder, **kw):
    return R.ci_status_trend(window(spark, folder, **kw).rates)


def ci_capacity_trend(spark, folder, daily_ci_hours: float = 504, **kw):
    wm = window(spark, folder, **kw)
    return R.ci_capacity_trend(wm.rates, wm.w, daily_ci_hours)


def ci_job_time_trend(spark, folder, max_minutes: float = 15, **kw):
    return R.ci_job_time_trend(window(spark, folder, **kw).rates, max_minutes)


def team_daily_ci_success(spark, folder, as_of: datetime = AS_OF):
    return R.team_ci_success(window(spark, folder, as_of, 168).rates)


def series_json(spark, folder, **kw):
    wm = window(spark, folder, **kw)
    return sinks.series_json(wm.rates, wm.group_index)


def series_json_schema(spark, folder, **kw):
    return sinks.declared_fields(series_json(spark, folder, **kw))


# -- whole reports: each writes to ``out_dir``, or to a new shared folder ----
def window_report(spark, folder, as_of: datetime = AS_OF, range_hours: int = 168, out_dir: str | None = None, **kw):
    pages = model(spark, folder, ReportWindow(as_of, range_hours).start)
    return P.window_report(pages, as_of, range_hours, out_dir=out_dir or shared_dir(spark, "reports"), **kw)


def json_report(spark, folder, out_dir: str | None = None, **kw):
    """Writes ``<range_label>/<slug>.json`` and the table ``skipped``, and returns every document."""
    wm, out = window(spark, folder, **kw), out_dir or shared_dir(spark, "documents")
    P.write_json_report(wm, out).write.mode("overwrite").parquet(f"{out}/{wm.w.label}/skipped")
    return P.json_report(wm)


def multi_range_report(spark, folder, as_of: datetime = AS_OF, ranges=DEFAULT_RANGES, out_dir: str | None = None):
    pages = model(spark, folder, ReportWindow(as_of, max(ranges)).start)
    return P.multi_range_report(pages, as_of, ranges, out_dir or shared_dir(spark, "reports"))


def write_reports(spark, folder, out_dir: str | None = None, **kw):
    """Writes the window's report tables and returns the manifest."""
    return P.write_reports(window(spark, folder, **kw), out_dir or shared_dir(spark, "reports"))


def write_reports_empty_groups(spark, folder, out_dir: str | None = None, **kw):
    """Writes the window's report tables, and a message for each group without projects; returns the list of pages."""
    return P.write_pages(window(spark, folder, **kw), out_dir or shared_dir(spark, "reports"))
