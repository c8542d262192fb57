"""Whole report jobs: one window, several ranges, JSON documents and written report tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import DEFAULT_AS_OF, DEFAULT_RANGES, ReportWindow
from patchpulse.operators import extract as X
from patchpulse.operators import groups as G
from patchpulse.operators import series as RS
from patchpulse.operators import summaries as U
from patchpulse.plans.model import ReviewModel, WindowModel
from patchpulse.sources import sinks

GROUP = ["group_kind", "group_name"]
T, R = TypeVar("T"), TypeVar("R")


def with_range(df: DataFrame, w: ReportWindow) -> DataFrame:
    return df.select(
        F.lit(int(w.range_hours)).alias("range_hours"), F.lit(w.label).alias("range_label"), *df.columns
    )


def report_tables(wm: WindowModel) -> dict[str, DataFrame]:
    """Every table of one window's report, keyed by output name."""
    m = wm.model
    return {
        "series": wm.rates,
        "project_summary": wm.project_summary,
        "group_summary": wm.group_summary,
        "numbered_summary": G.numbered_summary(wm.reportable),
        "merge_means": U.merge_means(wm.counted, m.retriggers, wm.reportable, wm.w),
        "change_counts": U.change_counts(wm.selected),
        "inaccessible_projects": m.inaccessible,
        "conflicting_projects": G.conflicting_projects(wm.reportable),
        "group_index": wm.group_index,
        "throughput_trend": RS.throughput_trend(wm.rates),
        "ci_status_trend": RS.ci_status_trend(wm.rates),
        "ci_capacity_trend": RS.ci_capacity_trend(wm.rates, wm.w),
        "ci_job_time_trend": RS.ci_job_time_trend(wm.rates),
        "malformed_ci_jobs": X.malformed_ci_jobs(m.events),
    }


def _per_group(df: DataFrame, wm: WindowModel, groups: DataFrame) -> DataFrame:
    """Attach each group's slug; project-level tables are fanned out to the groups holding them."""
    if "group_kind" not in df.columns:
        df = df.join(wm.reportable.select(*GROUP, "system", "project"), ["system", "project"])
    return df.join(groups.select(*GROUP, "slug"), GROUP)


GROUP_TABLES = (
    "series",
    "project_summary",
    "group_summary",
    "numbered_summary",
    "throughput_trend",
    "ci_status_trend",
    "ci_capacity_trend",
    "ci_job_time_trend",
)
RANGE_TABLES = ("group_index", "change_counts", "inaccessible_projects", "conflicting_projects", "malformed_ci_jobs", "merge_means")


def write_reports(wm: WindowModel, out_dir: str, fmt: str = "parquet", threads: int = 8) -> DataFrame:
    """Write one window's report tables under ``out_dir`` and return the manifest of groups written.

    Group tables are partitioned by range label and group slug; range-wide
    tables by range label.  Only this range is replaced.  Teams with nothing to
    report, and team groups whose slug collides with another group's are neither written nor
    listed; the group index keeps them, flagged.  Up to ``threads`` tables are
    written at the same time; each one that is planned takes memory of the driver.
    """
    groups = wm.model.stored(written_groups(wm))
    tables = report_tables(wm)

    def write(name: str) -> None:
        by_slug = name in GROUP_TABLES
        table = _per_group(tables[name], wm, groups) if by_slug else tables[name]
        sinks.write_range(table.withColumn("range_hours", F.lit(int(wm.w.range_hours))), f"{out_dir}/{name}", wm.w.label, by_slug, fmt)

    at_once(write, GROUP_TABLES + RANGE_TABLES, threads)
    return manifest(wm, groups)


def at_once(job: Callable[[T], R], inputs: Iterable[T], threads: int = 8) -> list[R]:
    """Run a job for each input from threads of its own.

    Report tables are small, so one after the other they would mostly wait for
    the scheduler.
    """
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(job, inputs))


EMPTY_GROUP = "No projects in this group"


def write_pages(wm: WindowModel, out_dir: str) -> DataFrame:
    """Write the report so that every group has a page, and return the list of pages.

    The page of a group without projects is the table ``message``.  Each table
    is replaced for the whole range, so a group that has become empty keeps
    nothing but its message, and one that is no longer empty loses it.  Team
    groups whose slug collides with another's are refused; the group index
    flags them.
    """
    series = write_reports(wm, out_dir).select(*GROUP, "series_rows")
    pages = sinks.writable_groups(wm.group_index).join(series, GROUP, "left").select(
        F.lit(wm.w.label).alias("range_label"),
        *GROUP,
        "slug",
        "is_empty",
        F.coalesce("series_rows", F.lit(0)).cast("bigint").alias("series_rows"),
        F.when(F.col("is_empty"), F.lit(EMPTY_GROUP)).alias("message"),
    )
    pages = wm.model.stored(pages)
    messages = pages.where("is_empty").select(*GROUP, "slug", "message")
    sinks.write_range(messages, f"{out_dir}/message", wm.w.label, by_slug=True)
    return pages


def written_groups(wm: WindowModel) -> DataFrame:
    """The groups that get report tables: All, the systems, and teams with a summary and a slug of their own."""
    groups = sinks.writable_groups(wm.group_index)
    teams = groups.where("group_kind = 'team'").join(wm.group_summary.select(*GROUP), GROUP, "left_semi")
    return groups.where("group_kind <> 'team'").unionByName(teams)


def manifest(wm: WindowModel, groups: DataFrame) -> DataFrame:
    """One row per group a report writes: range label, group, slug and its number of series rows."""
    rows = wm.rates.groupBy(*GROUP).agg(F.count("*").alias("series_rows"))
    return groups.join(rows, GROUP, "left").select(
        F.lit(wm.w.label).alias("range_label"),
        *GROUP,
        "slug",
        F.coalesce("series_rows", F.lit(0)).cast("bigint").alias("series_rows"),
    )


def window_report(
    model: ReviewModel,
    as_of: datetime = DEFAULT_AS_OF,
    range_hours: int = 168,
    *,
    branches: Iterable[str] | None = None,
    max_changes: int | None = None,
    projects: Iterable[tuple[str, str]] | None = None,
    out_dir: str | None = None,
    report_format: str = "parquet",
    strict: bool = False,
) -> DataFrame:
    """The report job for one trailing window; returns the regular series of every group.

    With ``out_dir`` every report table is written there (see
    ``write_reports``); with ``report_format='json'`` the series are written
    as one JSON document per group instead.  ``strict`` fails the job on
    malformed CI job lines and on projects reportable in both systems.
    """
    wm = model.window(ReportWindow(as_of, range_hours), branches=branches, max_changes=max_changes, projects=projects)
    if strict:
        check_strict(wm)
    if out_dir is not None:
        if report_format == "json":
            write_json_report(wm, out_dir)
        else:
            write_reports(wm, out_dir, fmt=report_format)
    return wm.rates


def check_strict(wm: WindowModel) -> None:
    """Raise when a job line is malformed or a project is reportable in both systems."""
    bad = X.malformed_ci_jobs(wm.model.events).limit(1).collect()
    if bad:
        raise ValueError(f"malformed CI job line: {bad[0].asDict()}")
    both = G.conflicting_projects(wm.reportable).limit(1).collect()
    if both:
        raise ValueError(f"project reportable in both systems: {both[0]['project']}")


def json_report(wm: WindowModel) -> DataFrame:
    """One JSON series document per group with series rows, with its slug and range label."""
    docs = sinks.series_json(wm.rates, wm.group_index)
    return docs.select(*GROUP, "slug", F.lit(wm.w.label).alias("range_label"), "document")


def write_json_report(wm: WindowModel, out_dir: str) -> DataFrame:
    """Write ``<range_label>/<slug>.json`` for each non-empty group with a unique slug; return the rest.

    The returned rows list the groups that got no document, with the reason.
    """
    docs = json_report(wm)
    writable = sinks.writable_groups(wm.group_index)
    written = docs.join(writable.select(*GROUP), GROUP, "left_semi")
    sinks.write_documents(written, out_dir)
    skipped = wm.group_index.join(written.select(*GROUP), GROUP, "left_anti").select(
        *GROUP,
        "slug",
        F.when(F.col("is_empty"), F.lit("empty")).when(F.col("slug_collision"), F.lit("slug collision"))
        .otherwise(F.lit("no series rows"))
        .alias("reason"),
    )
    return skipped


def multi_range_report(
    model: ReviewModel,
    as_of: datetime = DEFAULT_AS_OF,
    ranges: Iterable[int] = DEFAULT_RANGES,
    out_dir: str | None = None,
    **kw,
) -> DataFrame:
    """Series for several trailing ranges from one parse of the landed pages.

    Each range keeps its own window predicates and booking instants, so a
    7-day series is computed, not sliced from the 90-day one.  The ranges share
    the model's snapshots and comment events, which are written first, and then
    run side by side.  With ``out_dir`` each range's report tables are written
    there under its label.
    """
    windows = [model.window(ReportWindow(as_of, int(hours)), **kw) for hours in ranges]
    # Made here, so that no two ranges make them at the same time.
    _ = model.events, model.changes, model.retriggers, model.groups, model.inaccessible, model.github_commit_elements, model.catalog_pairs

    def series(wm: WindowModel) -> DataFrame:
        if out_dir is not None:
            write_reports(wm, out_dir)
        return with_range(wm.rates, wm.w)

    return reduce(DataFrame.unionByName, at_once(series, windows))
