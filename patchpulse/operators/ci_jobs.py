"""Statistics of single CI jobs and of the wait for CI results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow, seconds_between
from patchpulse.operators.extract import ci_jobs
from patchpulse.operators.medians import exact_medians

GROUP = ["group_kind", "group_name"]
SUCCESS, FAILURE = "SUCCESS", "FAILURE"


def counted_runs(events: DataFrame, w: ReportWindow) -> DataFrame:
    """CI runs that a report counts: commented at or after ``start``, and successful or failed."""
    return events.where(F.col("outcome").isin("success", "failure") & (F.col("message_ts") >= w.start_col()))


def job_report(selected: DataFrame, events: DataFrame, reportable: DataFrame, w: ReportWindow, max_minutes: float = 15) -> DataFrame:
    """Per report group and job name: how often the job ran in counted runs, how it ended and how long it took.

    Any name can occur, so names are counted per project first, and only these
    counts are dealt to the groups.
    """
    lines = ci_jobs(counted_runs(events, w)).join(selected.select("system", "change_key", "project"), ["system", "change_key"])
    per_project = lines.groupBy("system", "project", "name").agg(
        F.count("*").alias("jobs"),
        F.count_if("non_voting").alias("non_voting"),
        F.count_if(F.col("result") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("result") == FAILURE).alias("failed"),
        F.sum("total_sec").alias("seconds"),
        F.max("total_sec").alias("longest"),
        F.count_if(F.col("total_sec") > max_minutes * 60).alias("over_recommended"),
    )
    counts = ("jobs", "non_voting", "succeeded", "failed", "seconds", "over_recommended")
    members = reportable.select(*GROUP, "system", "project").distinct()
    pooled = per_project.join(members, ["system", "project"]).groupBy(*GROUP, "name")
    pooled = pooled.agg(*[F.sum(c).alias(c) for c in counts], F.max("longest").alias("longest"))
    return pooled.select(
        *GROUP,
        "name",
        *counts[:4],
        (F.col("seconds") / 60.0).alias("total_time_min"),
        (F.col("seconds") / 60.0 / F.col("jobs")).alias("mean_time_min"),
        (F.col("longest") / 60.0).alias("longest_time_min"),
        "over_recommended",
    )


def flaky_jobs(events: DataFrame) -> DataFrame:
    """Per project and job name: on how many patch sets the job ran again, and on how many it both failed and succeeded.

    ``events`` are Gerrit events with their ``project``.  The two results must
    come from different runs.  That is so unless a single run has all of both,
    which the first and last run of each result show, without pairing runs.
    """
    lines = ci_jobs_of_patch_sets(events)
    first_last = lambda when, name: [f(F.when(when, F.col("message_id"))).alias(f"{name}_{k}") for f, k in ((F.min, "first"), (F.max, "last"))]
    runs = lines.groupBy("project", "change_key", "patch_set", "name").agg(
        *first_last(F.lit(True), "any"), *first_last(F.col("result") == SUCCESS, "good"), *first_last(F.col("result") == FAILURE, "bad")
    )
    both = F.col("good_first").isNotNull() & F.col("bad_first").isNotNull()
    one_run = (F.col("good_first") == F.col("good_last")) & (F.col("bad_first") == F.col("bad_last")) & (F.col("good_first") == F.col("bad_first"))
    reruns = runs.where(F.col("any_first") != F.col("any_last")).groupBy("project", "name")
    counts = reruns.agg(F.count("*").alias("rerun_patch_sets"), F.count_if(both & ~one_run).alias("flaky_patch_sets"))
    return counts.withColumn("pct_flaky", F.col("flaky_patch_sets") * 100.0 / F.col("rerun_patch_sets"))


def ci_jobs_of_patch_sets(events: DataFrame) -> DataFrame:
    """The well-formed job lines of runs that name a patch set."""
    runs = events.where(F.col("patch_set").isNotNull()).select("project", "change_key", "patch_set", "message_id", F.inline("jobs"))
    return runs.where(F.col("trailing") == "")


def feedback_times(changes: DataFrame, w: ReportWindow) -> DataFrame:
    """Per project: how long patch sets created in the window waited for their first CI result.

    ``changes`` has project, ``patch_sets`` (revision_number, created_ts) and
    ``runs`` (patch_set, message_ts).  A run counts for the patch set it names, if it
    was commented at or after the creation.  All this lies in one row, so
    nothing is joined.
    """
    patch_sets = changes.select("project", "runs", F.inline("patch_sets"))
    own = F.filter("runs", lambda r: (r["patch_set"] == F.col("revision_number")) & (r["message_ts"] >= F.col("created_ts")))
    first = F.array_min(F.transform(own, lambda r: r["message_ts"]))
    waits = patch_sets.where(F.col("created_ts") >= w.start_col()).select("project", (seconds_between(first, F.col("created_ts")) / 60.0).alias("wait"))
    figures = waits.groupBy("project").agg(
        F.count("*").alias("patch_sets"), F.count("wait").alias("answered"), F.avg("wait").alias("mean_wait_min"), F.max("wait").alias("longest_wait_min")
    )
    medians = exact_medians(waits, ["project"], "wait", "median_wait_min")
    return figures.join(medians, "project", "left").select("project", "patch_sets", "answered", "mean_wait_min", "median_wait_min", "longest_wait_min")
