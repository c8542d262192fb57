"""What review comments say: CI runs with their jobs, promotions and requests to run CI again.

``comment_events`` reads comment texts where they are parsed and returns small
typed values, so no text is shuffled.  The tables here are made from those
events.  Only the job text of a run, which some tables return, is kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchpulse.functions import text as T
from patchpulse.functions.times import gerrit_ts, github_ts

_RUN = {"gerrit": T.gerrit_run, "github": T.github_run}
_TIME = {"gerrit": gerrit_ts, "github": github_ts}


def comment_runs(comments: Column, system: str) -> Column:
    """The CI runs in an array of comments (id, date, message), with their job text."""
    found = F.transform(comments, lambda c: F.struct(c["id"].alias("message_id"), c["date"].alias("date"), _RUN[system](c["message"]).alias("run")))
    return F.transform(
        F.filter(found, lambda c: c["run"].isNotNull()),
        lambda c: F.struct(
            c["message_id"].alias("message_id"),
            _TIME[system](c["date"]).alias("message_ts"),
            *[c["run"][f].alias(f) for f in ("patch_set", "vote", "status", "jobs_text")],
        ),
    )


def comment_events(comments: Column, system: str) -> Column:
    """The comments of an array (id, date, message) that report something, as typed structs.

    The first step reads the text, and the second the jobs of what is left, so
    each pattern runs once.
    """
    found = F.transform(
        comments,
        lambda c: F.struct(
            c["id"].alias("message_id"),
            c["date"].alias("date"),
            _RUN[system](c["message"]).alias("run"),
            T.promotion_outcome(c["message"]).alias("promotion"),
            T.retrigger_kind(c["message"]).alias("retrigger"),
        ),
    )
    telling = F.filter(found, lambda c: c["run"].isNotNull() | c["promotion"].isNotNull() | c["retrigger"].isNotNull())
    return F.transform(
        telling,
        lambda c: F.struct(
            c["message_id"].alias("message_id"),
            _TIME[system](c["date"]).alias("message_ts"),
            c["run"]["patch_set"].alias("patch_set"),
            c["run"]["vote"].alias("vote"),
            c["run"]["status"].alias("status"),
            F.when(c["run"].isNotNull(), T.run_outcome(c["run"]["status"])).alias("outcome"),
            F.when(c["run"].isNotNull(), T.run_jobs(c["run"]["jobs_text"])).alias("jobs"),
            c["promotion"].alias("promotion"),
            c["retrigger"].alias("retrigger"),
        ),
    )


def job_totals() -> list[Column]:
    """Total, longest and number of the well-formed jobs in the column ``jobs``."""
    well_formed = F.filter("jobs", lambda j: j["trailing"] == "")
    seconds = F.coalesce(F.transform(well_formed, lambda j: j["total_sec"]), F.array().cast("array<bigint>"))
    return [
        F.aggregate(seconds, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("job_total_sec"),
        F.array_max(seconds).alias("job_max_sec"),
        F.size(seconds).cast("bigint").alias("job_count"),
    ]


def ci_run_outcomes(events: DataFrame) -> DataFrame:
    """Every run classified as success, failure or unknown from its status word."""
    return events.where(F.col("outcome").isNotNull()).select("system", "change_key", "message_id", "status", "outcome")


def all_job_lines(events: DataFrame) -> DataFrame:
    """One row per job line of every run, in either layout."""
    return events.select("system", "change_key", "message_id", F.inline("jobs"))


def ci_jobs_jenkins(events: DataFrame) -> DataFrame:
    """Job lines in the Jenkins layout ('.../job/<name>/<build>/ : <result> in <duration>')."""
    return all_job_lines(events).where(F.col("layout") == "jenkins").drop("layout")


def ci_jobs_log_url(events: DataFrame) -> DataFrame:
    """Job lines in the log-URL layout, named by the digit-free last part of the link."""
    return all_job_lines(events).where(F.col("layout") == "log_url").drop("layout")


def ci_jobs(events: DataFrame) -> DataFrame:
    """Well-formed job lines of both layouts: nothing trails the duration and non-voting flag."""
    return all_job_lines(events).where(F.col("trailing") == "").drop("trailing")


def malformed_ci_jobs(events: DataFrame, strict: bool = False) -> DataFrame:
    """Job lines with text after the duration and flag, reported instead of failing the report.

    With ``strict`` the job raises on the first such line.
    """
    bad = all_job_lines(events).where(F.col("trailing") != "").select(
        "system", "change_key", "message_id", "line_no", "layout", "name", "trailing"
    )
    if strict:
        bad = bad.withColumn(
            "trailing",
            F.raise_error(F.concat(F.lit("malformed CI job line in comment "), F.col("message_id"))),
        )
    return bad


def promotion_events(events: DataFrame) -> DataFrame:
    """Comments announcing that artifacts were promoted into the alpha channel, or that it failed."""
    return events.where(F.col("promotion").isNotNull()).select(
        "system", "change_key", "message_id", "message_ts", F.col("promotion").alias("outcome")
    )


def retrigger_comments(events: DataFrame) -> DataFrame:
    """Comments asking to re-run CI, tagged 'recheck' or 'reverify' by case-insensitive substring."""
    return events.where(F.col("retrigger").isNotNull()).select(
        "system", "change_key", "message_id", "message_ts", F.col("retrigger").alias("kind")
    )
