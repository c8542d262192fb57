"""Comment lines with links that no job layout reads, grouped by shape, as a guide to the patterns that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchpulse.functions import text as T
from patchpulse.functions.times import gerrit_ts, github_ts

_READ = {"gerrit": (T.gerrit_run, gerrit_ts), "github": (T.github_run, github_ts)}
_LINK, _SPACE = "://", r"[ \t\r\f\x0B]+"


def line_format(line: Column) -> Column:
    """The shape of a line: links and words become marks, and what has no letter or digit stays."""
    parts = F.filter(F.split(line, _SPACE), lambda p: p != "")
    mark = lambda p: F.when(p.contains(_LINK), F.lit("<link>")).when(p.rlike("[A-Za-z0-9]"), F.lit("<word>")).otherwise(p)
    return F.array_join(F.transform(parts, mark), " ")


def _is_job(line: Column) -> Column:
    return line.rlike(T.JENKINS_JOB) | line.rlike(T.LOG_URL_JOB)


def _formats(text: Column, run: Column) -> Column:
    """The formats of the lines with links that hold no job of the run.

    The job text ends the comment, so its lines are the last ones of the
    comment.  The first of them can start within a line.
    """
    lines, jobs = F.split(text, "\n"), T.job_lines(run["jobs_text"])
    place = lambda i: i - F.size(lines) + F.size(jobs)
    holds_job = lambda i: run.isNotNull() & (place(i) >= 0) & _is_job(F.get(jobs, place(i)))
    return F.transform(F.filter(lines, lambda line, i: line.contains(_LINK) & ~F.coalesce(holds_job(i), F.lit(False))), line_format)


def unread_formats(comments: Column, system: str) -> Column:
    """For an array of comments (id, date, message): those with such lines, as (message_id, message_ts, is_run, formats)."""
    read_run, read_time = _READ[system]
    with_link = F.filter(comments, lambda c: c["message"].contains(_LINK))
    runs = F.transform(with_link, lambda c: F.struct(c["id"].alias("id"), c["date"].alias("date"), c["message"].alias("text"), read_run(c["message"]).alias("run")))
    found = F.transform(
        runs,
        lambda c: F.struct(
            c["id"].alias("message_id"), read_time(c["date"]).alias("message_ts"), c["run"].isNotNull().alias("is_run"), _formats(c["text"], c["run"]).alias("formats")
        ),
    )
    return F.filter(found, lambda c: F.size(c["formats"]) > 0)


def comment_formats(comments: DataFrame) -> DataFrame:
    """Per system and format: its lines, those in CI runs, its comments, and when the first and last of them were written.

    ``comments`` has system, message_ts, is_run and formats.
    """
    lines = comments.select("system", "message_ts", "is_run", "formats", F.posexplode("formats").alias("at", "format"))
    is_first = F.array_position("formats", F.col("format")) == F.col("at") + 1
    return lines.withColumn("is_first", is_first).groupBy("system", "format").agg(
        F.count("*").alias("lines"),
        F.count_if("is_run").alias("run_lines"),
        F.count_if("is_first").alias("comments"),
        F.min("message_ts").alias("first_ts"),
        F.max("message_ts").alias("last_ts"),
    )
