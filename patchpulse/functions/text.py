"""Column expressions that read review comments.

Every function here takes and returns ``Column`` objects, so the same rule can
run on a plain column or inside a higher-order ``transform`` lambda over an
array of comments.  All of them are built-in JVM expressions: no Python runs
per row.

Whitespace in the patterns is Java's default ``\\s`` class (space, tab,
newline, carriage return, form feed, vertical tab) and digits are ``0-9``;
matching is case-sensitive.  ``(?s)`` lets ``.`` cross carriage returns, since
job lines are split on newlines only and a carriage return stays in its line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Gerrit CI vote comment: "Patch Set <n>: Verified<vote> Build <status> <jobs...>".
GERRIT_RUN = r"(?s)\APatch Set ([0-9]+): Verified(\S+)\s+Build (\S+)\s+(.+)"
# A GitHub CI comment: "Build <status> <jobs...>".
GITHUB_RUN = r"(?s)\ABuild (\S+)\s+(.+)"

# Duration of a job line: optional hours, optional minutes, then seconds.
_DURATION = r"(?:([0-9]+)h )?(?:([0-9]+)m )?([0-9]+)s"
# Jenkins layout: "- <scheme>://<host>/job/<name>/<build>/ : <result> in <duration>".
JENKINS_JOB = (
    r"(?s)\A- .*://.*/job/(\S+)/[0-9]+/ : (\S+) in " + _DURATION + r"( \(non-voting\))?(.*)\z"
)
# Log-URL layout: "- <scheme>://<host>/.../<name> : <result> in <duration>", name without digits.
LOG_URL_JOB = r"(?s)\A- .*://.*/([^0-9]+) : (\S+) in " + _DURATION + r"( \(non-voting\))?(.*)\z"

# Group numbers shared by both job layouts.
_NAME, _RESULT, _HOURS, _MINUTES, _SECONDS, _NON_VOTING, _TRAILING = 1, 2, 3, 4, 5, 6, 7

JOB_LAYOUTS = {"jenkins": JENKINS_JOB, "log_url": LOG_URL_JOB}

# Promotion announcements, optionally after a "Patch Set <n>:" header and a blank line.
_PROMOTION_HEADER = r"\A(?:Patch Set [0-9]+:\n\n)?"
PROMOTION_SUCCESS = _PROMOTION_HEADER + r"Promotion review [^\n]+ has brought into alpha channel"
PROMOTION_FAILURE = (
    _PROMOTION_HEADER
    + r"PROMOTION FAILURE\n\nPromotion of artifacts from this change into Alpha channel has failed"
)

# Build status words, after lower-casing and removing non-word characters.
SUCCESS_WORDS = ("succeeded", "successful", "ok")
FAILURE_WORDS = ("failed",)

# Substrings that mark a request to re-run CI; the first one found wins.
RETRIGGER_WORDS = ("recheck", "reverify")


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def gerrit_run(text: Column) -> Column:
    """Struct of (patch_set, vote, status, jobs_text) for a Gerrit CI comment, else null."""
    return F.when(
        text.rlike(GERRIT_RUN),
        F.struct(
            _group(text, GERRIT_RUN, 1).try_cast("int").alias("patch_set"),
            _group(text, GERRIT_RUN, 2).try_cast("int").alias("vote"),
            _group(text, GERRIT_RUN, 3).alias("status"),
            _group(text, GERRIT_RUN, 4).alias("jobs_text"),
        ),
    )


def github_run(text: Column) -> Column:
    """Struct of (patch_set, vote, status, jobs_text) for a GitHub CI comment, else null."""
    return F.when(
        text.rlike(GITHUB_RUN),
        F.struct(
            F.lit(None).cast("int").alias("patch_set"),
            F.lit(None).cast("int").alias("vote"),
            _group(text, GITHUB_RUN, 1).alias("status"),
            _group(text, GITHUB_RUN, 2).alias("jobs_text"),
        ),
    )


def run_outcome(status: Column) -> Column:
    """'success', 'failure' or 'unknown' from a build status word such as 'Succeeded.' or 'OK!'."""
    word = F.regexp_replace(F.lower(status), r"[^A-Za-z0-9_]", "")
    return (
        F.when(word.isin(*SUCCESS_WORDS), F.lit("success"))
        .when(word.isin(*FAILURE_WORDS), F.lit("failure"))
        .otherwise(F.lit("unknown"))
    )


def job_lines(jobs_text: Column) -> Column:
    """The lines of a run's job text, split on newline only."""
    return F.split(jobs_text, "\n")


def run_jobs(jobs_text: Column) -> Column:
    """The job lines of a run as an array of typed structs, with their line number and layout.

    No layout matches a line of the other, so each line counts at most once.
    Text after the duration and flag stays in ``trailing``.
    """
    return F.concat(*[F.transform(F.filter(_parts(jobs_text, p), _complete), _typed(layout)) for layout, p in JOB_LAYOUTS.items()])


def _parts(jobs_text: Column, pattern: str) -> Column:
    """Each line with its number and the groups of the pattern, or the whole line as one part if it doesn't match.

    The groups are put on lines of their own, which no part of a line can
    contain.  So the pattern runs once per line, not once per group.
    """
    groups = "\n".join(f"${n}" for n in range(1, _TRAILING + 1))
    return F.transform(job_lines(jobs_text), lambda line, i: F.struct(i.alias("line_no"), F.split(F.regexp_replace(line, pattern, groups), "\n").alias("parts")))


def _complete(line: Column) -> Column:
    return F.size(line["parts"]) == _TRAILING


def _typed(layout: str):
    """What a line in the layout says of its job; a duration is 3600 h + 60 m + s."""

    def fields(line: Column) -> Column:
        part = lambda n: line["parts"][n - 1]
        number = lambda n: F.coalesce(part(n).try_cast("bigint"), F.lit(0))
        return F.struct(
            line["line_no"].alias("line_no"),
            F.lit(layout).alias("layout"),
            part(_NAME).alias("name"),
            part(_RESULT).alias("result"),
            (number(_HOURS) * 3600 + number(_MINUTES) * 60 + part(_SECONDS).try_cast("bigint")).alias("total_sec"),
            (part(_NON_VOTING) != "").alias("non_voting"),
            part(_TRAILING).alias("trailing"),
        )

    return fields


def promotion_outcome(text: Column) -> Column:
    """'success' or 'failure' for a promotion announcement, else null."""
    return F.when(text.rlike(PROMOTION_SUCCESS), F.lit("success")).when(
        text.rlike(PROMOTION_FAILURE), F.lit("failure")
    )


def retrigger_kind(text: Column) -> Column:
    """'recheck' or 'reverify' when the lower-cased text contains the word, else null."""
    low = F.lower(text)
    out = None
    for word in RETRIGGER_WORDS:
        cond = low.contains(word)
        out = F.when(cond, F.lit(word)) if out is None else out.when(cond, F.lit(word))
    return out
