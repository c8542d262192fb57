"""Comment parsing rules on short texts, each written for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchpulse.functions import text as T
from patchpulse.operators import extract as X

GERRIT = "gerrit"
GITHUB = "github"


def comments(spark, system, texts):
    """The texts as the comments of one change."""
    rows = [(system, "c1", [(str(i), None, t) for i, t in enumerate(texts)])]
    return spark.createDataFrame(rows, "system string, change_key string, comments array<struct<id:string,date:string,message:string>>")


def runs(spark, system, text):
    return comments(spark, system, [text]).select(F.inline(X.comment_runs(F.col("comments"), system)))


def events(spark, system, text):
    return comments(spark, system, [text]).select("system", "change_key", F.inline(X.comment_events(F.col("comments"), system)))


def one(df):
    out = df.collect()
    return out[0] if out else None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Uploaded patch set 2.", None),
        ("Patch Set 2: Verified+1\n\nBuild succeeded\n\n- https://ci.test/job/unit/41/ : SUCCESS in 9s", (2, 1, "succeeded")),
        ("Patch Set 2:\n\nBuild failed.\n\n- https://ci.test/job/unit/41/ : FAILURE in 9s", None),
        ("Patch Set 3: Verified-1\n\nBuild failed (check).\n\n- x", (3, -1, "failed")),
        ("Patch Set 3: Verified+1\n\nBuild succeeded", None),
        ("Patch Set 4: Verifiedx\n\nBuild ok\n\n\n", (4, None, "ok")),
    ],
)
def test_gerrit_runs(spark, text, expected):
    run = one(runs(spark, GERRIT, text))
    if expected is None:
        assert run is None
    else:
        assert (run["patch_set"], run["vote"], run["status"]) == expected


def test_only_whitespace_after_status_keeps_last_character(spark):
    run = one(runs(spark, GERRIT, "Patch Set 4: Verified+1\n\nBuild ok\n\n\t"))
    assert run["jobs_text"] == "\t"


@pytest.mark.parametrize(
    "text, is_run",
    [
        ("Build succeeded\n\n- http://logs.test/7/lint : SUCCESS in 1m 05s", True),
        ("Build succeeded.", False),
        ("FYI\nBuild failed\n\nsee logs", False),
        ("Build OK!\n\n- http://logs.test/7/deploy : SUCCESS in 1h 02m 03s", True),
    ],
)
def test_github_runs(spark, text, is_run):
    assert (one(runs(spark, GITHUB, text)) is not None) == is_run


@pytest.mark.parametrize(
    "status, outcome",
    [("succeeded", "success"), ("Succeeded.", "success"), ("OK!", "success"), ("successful", "success"),
     ("failed", "failure"), ("FAILED", "failure"), ("aborted", "unknown"), ("canceled", "unknown")],
)
def test_outcomes(spark, status, outcome):
    df = spark.createDataFrame([(status,)], "status string")
    assert df.select(T.run_outcome(F.col("status"))).first()[0] == outcome


def jobs(spark, text, system=GITHUB):
    return X.all_job_lines(events(spark, system, text))


def test_job_layouts_and_durations(spark):
    text = (
        "Build succeeded\n\n"
        "- http://logs.test/7/lint : SUCCESS in 1m 05s\n"
        "- http://logs.test/7/scan : SUCCESS in 3s (non-voting)\n"
        "- https://ci.test/job/unit/41/ : FAILURE in 1h 02m 03s\n"
        "- unit http://logs.test/7/a1b2/ : FAILURE in 5m 01s\n"
        "- http://logs.test/7/unit/html/ : SUCCESS in 2s\n"
        "- http://logs.test/7/lint : FAILURE in 4s flaky\n"
        "- http://logs.test/7/lint : SUCCESS in 4s\r\n"
    )
    got = sorted((r["line_no"], r["layout"], r["name"], r["total_sec"], r["non_voting"], r["trailing"]) for r in jobs(spark, text).collect())
    assert got == [
        (0, "log_url", "lint", 65, False, ""),
        (1, "log_url", "scan", 3, True, ""),
        (2, "jenkins", "unit", 3723, False, ""),
        (4, "log_url", "html/", 2, False, ""),
        (5, "log_url", "lint", 4, False, " flaky"),
        (6, "log_url", "lint", 4, False, "\r"),
    ]
    well_formed = X.ci_jobs(events(spark, GITHUB, text)).count()
    assert well_formed == 4


def test_well_formed_seconds_match_job_table(spark):
    text = "Build succeeded\n\n- http://logs.test/7/lint : SUCCESS in 1m 05s\n- https://ci.test/job/unit/41/ : FAILURE in 9s\n- http://logs.test/7/x : OK in 1s junk"
    totals = events(spark, GITHUB, text).select(*X.job_totals()).first()
    assert tuple(totals) == (74, 65, 2)


@pytest.mark.parametrize(
    "text, outcome",
    [
        ("Patch Set 3:\n\nPromotion review 88 has brought into alpha channel two images", "success"),
        ("Promotion review 12 has brought into alpha channel", "success"),
        ("Promotion review \n has brought into alpha channel", None),
        ("PROMOTION FAILURE\n\nPromotion of artifacts from this change into Alpha channel has failed", "failure"),
        ("note: PROMOTION FAILURE\n\nPromotion of artifacts from this change into Alpha channel has failed", None),
        ("Patch Set 3:\n\nPROMOTION FAILURE\n\nPromotion of artifacts from this change into Alpha channel has failed!", "failure"),
    ],
)
def test_promotions(spark, text, outcome):
    got = one(X.promotion_events(events(spark, GERRIT, text)))
    assert (got["outcome"] if got else None) == outcome


@pytest.mark.parametrize(
    "text, kind",
    [("Please RECHECK, then reverify", "recheck"), ("reverify", "reverify"), ("re-check please", None),
     ("To recheck, leave a comment", "recheck"), ("ReVeRiFy", "reverify")],
)
def test_retriggers(spark, text, kind):
    got = one(X.retrigger_comments(events(spark, GERRIT, text)))
    assert (got["kind"] if got else None) == kind
