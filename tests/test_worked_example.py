"""A small review history worked by hand, through every stage of the report.

All review data here is made up for the test.  Window: as_of 2026-10-01,
168 hours, so start is 2026-09-24 00:00 UTC.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from landed import catalog_body, comments_body, commits_body, frames, gerrit_body, gerrit_change, pull, ts
from patchpulse.operators import extract as X
from patchpulse.operators import groups as G
from patchpulse.operators import measures as M
from patchpulse.operators import summaries as U
from patchpulse.plans.model import ReviewModel
from patchpulse.plans import report
from patchpulse.sources.landed import LandedTables

CI_OK = (
    "Patch Set 1: Verified+1\n\nBuild succeeded\n\n"
    "- https://ci.test/job/unit/41/ : SUCCESS in 9s\n"
    "- http://logs.test/7/lint : SUCCESS in 1m 05s (non-voting)"
)
CI_FAILED_MALFORMED = "Patch Set 2: Verified-1\n\nBuild failed.\n\n- https://ci.test/job/unit/42/ : FAILURE in 1h 02m 03s flaky"
CI_E2E = "Patch Set 1: Verified+2\n\nBuild succeeded\n\n- https://ci.test/job/e2e/7/ : SUCCESS in 2m 00s"

G1_MESSAGES = [
    ("2026-09-25T11:00:00", CI_OK),
    ("2026-09-25T12:00:00", "Patch Set 1:\n\nrecheck"),
    ("2026-09-26T00:00:00", CI_FAILED_MALFORMED),
    ("2026-09-27T10:00:00", "Patch Set 2:\n\nPromotion review 88 has brought into alpha channel two images"),
]


def history(spark):
    g1 = gerrit_change(
        1, "p/a", "MERGED", "2026-09-25T10:00:00", "2026-09-28T12:00:00", G1_MESSAGES, revisions=2,
        submitted="2026-09-27T09:00:00",
    )
    g2_old = gerrit_change(2, "p/a", "NEW", "2026-09-20T08:00:00", "2026-09-22T00:00:00", [])
    g2 = gerrit_change(2, "p/a", "NEW", "2026-09-20T08:00:00", "2026-09-30T00:00:00", [("2026-09-29T00:00:00", CI_E2E)])
    g3 = gerrit_change(3, "p/x", "NEW", "2026-09-25T00:00:00", "2026-09-30T00:00:00", [("2026-09-29T00:00:00", CI_E2E)])
    gerrit_pages = [
        (10, ts("2026-09-23T00:00:00"), 0, 0, ts("2026-09-23T00:00:01"), 200, gerrit_body([g2_old])),
        (11, ts("2026-10-01T00:00:00"), 0, 0, ts("2026-10-01T00:00:01"), 503, "<html>busy</html>"),
        (11, ts("2026-10-01T00:00:00"), 0, 1, ts("2026-10-01T00:00:05"), 200, gerrit_body([g2, g1])),
        (11, ts("2026-10-01T00:00:00"), 1, 0, ts("2026-10-01T00:00:06"), 200, gerrit_body([g1, g3])),
        (11, ts("2026-10-01T00:00:00"), 2, 0, ts("2026-10-01T00:00:07"), 200, ")]}'\n[{\"id\": \"trunc"),
    ]
    pr = pull(101, 1, "g/r", "2026-09-26T08:00:00", "2026-09-29T10:00:00", merged="2026-09-29T10:00:00")
    pull_pages = [
        (20, "g/r", ts("2026-10-01T00:00:00"), 0, 0, ts("2026-10-01T00:01:00"), 200, json.dumps([pr])),
        (21, "g/idle", ts("2026-10-01T00:00:00"), 0, 0, ts("2026-10-01T00:01:00"), 200, "[]"),
        (22, "g/denied", ts("2026-10-01T00:00:00"), 0, 0, ts("2026-10-01T00:01:00"), 404, '{"message":"Not Found"}'),
    ]
    comments = [
        (1, "2026-09-27T00:00:00", "Build succeeded\n\n- http://logs.test/7/lint : SUCCESS in 1m 05s\n- http://logs.test/7/scan : SUCCESS in 3s (non-voting)\n"),
        (2, "2026-09-27T01:00:00", "Build aborted\n\n- http://logs.test/7/lint : ABORTED in 4s"),
    ]
    comment_pages = [
        (20, "g/r", 101, 0, 0, ts("2026-10-01T00:01:01"), 200, comments_body(comments)),
        (20, "g/r", 101, 0, 0, ts("2026-10-01T00:01:01"), 200, comments_body(comments)),
        (20, "g/r", 101, 1, 0, ts("2026-10-01T00:01:02"), 502, None),
        (20, "g/r", 101, 1, 1, ts("2026-10-01T00:01:03"), 200, comments_body([(3, "2026-09-28T00:00:00", "Please RECHECK, then reverify")])),
    ]
    commit_pages = [(20, "g/r", 101, 0, 0, ts("2026-10-01T00:01:01"), 200, commits_body(["a", "b", "c"]))]
    fetch_log = [
        (11, "gerrit", None, ts("2026-10-01T00:00:00"), "https://review.test/changes/", 200),
        (20, "github", "g/r", ts("2026-10-01T00:00:00"), "https://git.test/r", 200),
        (21, "github", "g/idle", ts("2026-10-01T00:00:00"), "https://git.test/idle", 200),
        (22, "github", "g/denied", ts("2026-10-01T00:00:00"), "https://git.test/denied", 404),
    ]
    catalog = catalog_body(
        gerrit=[("p/a", "Team One"), ("p/b", "Team Two")],
        github=[("g/r", "Team One"), ("g/idle", "Team Two"), ("g/denied", "Team Two")],
    )
    return LandedTables(
        spark,
        frames=frames(spark, gerrit_pages, pull_pages, comment_pages, commit_pages, fetch_log, catalog),
    )


@pytest.fixture(scope="module")
def wm(spark):
    return ReviewModel(history(spark)).window()


def aware(value):
    """Collected timestamps come back naive in the UTC session zone; tag them as UTC."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value


def rows(df, *cols):
    return sorted(tuple(aware(r[c]) for c in cols) for r in df.collect())


def test_selected_changes_are_current_catalogued_and_active(wm):
    got = rows(wm.selected, "system", "change_key", "updated_ts")
    assert [(s, k.split("~")[0] if s == "gerrit" else k) for s, k, _ in got] == [
        ("gerrit", "p%2Fa"),
        ("gerrit", "p%2Fa"),
        ("github", "101"),
    ]
    g2 = [r for r in wm.selected.collect() if r["change_key"].endswith("2")][0]
    assert aware(g2["updated_ts"]) == ts("2026-09-30T00:00:00")


def test_activity_frame(wm):
    got = rows(wm.activity, "project", "ts", "created", "updated", "merged", "revisions", "lifespan_sec", "recheck", "reverify")
    assert got == [
        ("g/r", ts("2026-09-26T08:00:00"), 1, 0, 0, 0, 0.0, 0, 0),
        ("g/r", ts("2026-09-29T10:00:00"), 0, 1, 1, 3, 266400.0, 1, 0),
        ("p/a", ts("2026-09-25T10:00:00"), 1, 0, 0, 0, 0.0, 0, 0),
        ("p/a", ts("2026-09-27T09:00:00"), 0, 0, 1, 2, 169200.0, 1, 0),
        ("p/a", ts("2026-09-28T12:00:00"), 0, 1, 0, 0, 0.0, 0, 0),
        ("p/a", ts("2026-09-30T00:00:00"), 0, 1, 0, 0, 0.0, 0, 0),
    ]


def test_ci_frame(wm):
    got = rows(
        wm.ci_frame, "project", "ts", "ci_success", "ci_failure", "ci_total_time_sec", "ci_longest_time_sec",
        "promotion_success", "promotion_failure",
    )
    assert got == [
        ("g/r", ts("2026-09-29T10:00:00"), 1, 0, 68, 65, 0, 0),
        ("p/a", ts("2026-09-27T09:00:00"), 0, 0, 74, 65, 0, 0),
        ("p/a", ts("2026-09-27T10:00:00"), 0, 0, 0, 0, 1, 0),
        ("p/a", ts("2026-09-28T12:00:00"), 1, 1, 0, 0, 0, 0),
        ("p/a", ts("2026-09-30T00:00:00"), 1, 0, 0, 0, 0, 0),
    ]


def test_facts_stack_frames(wm):
    assert wm.facts.count() == wm.activity.count() + wm.ci_frame.count() == 11


def test_reportable_and_inaccessible(wm):
    pairs = rows(wm.reportable_pairs, "system", "project")
    assert pairs == [("gerrit", "p/a"), ("github", "g/idle"), ("github", "g/r")]
    assert rows(wm.model.inaccessible, "project") == [("g/denied",)]


def test_all_group_summary(wm):
    total = [r for r in wm.group_summary.collect() if r["group_kind"] == "all"][0]
    assert (total["created"], total["updated"], total["merged"]) == (2, 3, 2)
    assert (total["recheck"], total["reverify"]) == (2, 0)
    assert total["pct_ci_success"] == pytest.approx(75.0)
    assert total["pct_ci_failure"] == pytest.approx(25.0)
    assert total["ci_total_time_min"] == pytest.approx(142 / 60)
    assert total["ci_longest_time_min"] == pytest.approx(65 / 60)
    assert total["pct_promotion_success"] == pytest.approx(100.0)
    assert total["mean_revisions"] == pytest.approx(5 / 11)
    assert total["mean_lifespan_hours"] == pytest.approx((169200 + 266400) / 11 / 3600)
    assert total["mean_recheck"] == pytest.approx(2 / 11)


def test_idle_project_summary_is_zero(wm):
    idle = [r for r in wm.project_summary.collect() if r["project"] == "g/idle"][0]
    assert all(idle[c] == 0 for c in idle.asDict() if c not in ("system", "project"))


def test_daily_series(wm):
    got = {aware(r["bucket"]): r for r in wm.rates.where(F.col("group_kind") == "all").collect()}
    assert sorted(got) == [ts(f"2026-09-{d}T00:00:00") for d in range(25, 31)]
    d27 = got[ts("2026-09-27T00:00:00")]
    assert (d27["merged"], d27["ci_total_time_sec"], d27["promotion_success"]) == (1, 74, 1)
    assert d27["revisions"] == pytest.approx(2 / 3)
    d28 = got[ts("2026-09-28T00:00:00")]
    assert (d28["pct_success"], d28["pct_failure"]) == (50.0, 50.0)
    d29 = got[ts("2026-09-29T00:00:00")]
    assert d29["revisions"] == pytest.approx(1.5)
    assert d29["lifespan_sec"] == 266400.0


def test_merge_means_count_each_change(wm):
    got = {r["project"]: r for r in U.merge_means(wm.counted, wm.model.retriggers, wm.reportable, wm.w).collect()}
    assert got["p/a"]["merged_changes"] == 1
    assert got["p/a"]["mean_revisions"] == 2.0
    assert got["g/r"]["mean_lifespan_hours"] == pytest.approx(74.0)
    assert got["g/idle"]["merged_changes"] == 0


def test_change_counts_levels(wm):
    got = rows(U.change_counts(wm.selected), "level", "system", "project", "changes")
    assert ("all", None, None, 3) in got
    assert ("system", "gerrit", None, 2) in got
    assert ("project", "github", "g/r", 1) in got


def test_group_index_order(wm):
    got = rows(wm.group_index, "position", "group_kind", "group_name", "slug", "is_empty")
    assert got[:3] == [(1, "all", "All", "index", False), (2, "system", "gerrit", "gerrit", False), (3, "system", "github", "github", False)]
    assert [g[2] for g in got[3:]] == ["Team One", "Team Two"]
    assert got[4][3] == "team+two"


def test_malformed_job_is_reported_and_not_counted(wm):
    bad = X.malformed_ci_jobs(wm.model.events)
    assert rows(bad, "layout", "name", "trailing") == [("jenkins", "unit", " flaky")]


def test_conflicts_and_numbering(wm):
    assert G.conflicting_projects(wm.reportable).count() == 0
    numbered = rows(G.numbered_summary(wm.reportable).where(F.col("group_kind") == "all"), "row_no", "project")
    assert numbered == [(1, "g/idle"), (2, "g/r"), (3, "p/a")]


def test_strict_mode_raises_on_malformed_lines(wm):
    with pytest.raises(ValueError):
        report.check_strict(wm)


def test_measures_match_frames(wm):
    created = rows(M.changes_created(wm.selected, wm.w), "project", "ts", "created")
    assert created == [("g/r", ts("2026-09-26T08:00:00"), 1), ("p/a", ts("2026-09-25T10:00:00"), 1)]
    runs = rows(M.ci_run_counts(wm.selected, wm.ci), "project", "ts", "ci_success", "ci_failure")
    assert runs == [
        ("g/r", ts("2026-09-29T10:00:00"), 1, 0),
        ("p/a", ts("2026-09-28T12:00:00"), 1, 1),
        ("p/a", ts("2026-09-30T00:00:00"), 1, 0),
    ]
    promos = rows(M.promotion_counts(wm.selected, wm.model.events, wm.w), "project", "ts", "promotion_success")
    assert promos == [("p/a", ts("2026-09-27T10:00:00"), 1)]
