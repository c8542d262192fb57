"""Flow of changes, against plain Python. All review data here is made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from landed import frames, gerrit_body, gerrit_change, github_time, pull, ts

from patchpulse.functions.times import ReportWindow
from patchpulse.operators import flow
from patchpulse.plans import jobs
from patchpulse.sources import responses

START = datetime(2026, 9, 24)
EVENTS = "system string, change_key string, message_id string, message_ts timestamp, promotion string, jobs array<struct<name:string,total_sec:bigint,trailing:string>>"
MEMBERS = "group_kind string, group_name string, system string, project string"


def selected(spark, keys, project=lambda k: "p"):
    return spark.createDataFrame([("gerrit", project(k), k, START - timedelta(hours=10)) for k in keys], "system string, project string, change_key string, created_ts timestamp")


def test_promotions_and_recovery(spark):
    said = [("a", -5, "success"), ("a", 2, "failure"), ("b", 2, "success"), ("b", 4, "failure"), ("c", 9, "success"), ("c", 12, "success"), ("c", 20, "failure"), ("d", 0, "success"), ("x", 3, "success")]
    events = [("gerrit", key, f"m{k}", START + timedelta(hours=h), what, None) for k, (key, h, what) in enumerate(said)]
    members = [("all", "All", "gerrit", "p"), ("team", "t", "gerrit", "p"), ("all", "All", "gerrit", "q")]
    got = flow.delivery_metrics(selected(spark, "abcd"), spark.createDataFrame(events, EVENTS), spark.createDataFrame(members, MEMBERS), ReportWindow())
    # First successes after the start: b after 12 hours and c after 19.  Failures at 2 and 4 hours are made good at 9.
    figures = (3, 3, pytest.approx(3 / 7), 50.0, 2, 15.5, 2, 6.0)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {("all", "All"): figures, ("team", "t"): figures}


def test_utilisation_equals_counting_every_second(spark):
    rng = random.Random(3)
    hours, runs = 30, []
    for k in range(150):
        runs.append((rng.randrange(-3000, hours * 3600 + 3000), [rng.choice([0, 5, 600, 9000]) for _ in range(rng.randrange(4))]))
    events = [("gerrit", "a", f"m{k}", START + timedelta(seconds=end), None, [("j", s, "") for s in secs] + [("bad", 50, " x")]) for k, (end, secs) in enumerate(runs)]
    w = ReportWindow(START + timedelta(hours=hours), hours)
    rows = flow.ci_utilisation(selected(spark, "a"), spark.createDataFrame(events, EVENTS), spark.createDataFrame([("all", "All", "gerrit", "p")], MEMBERS), w).orderBy("hour").collect()
    running = [0] * (hours * 3600)
    for end, secs in runs:
        for s in secs:
            for at in range(max(0, end - s), min(end, len(running))):
                running[at] += 1
    parts = [running[h * 3600 : (h + 1) * 3600] for h in range(hours)]
    assert [(r.hour, r.peak_jobs) for r in rows] == [(START + timedelta(hours=h), max(p)) for h, p in enumerate(parts)]
    assert [r.busy_min for r in rows] == pytest.approx([sum(p) / 60 for p in parts])
    assert [r.pct_capacity for r in rows] == pytest.approx([sum(p) / 60 / 12.6 for p in parts])


def test_backlog_at_each_run(spark):
    day = lambda n: START + timedelta(days=n)
    copies = [  # listed in runs 0 and 4, then no more; closed in run 2; reopened; opened later
        ("a", 0, True, -1, 0), ("a", 4, True, -1, 3), ("b", 0, True, -3, -2), ("b", 2, False, -3, 1), ("c", 0, False, -9, -9), ("c", 4, True, -9, 4), ("d", 2, True, 1, 2)
    ]
    rows = [("gerrit", key, day(run), "p", is_open, day(made), day(updated)) for key, run, is_open, made, updated in copies]
    copies = spark.createDataFrame(rows, "system string, change_key string, run_ts timestamp, project string, is_open boolean, created_ts timestamp, updated_ts timestamp")
    runs = spark.createDataFrame([("gerrit", day(n)) for n in (0, 2, 4, 6, 6)] + [("github", day(1))], "system string, run_ts timestamp")
    got = {r.run_ts: tuple(r)[3:] for r in flow.open_change_backlog(copies, runs).collect()}
    ages = {0: ([1, 3], [0, 2]), 2: ([3, 1], [2, 0]), 4: ([5, 13, 3], [1, 0, 2]), 6: ([7, 15, 5], [3, 2, 4])}
    assert got == {day(n): (len(a), median(a), max(a), median(i)) for n, (a, i) in ages.items()}


def test_pruned_pages_give_the_same_snapshots(spark, data_dir, tmp_path):
    folder, rows = f"{data_dir}/odd", lambda df: sorted(map(repr, df.collect()))
    kept = jobs.prune_landed_pages(spark, folder, str(tmp_path))
    assert rows(jobs.unified_changes(spark, str(tmp_path))) == rows(jobs.unified_changes(spark, folder))
    again = jobs.prune_landed_pages(spark, str(tmp_path), f"{tmp_path}/again")
    assert rows(again) == rows(kept) and len(set(rows(kept))) == kept.count()
    assert kept.count() < sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in jobs.PAGE_TABLES)


def test_first_response_is_by_another_person(spark):
    made, at = "2026-09-25T10:00:00", lambda minute: f"2026-09-25T10:{minute:02d}:00"
    # Change 1: the author, CI, an unknown writer, a comment at the creation itself, and then two people.
    said = {1: [(5, 7), (6, 900001), (7, None), (0, 8), (30, 8), (20, 9)], 2: [(5, 7)], 3: []}
    changes = []
    for number, comments in said.items():
        change = gerrit_change(number, "p", "NEW", made, made, [(at(minute), "x") for minute, _ in comments], owner={"_account_id": 7})
        for message, (_, writer) in zip(change["messages"], comments):
            message["author"] = {"_account_id": writer} if writer else None
        changes.append(change)
    landed = (ts(made), 0, 0, ts(made), 200)
    logins = [(5, "ANN"), (6, "ci[bot]"), (7, None), (0, "bob"), (40, "Bob"), (50, "eve")]
    comments = [{"id": k, "created_at": github_time(at(minute)), "user": login and {"login": login}} for k, (minute, login) in enumerate(logins)]
    pulls = [pull(n, n, "q", made, made) | {"user": {"login": "Ann"} if n == 11 else None} for n in (11, 12)]
    tables = frames(
        spark,
        gerrit_pages=[(1, *landed, gerrit_body(changes))],
        pull_pages=[(2, "q", *landed, json.dumps(pulls))],
        comment_pages=[(2, "q", n, 0, 0, ts(made), 200, json.dumps(comments)) for n in (11, 12)],
    )
    got = responses.gerrit_first_responses(tables["gerrit_change_pages"])
    when = lambda minute: datetime.fromisoformat(at(minute))
    assert {r.change_key[-1]: r.response_ts for r in got.collect()} == {"1": when(20), "2": None, "3": None}
    got = responses.github_first_responses(tables["github_pull_pages"], tables["github_comment_pages"])
    assert {r.change_key: r.response_ts for r in got.collect()} == {"11": when(40), "12": when(5)}


def test_waits_for_a_response_per_project(spark, data_dir):
    hour = lambda n: START + timedelta(hours=n)
    rows = [("p", "a", 0), ("p", "b", 1), ("p", "c", 2), ("p", "old", -1), ("q", "d", 0), ("unlisted", "e", 0)]
    changes = spark.createDataFrame([("gerrit", p, k, hour(h)) for p, k, h in rows], "system string, project string, change_key string, created_ts timestamp")
    answers = spark.createDataFrame([("gerrit", k, hour(h)) for k, h in [("a", 3), ("b", 2), ("old", 9), ("e", 1)]], "system string, change_key string, response_ts timestamp")
    members = spark.createDataFrame([(g, g, "gerrit", p) for g in ("all", "team") for p in "pq"], MEMBERS)
    got = {r.project: tuple(r)[2:] for r in flow.review_response_times(changes, answers, members, ReportWindow()).collect()}
    assert got == {"p": (3, 2, 2.0, 2.0, 3.0), "q": (1, 0, None, None, None)}
    for r in jobs.review_response_times(spark, f"{data_dir}/odd", range_hours=2160).collect():
        assert 0 <= r.answered <= r.changes and (r.answered == 0) == (r.median_wait_hours is None)
