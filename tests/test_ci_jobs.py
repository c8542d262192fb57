"""Statistics of single CI jobs, worked by hand. All review data here is made up for the tests."""

import random
from datetime import datetime, timedelta
from statistics import median

import pytest

from landed import catalog_body, frames, gerrit_body, gerrit_change, ts
from patchpulse.functions.times import ReportWindow
from patchpulse.operators import ci_jobs as J
from patchpulse.operators.medians import exact_medians
from patchpulse.plans import jobs

RUN = "run string, change_key string, project string, patch_set int, message_id string, jobs array<struct<name:string,result:string,trailing:string>>"


def test_medians_equal_sorting(spark):
    rng = random.Random(1)
    values = {("a", None): [rng.choice([0.0, 1.0, 7.5, 1e9, -3.25]) for _ in range(501)], ("b", 1): [rng.uniform(-5, 5000) for _ in range(2000)], (None, 2): [4.0], ("c", 3): [2.0, 3.0]}
    rows = [(*key, v) for key, own in values.items() for v in own] + [("a", None, None), ("empty", 1, None)]
    got = exact_medians(spark.createDataFrame(rows, "k string, l int, v double"), ["k", "l"], "v", "mid").collect()
    assert {(r.k, r.l): r.mid for r in got} == pytest.approx({key: median(own) for key, own in values.items()})


def test_a_job_is_flaky_only_across_runs(spark):
    ok, bad, odd = ("unit", "SUCCESS", ""), ("unit", "FAILURE", ""), ("unit", "FAILURE", " trailing")
    runs = [
        ("c1", 1, "m1", [ok, bad]),  # both results in one run, which is the only one
        ("c2", 1, "m2", [ok]), ("c2", 1, "m3", [bad]),
        ("c3", 1, "m4", [ok]), ("c3", 2, "m5", [bad]),  # different patch sets
        ("c4", 1, "m6", [ok, bad]), ("c4", 1, "m7", [("unit", "ABORTED", "")]),  # run again, but both results in one run
        ("c5", 1, "m8", [ok, bad]), ("c5", 1, "m9", [bad]),
        ("c6", 1, "n1", [ok]), ("c6", 1, "n2", [odd]),
        ("c7", None, "n3", [ok]), ("c7", None, "n4", [bad]),
    ]
    events = spark.createDataFrame([("r", c, "p", n, m, own) for c, n, m, own in runs], RUN)
    assert [tuple(r) for r in J.flaky_jobs(events).collect()] == [("p", "unit", 3, 2, pytest.approx(200 / 3))]


def test_first_feedback_ignores_runs_before_the_patch_set(spark):
    start = datetime(2026, 9, 25)
    at = lambda minutes: start + timedelta(minutes=minutes)
    changes = [
        ("p", [(1, at(0)), (2, at(60))], [(1, at(-5)), (1, at(30)), (1, at(10)), (2, at(100))]),  # waits of 10 and 40
        ("p", [(1, at(0))], [(1, at(20)), (2, at(1))]),
        ("p", [(1, at(0)), (2, datetime(2026, 9, 1))], [(1, at(0)), (None, at(3))]),  # a result at the same instant
        ("q", [(3, at(0))], None),
    ]
    schema = "project string, patch_sets array<struct<revision_number:int,created_ts:timestamp>>, runs array<struct<patch_set:int,message_ts:timestamp>>"
    got = {r[0]: tuple(r)[1:] for r in J.feedback_times(spark.createDataFrame(changes, schema), ReportWindow()).collect()}
    assert got == {"p": (4, 4, 17.5, 15.0, 40.0), "q": (1, 0, None, None, None)}


def test_job_report_of_all_is_the_sum_of_the_systems(spark, data_dir):
    rows = jobs.ci_job_report(spark, f"{data_dir}/sf0.001", range_hours=2160).collect()
    total = {r.name: (r.jobs, r.succeeded, r.over_recommended) for r in rows if r.group_kind == "all"}
    systems = {}
    for r in rows:
        if r.group_kind == "system":
            systems[r.name] = tuple(a + b for a, b in zip(systems.get(r.name, (0, 0, 0)), (r.jobs, r.succeeded, r.over_recommended)))
    assert total == systems != {}
    assert all(r.mean_time_min == pytest.approx(r.total_time_min / r.jobs) and r.longest_time_min <= r.total_time_min for r in rows)


def test_job_report_counts_by_hand(spark):
    run = lambda status, *lines: f"Patch Set 1: Verified+1\n\nBuild {status}\n\n" + "\n".join(lines)
    messages = [
        ("2026-09-25T11:00:00", run("succeeded", "- https://ci.test/job/unit/1/ : SUCCESS in 15m 00s", "- https://ci.test/job/unit/2/ : SKIPPED in 15m 01s (non-voting)")),
        ("2026-09-25T12:00:00", run("failed", "- https://ci.test/job/unit/3/ : FAILURE in 1m 00s", "- https://ci.test/job/unit/4/ : SUCCESS in 5s flaky")),
        ("2026-09-25T13:00:00", run("aborted", "- https://ci.test/job/unit/5/ : SUCCESS in 9s")),
        ("2026-09-01T13:00:00", run("succeeded", "- https://ci.test/job/unit/6/ : SUCCESS in 9s")),
    ]
    change = gerrit_change(1, "p", "NEW", "2026-09-01T10:00:00", "2026-09-28T12:00:00", messages)
    page = (1, ts("2026-10-01T00:00:00"), 0, 0, ts("2026-10-01T00:00:00"), 200, gerrit_body([change]))
    tables = jobs.LandedTables(spark, frames=frames(spark, gerrit_pages=[page], catalog=catalog_body([("p", "one"), ("p", "two")], [])))
    wm = jobs.ReviewModel(tables).window()
    got = {r.group_name: tuple(r)[2:] for r in J.job_report(wm.selected, wm.model.events, wm.reportable, wm.w).collect()}
    expected = ("unit", 3, 1, 1, 1, pytest.approx(1861 / 60), pytest.approx(1861 / 180), pytest.approx(901 / 60), 1)
    assert got == {name: expected for name in ("All", "gerrit", "one", "two")}
