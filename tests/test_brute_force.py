"""Spark jobs against a plain-Python reading of the same landed pages.

The Python side parses every page with ``json`` and matches comments with
``re`` (ASCII classes, so whitespace is space, tab, newline, carriage return,
form feed and vertical tab), one row at a time.  It runs on the odd sample,
which holds null fields, rows landed twice and repeated keys.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patchpulse.plans import jobs

GUARD = ")]}'\n"
RUN = re.compile(r"Patch Set ([0-9]+): Verified(\S+)\s+Build (\S+)\s+(.+)", re.S | re.A)
DUR = r"(?:([0-9]+)h )?(?:([0-9]+)m )?([0-9]+)s"
LAYOUTS = {
    "jenkins": re.compile(r"- .*://.*/job/(\S+)/[0-9]+/ : (\S+) in " + DUR + r"( \(non-voting\))?(.*)", re.S | re.A),
    "log_url": re.compile(r"- .*://.*/([^0-9]+) : (\S+) in " + DUR + r"( \(non-voting\))?(.*)", re.S | re.A),
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def readable(body, guarded):
    if body is None or (guarded and not body.startswith(GUARD)):
        return None
    text = body[len(GUARD):] if guarded else body
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def gerrit_current(folder):
    rows = pq.read_table(os.path.join(folder, "gerrit_change_pages.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        items = readable(r["body"], True)
        for pos, c in enumerate(items or []):
            if not isinstance(c, dict) or c.get("id") is None:
                continue
            order = (r["run_ts"], r["fetch_id"], -r["page"], -r["attempt"], -pos)
            if c["id"] not in best or order > best[c["id"]][0]:
                best[c["id"]] = (order, c)
    return {k: v[1] for k, v in best.items()}


def test_current_gerrit_snapshots(spark, folder):
    expected = {k: (c.get("status"), c.get("updated", "")[:26]) for k, c in gerrit_current(folder).items()}
    got = {
        r["change_key"]: (r["status"], r["updated_ts"].strftime("%Y-%m-%d %H:%M:%S.%f") if r["updated_ts"] else "")
        for r in jobs.gerrit_changes(spark, folder).collect()
    }
    assert got == expected


def test_gerrit_job_lines(spark, folder):
    expected = set()
    for key, c in gerrit_current(folder).items():
        for m in c.get("messages") or []:
            text = m.get("message")
            run = RUN.match(text) if text is not None else None
            if not run:
                continue
            for no, line in enumerate(run.group(4).split("\n")):
                for layout, pattern in LAYOUTS.items():
                    hit = pattern.fullmatch(line)
                    if hit:
                        h, mi, s = (int(x) if x else 0 for x in hit.group(3, 4, 5))
                        expected.add((key, m["id"], no, layout, hit.group(1), h * 3600 + mi * 60 + s, hit.group(6) is not None, hit.group(7)))
    lines = jobs.ci_jobs_jenkins(spark, folder).withColumn("layout", F.lit("jenkins"))
    logs = jobs.ci_jobs_log_url(spark, folder).withColumn("layout", F.lit("log_url"))
    got = {
        (r["change_key"], r["message_id"], r["line_no"], r["layout"], r["name"], r["total_sec"], r["non_voting"], r["trailing"])
        for r in lines.unionByName(logs).where("system = 'gerrit'").collect()
    }
    assert got == expected
    assert len(expected) > 0


def test_page_validation_counts(spark, folder):
    expected = set()
    for table, guarded, per_pr in (
        ("gerrit_change_pages", True, False),
        ("github_pull_pages", False, False),
        ("github_comment_pages", False, True),
        ("github_commit_pages", False, True),
    ):
        for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            if r["http_status"] != 200 or readable(r["body"], guarded) is None:
                expected.add((table, r["fetch_id"], r["pr_id"] if per_pr else None, r["page"], r["attempt"]))
    got = {(r["source"], r["fetch_id"], r["pr_id"], r["page"], r["attempt"]) for r in jobs.page_validation(spark, folder).collect()}
    assert got == expected
