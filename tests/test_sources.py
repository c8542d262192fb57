"""Landed-page readers on small pages written for the test."""

from __future__ import annotations

import pytest

from landed import catalog_body, frames, gerrit_body, gerrit_change, ts
from patchpulse.plans.model import ReviewModel
from patchpulse.sources import catalog as C
from patchpulse.sources import pages as P
from patchpulse.sources import snapshots as SN
from patchpulse.sources.landed import LandedTables


def test_invalid_catalog_fails_the_job(spark):
    tables = LandedTables(spark, frames=frames(spark, catalog='{"gerrit": [{"name": "p/a"'))
    with pytest.raises(Exception):
        C.project_catalog(tables.catalog_files).collect()


def test_catalog_rows_keep_duplicates_and_order(spark):
    body = catalog_body(gerrit=[("p/a", "infra"), ("p/a", "Infra")], github=[("g/r", "gerrit")])
    tables = LandedTables(spark, frames=frames(spark, catalog=body))
    got = sorted(tuple(r) for r in C.project_catalog(tables.catalog_files).select("system", "entry_index", "project", "team").collect())
    assert got == [("gerrit", 0, "p/a", "infra"), ("gerrit", 1, "p/a", "Infra"), ("github", 0, "g/r", "gerrit")]
    groups = ReviewModel(tables).groups
    names = sorted((r["group_kind"], r["group_name"]) for r in groups.select("group_kind", "group_name").distinct().collect())
    assert names == [("all", "All"), ("system", "gerrit"), ("system", "github"), ("team", "Infra"), ("team", "gerrit"), ("team", "infra")]


def test_gerrit_pages_and_winning_copy(spark):
    old = gerrit_change(5, "p/a", "NEW", "2026-09-01T00:00:00", "2026-09-02T00:00:00", [])
    new = gerrit_change(5, "p/a", "MERGED", "2026-09-01T00:00:00", "2026-09-03T00:00:00", [], submitted="2026-09-03T00:00:00")
    same_run_later_page = gerrit_change(5, "p/a", "ABANDONED", "2026-09-01T00:00:00", "2026-09-04T00:00:00", [])
    pages = [
        (2, ts("2026-09-05T00:00:00"), 0, 0, ts("2026-09-05T00:00:00"), 200, gerrit_body([new])),
        (2, ts("2026-09-05T00:00:00"), 0, 0, ts("2026-09-05T00:00:00"), 200, gerrit_body([new])),
        (2, ts("2026-09-05T00:00:00"), 1, 0, ts("2026-09-05T00:00:01"), 200, gerrit_body([same_run_later_page])),
        (1, ts("2026-09-02T00:00:00"), 0, 0, ts("2026-09-02T00:00:00"), 200, gerrit_body([old])),
        (3, ts("2026-09-01T00:00:00"), 0, 0, ts("2026-09-01T00:00:00"), 200, gerrit_body([])),
        (4, ts("2026-09-06T00:00:00"), 0, 0, ts("2026-09-06T00:00:00"), 200, "[]"),
    ]
    df = frames(spark, gerrit_pages=pages)["gerrit_change_pages"]
    assert P.gerrit_pages(df).count() == 3
    snap = SN.gerrit_snapshots(df).collect()
    assert len(snap) == 1 and snap[0]["status"] == "MERGED" and snap[0]["is_merged"]
    dedupe = SN.dedupe_changes(df, frames(spark)["github_pull_pages"]).collect()
    assert (dedupe[0]["fetch_id"], dedupe[0]["page"], dedupe[0]["copies"]) == (2, 0, 3)
