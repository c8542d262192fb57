"""What the report jobs leave in storage, read back."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow
from patchpulse.plans import jobs
from patchpulse.plans.report import written_groups
from patchpulse.sources import pages


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_documents_are_written_by_range_and_slug(spark, folder, tmp_path):
    returned = {r["slug"]: json.loads(r["document"]) for r in jobs.json_report(spark, folder, str(tmp_path)).collect()}
    files = {f.stem: json.loads(f.read_text()) for f in (tmp_path / "last_7d").glob("*.json")}
    assert "index" in files and files.items() <= returned.items()
    skipped = {r["slug"] for r in spark.read.parquet(str(tmp_path / "last_7d" / "skipped")).collect()}
    assert returned.keys() - files.keys() <= skipped
    schema = files["index"]["schema"]
    assert set(schema) == {"fields", "primaryKey"} and {f["type"] for f in schema["fields"][1:]} == {"number"}


def test_reports_list_only_written_groups(spark, folder, tmp_path):
    manifest = {r["slug"]: r["series_rows"] for r in jobs.write_reports(spark, folder, str(tmp_path)).collect()}
    written = {unquote(f.name.partition("=")[2]) for f in (tmp_path / "group_summary" / "range_label=last_7d").glob("slug=*")}
    assert written <= manifest.keys() and manifest.keys() - written <= {"index", "gerrit", "github"}
    series = spark.read.parquet(str(tmp_path / "series")).groupBy("slug").count().collect()
    assert {r["slug"]: r["count"] for r in series} == {slug: n for slug, n in manifest.items() if n}
    wm = jobs.window(spark, folder)
    assert {r["slug"] for r in written_groups(wm).collect()} == manifest.keys()


def test_ingested_tables_are_written(spark, folder, tmp_path):
    gerrit = jobs.ingest_gerrit_pages(spark, folder, out_dir=f"{tmp_path}/gerrit")
    assert gerrit.agg(F.sum("message_count")).first()[0] == spark.read.parquet(f"{tmp_path}/gerrit/messages").count()
    github = jobs.ingest_github_pages(spark, folder, f"{tmp_path}/github")
    assert github.agg(F.sum("comment_count")).first()[0] == spark.read.parquet(f"{tmp_path}/github/comments").count()
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/github/refused").collect()] == ["edge/private-keys"]
    both = [spark.read.parquet(f"{tmp_path}/{s}/quarantine").count() for s in ("gerrit", "github")]
    assert sum(both) == jobs.page_validation(spark, folder).count()


def test_windows_scan_only_pages_fetched_since_their_start(spark, folder):
    for hours in (24, 720):
        w = ReportWindow(jobs.AS_OF, hours)
        pruned, full = jobs.window(spark, folder, range_hours=hours), jobs.model(spark, folder).window(w)
        assert sorted(pruned.rates.collect()) == sorted(full.rates.collect())
    plan = pruned.model.tables.gerrit_change_pages._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_ts" in plan


def test_text_after_the_array_makes_a_page_unreadable(spark):
    bodies = ['[{"id":1}] trailing', "[1]", "[]", '{"id":1}', '[{"id":1}', ' [{"id":"x"}]\n']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(pages._usable(F.col("body"), False))
    assert [r[0] for r in rows.collect()] == [False, True, True, False, False, True]


def test_a_group_that_becomes_empty_keeps_only_its_message(spark, folder, tmp_path):
    pages = lambda table: {unquote(f.name.partition("=")[2]) for f in (tmp_path / table / "range_label=last_7d").glob("slug=*")}
    before = {r["slug"]: r for r in jobs.write_reports_empty_groups(spark, folder, str(tmp_path)).collect()}
    filled = {slug for slug, r in before.items() if r["series_rows"]}
    assert pages("series") == filled and pages("message") == {slug for slug, r in before.items() if r["is_empty"]}
    # A window that begins after the last change: Gerrit projects have nothing to report.
    after = {r["slug"]: r for r in jobs.write_reports_empty_groups(spark, folder, str(tmp_path), as_of=datetime(2027, 1, 1)).collect()}
    emptied = {slug for slug in filled if after[slug]["is_empty"]}
    assert "gerrit" in emptied <= pages("message") and not pages("series")
    assert after.keys() == before.keys()
    assert {r["message"] for r in after.values() if r["is_empty"]} == {"No projects in this group"}


def test_declared_fields_are_those_of_the_documents(spark, folder):
    docs = {(r["group_kind"], r["group_name"]): json.loads(r["document"])["schema"] for r in jobs.series_json(spark, folder).collect()}
    got = {(r["group_kind"], r["group_name"], r["position"]): (r["name"], r["type"], r["is_key"]) for r in jobs.series_json_schema(spark, folder).collect()}
    assert got == {(*g, k): (f["name"], f["type"], f["name"] in s["primaryKey"]) for g, s in docs.items() for k, f in enumerate(s["fields"], 1)}
