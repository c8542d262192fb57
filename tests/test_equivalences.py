"""Jobs that must agree with each other on the smallest sample scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from patchpulse.functions.times import ReportWindow, range_label
from patchpulse.plans import jobs
from patchpulse.plans.report import multi_range_report

KEY = ["group_kind", "group_name", "bucket"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_range_labels():
    assert [range_label(h) for h in (24, 25, 36, 168, 720)] == ["last_24h", "last_1d", "last_1.5d", "last_7d", "last_30d"]


def test_each_range_equals_its_own_report(spark, folder):
    model = jobs.model(spark, folder)
    both = multi_range_report(model, ranges=(24, 168))
    for hours in (24, 168):
        alone = jobs.window_report(spark, folder, range_hours=hours)
        part = both.where(F.col("range_hours") == hours).drop("range_hours", "range_label")
        assert as_set(part) == as_set(alone)


def test_rates_add_up(spark, folder):
    rates = jobs.series_rates(spark, folder)
    for r in rates.collect():
        assert round(r["pct_success"] + r["pct_failure"], 9) in (0.0, 100.0)


def test_series_sums_equal_fact_sums(spark, folder):
    wm = jobs.window(spark, folder)
    start = wm.w.start_col()
    facts = wm.facts.where(F.col("ts") > start).agg(F.sum("created"), F.sum("ci_success")).first()
    series = wm.series.where(F.col("group_kind") == "all").agg(F.sum("created"), F.sum("ci_success")).first()
    assert tuple(facts) == tuple(series)


def test_gaps_are_filled_between_first_and_last_bucket(spark, folder):
    wm = jobs.window(spark, folder)
    for g in wm.filled.groupBy("group_kind", "group_name").agg(
        F.count("*").alias("n"), F.min("bucket").alias("lo"), F.max("bucket").alias("hi")
    ).collect():
        assert g["n"] == (g["hi"] - g["lo"]).days + 1


def test_window_start_is_inclusive_for_changes(spark, folder):
    wm = jobs.window(spark, folder)
    assert wm.selected.where(F.col("updated_ts") < wm.w.start_col()).count() == 0
    assert ReportWindow(range_hours=24).hourly and not ReportWindow().hourly
