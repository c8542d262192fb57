"""Spark jobs against their DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from patchpulse.plans import jobs
from patchpulse.sources.catalog import INACCESSIBLE_PROJECTS_SQL
from patchpulse.sources.landed import TABLES
from patchpulse.sources.pages import UNUSABLE_PAGES_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    out = set()
    for r in rows:
        out.add(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return out


def test_page_validation_matches_sql(spark, folder):
    got = norm(tuple(r) for r in jobs.page_validation(spark, folder).collect())
    assert got == norm(duck(folder, UNUSABLE_PAGES_SQL))


def test_inaccessible_projects_match_sql(spark, folder):
    got = norm(tuple(r) for r in jobs.inaccessible_projects(spark, folder).collect())
    assert got == norm(duck(folder, INACCESSIBLE_PROJECTS_SQL))
