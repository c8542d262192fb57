"""Builders of small landed tables for tests: page bodies made from Python values."""

from __future__ import annotations

import json
from datetime import datetime, timezone

GUARD = ")]}'\n"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def gerrit_time(text: str) -> str:
    return ts(text).strftime("%Y-%m-%d %H:%M:%S.%f") + "000"


def github_time(text: str) -> str:
    return ts(text).strftime("%Y-%m-%dT%H:%M:%SZ")


def gerrit_change(number, project, status, created, updated, messages, revisions=1, submitted=None, branch="master", **extra):
    key = f"{project.replace('/', '%2F')}~{branch}~I{number:040d}"
    change = {
        "id": key,
        "change_id": f"I{number:040d}",
        "_number": number,
        "project": project,
        "branch": branch,
        "status": status,
        "created": gerrit_time(created),
        "updated": gerrit_time(updated),
        "revisions": {
            f"{number:02d}{r:038d}": {"_number": r, "created": gerrit_time(created), "kind": "REWORK"}
            for r in range(1, revisions + 1)
        },
        "messages": [
            {"id": f"m{number}-{i}", "date": gerrit_time(when), "message": text, "_revision_number": 1}
            for i, (when, text) in enumerate(messages)
        ],
        "topic": "unused",
    }
    if submitted:
        change["submitted"] = gerrit_time(submitted)
    change.update(extra)
    return change


def gerrit_body(changes) -> str:
    return GUARD + json.dumps(changes)


def pull(pr_id, number, project, created, updated, merged=None, branch="main"):
    return {
        "id": pr_id,
        "number": number,
        "state": "closed" if merged else "open",
        "title": "unused",
        "created_at": github_time(created),
        "updated_at": github_time(updated),
        "merged_at": github_time(merged) if merged else None,
        "url": f"https://git.test/api/repos/{project}/pulls/{number}",
        "commits_url": f"https://git.test/api/repos/{project}/pulls/{number}/commits",
        "comments_url": f"https://git.test/api/repos/{project}/issues/{number}/comments",
        "base": {"ref": branch, "repo": {"full_name": project}},
    }


def comments_body(rows) -> str:
    return json.dumps([{"id": cid, "created_at": github_time(when), "body": text} for cid, when, text in rows])


def commits_body(shas) -> str:
    return json.dumps([{"sha": s, "commit": {"message": "m", "author": {"date": "2026-09-20T00:00:00Z"}}} for s in shas])


def catalog_body(gerrit, github) -> str:
    def entries(rows):
        return [{"name": n, "team": t, "description": "d"} for n, t in rows]

    return json.dumps({"gerrit": entries(gerrit), "github": entries(github)})


GERRIT_PAGE_SCHEMA = "fetch_id bigint, run_ts timestamp, page bigint, attempt int, fetched_ts timestamp, http_status int, body string"
PULL_PAGE_SCHEMA = "fetch_id bigint, project string, run_ts timestamp, page bigint, attempt int, fetched_ts timestamp, http_status int, body string"
CHILD_PAGE_SCHEMA = "fetch_id bigint, project string, pr_id bigint, page bigint, attempt int, fetched_ts timestamp, http_status int, body string"
FETCH_LOG_SCHEMA = "fetch_id bigint, system string, project string, run_ts timestamp, request_url string, http_status int"
CATALOG_SCHEMA = "file_name string, loaded_ts timestamp, body string"
FILE_SCHEMA = "change_key string, revision_id string, file_name string, kind string, fetched_ts timestamp, body string"


def frames(spark, gerrit_pages=(), pull_pages=(), comment_pages=(), commit_pages=(), fetch_log=(), catalog="{}", file_bodies=()):
    """A mapping of landed table name to DataFrame, ready for ``LandedTables(spark, frames=...)``."""
    return {
        "gerrit_change_pages": spark.createDataFrame(list(gerrit_pages), GERRIT_PAGE_SCHEMA),
        "github_pull_pages": spark.createDataFrame(list(pull_pages), PULL_PAGE_SCHEMA),
        "github_comment_pages": spark.createDataFrame(list(comment_pages), CHILD_PAGE_SCHEMA),
        "github_commit_pages": spark.createDataFrame(list(commit_pages), CHILD_PAGE_SCHEMA),
        "fetch_log": spark.createDataFrame(list(fetch_log), FETCH_LOG_SCHEMA),
        "catalog_files": spark.createDataFrame([("projects.json", ts("2026-05-01T00:00:00"), catalog)], CATALOG_SCHEMA),
        "gerrit_file_bodies": spark.createDataFrame(list(file_bodies), FILE_SCHEMA),
    }
