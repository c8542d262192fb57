"""Typed Gerrit tables from landed change pages: changes, revisions, comments and files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import gerrit_ts
from patchpulse.sources.snapshots import DEFAULT_GERRIT_URL, gerrit_snapshots

CHANGE_COLUMNS = (
    "change_key",
    "change_id",
    "number",
    "project",
    "branch",
    "status",
    "is_merged",
    "created_ts",
    "updated_ts",
    "merged_ts",
    "url",
    "review_url",
)


def gerrit_changes(change_pages: DataFrame, base_url: str = DEFAULT_GERRIT_URL) -> DataFrame:
    """The typed header of every current Gerrit change snapshot, all projects."""
    return gerrit_snapshots(change_pages, base_url=base_url).select(*CHANGE_COLUMNS)


def ingest_gerrit_pages(change_pages: DataFrame, base_url: str = DEFAULT_GERRIT_URL) -> DataFrame:
    """Current Gerrit changes with revision and comment counts and the winning fetch."""
    return gerrit_snapshots(change_pages, base_url=base_url).select(
        *CHANGE_COLUMNS, "revision_count", "message_count", "fetch_id"
    )


def gerrit_revisions(change_pages: DataFrame, base_url: str = DEFAULT_GERRIT_URL) -> DataFrame:
    """The patch sets of every current snapshot with commit hash, number, creation time and URL."""
    snaps = gerrit_snapshots(change_pages, base_url=base_url, revisions=True)
    rows = snaps.select("change_key", F.explode("revisions").alias("revision_id", "r"))
    return rows.select(
        "change_key",
        "revision_id",
        F.col("r._number").alias("revision_number"),
        gerrit_ts(F.col("r.created")).alias("created_ts"),
        F.concat(
            F.lit(base_url + "/changes/"), F.col("change_key"), F.lit("/revisions/"), F.col("revision_id")
        ).alias("url"),
    )


def patch_sets() -> Column:
    """The patch sets in the column ``revisions``, with number and creation time."""
    return F.transform(F.map_values("revisions"), lambda r: F.struct(r["_number"].alias("revision_number"), gerrit_ts(r["created"]).alias("created_ts")))


def placed_comments(messages: Column, text: bool = True) -> Column:
    """The comments of a change with their place and parsed time, and with their unchanged text if wanted."""

    def one(m: Column, i: Column) -> Column:
        fields = [m["id"].alias("message_id"), m["_revision_number"].alias("revision_number"), i.alias("position"), gerrit_ts(m["date"]).alias("message_ts")]
        return F.struct(*fields, *([m["message"].alias("text")] if text else []))

    return F.transform(messages, one)


def gerrit_messages(change_pages: DataFrame, text: bool = True) -> DataFrame:
    """The comments of every current snapshot in arrival order, text byte for byte (or none)."""
    snaps = gerrit_snapshots(change_pages, messages=lambda m: placed_comments(m, text))
    return snaps.select("change_key", F.explode("messages").alias("m")).select("change_key", "m.*")


def revision_files(change_pages: DataFrame, file_bodies: DataFrame) -> DataFrame:
    """Each file listed in a current revision with its landed diff and decoded content.

    Among several landed bodies of one kind the latest ``fetched_ts`` wins; a
    missing body or invalid base64 gives null.  Both sides are keyed by
    (change, revision, file), so the join is an ordinary shuffle join.
    """
    snaps = gerrit_snapshots(change_pages, revisions=True)
    listed = snaps.select("change_key", F.explode("revisions").alias("revision_id", "r")).select(
        "change_key", "revision_id", F.explode(F.map_keys("r.files")).alias("file_name")
    )
    key = ["change_key", "revision_id", "file_name"]
    latest = file_bodies.groupBy(*key).agg(
        F.max_by(F.when(F.col("kind") == "diff", F.col("body")), F.when(F.col("kind") == "diff", F.col("fetched_ts"))).alias("diff_body"),
        F.max_by(
            F.when(F.col("kind") == "content", F.col("body")), F.when(F.col("kind") == "content", F.col("fetched_ts"))
        ).alias("content_body"),
    )
    return listed.join(latest, key, "left").select(
        *key,
        F.substring(F.col("diff_body"), F.lit(6), F.length("diff_body")).alias("diff_json"),
        F.try_to_binary(F.col("content_body"), F.lit("base64")).alias("content"),
    )
