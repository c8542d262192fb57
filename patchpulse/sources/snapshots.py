"""Current snapshots: one winning copy per change out of overlapping landed pages.

A change appears once per page that lists it: in every run that re-read it,
again when a page repeats the previous page's last element, and again when a
row landed twice.  Its *current snapshot* is the copy from the fetch with the
latest ``run_ts`` (ties: larger ``fetch_id``); inside that fetch Gerrit keeps
the first copy (lowest page, attempt, position) and GitHub the last.

The winner is chosen with ``max_by`` grouped by change key.  Spark runs it as a
partial aggregate before the shuffle, so each map task forwards at most one
copy per change, and the copy is already reduced: callers pass a projection of
the comment array (see ``gerrit_snapshots``) so that long comment text can be
turned into flags and numbers before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import gerrit_ts, github_ts
from patchpulse.sources import pages as P
from patchpulse.sources import schemas

DEFAULT_GERRIT_URL = "https://review.corvid.test"

_COPY_ID = ("fetch_id", "run_ts", "page", "attempt", "position")


def gerrit_copies(change_pages: DataFrame, schema=schemas.GERRIT_PAGE) -> DataFrame:
    """Every element of every readable Gerrit page: copy identity plus the parsed change ``c``."""
    return P.exploded(change_pages, schema, guarded=True, item="c").where(
        F.col("c.id").isNotNull()
    ).withColumn("position", F.col("position").cast("int"))


def github_pull_copies(pull_pages: DataFrame) -> DataFrame:
    """Every element of every readable GitHub pull listing page, tagged with the listed project."""
    return P.exploded(pull_pages, schemas.GITHUB_PULL_PAGE, guarded=False, item="c").where(
        F.col("c.id").isNotNull()
    ).withColumn("position", F.col("position").cast("int"))


def _count(collection: Column) -> Column:
    """Number of entries of an array or map; 0 when it is null."""
    return F.when(collection.isNull(), F.lit(0)).otherwise(F.size(collection)).cast("bigint")


def gerrit_order() -> Column:
    return F.struct(
        F.col("run_ts"), F.col("fetch_id"), -F.col("page"), -F.col("attempt"), -F.col("position")
    )


def github_order() -> Column:
    return F.struct(F.col("run_ts"), F.col("fetch_id"), F.col("page"), F.col("attempt"), F.col("position"))


def _pick(copies: DataFrame, key: Column, order: Column, payload: list[Column]) -> DataFrame:
    value = F.struct(*[F.col(c) for c in _COPY_ID], *payload)
    return copies.groupBy(key.alias("change_key")).agg(F.max_by(value, order).alias("w")).select(
        "change_key", "w.*"
    )


def gerrit_header(base_url: str = DEFAULT_GERRIT_URL) -> list[Column]:
    """Typed header columns of a Gerrit change copy ``c``."""
    c = F.col("c")
    return [
        c["change_id"].alias("change_id"),
        c["_number"].alias("number"),
        c["project"].alias("project"),
        c["branch"].alias("branch"),
        c["status"].alias("status"),
        (F.coalesce(c["status"], F.lit("")) == "MERGED").alias("is_merged"),
        gerrit_ts(c["created"]).alias("created_ts"),
        gerrit_ts(c["updated"]).alias("updated_ts"),
        gerrit_ts(c["submitted"]).alias("merged_ts"),
        F.concat(F.lit(base_url + "/changes/"), c["id"]).alias("url"),
        F.concat(F.lit(base_url + "/"), c["_number"].cast("string")).alias("review_url"),
        _count(c["revisions"]).alias("revision_count"),
        _count(c["messages"]).alias("message_count"),
    ]


def gerrit_snapshots(
    change_pages: DataFrame,
    *,
    base_url: str = DEFAULT_GERRIT_URL,
    messages: Callable[[Column], Column] | None = None,
    revisions: bool = False,
) -> DataFrame:
    """One row per Gerrit change key holding its current snapshot.

    ``messages`` maps the array of comments to what is kept of it as
    ``messages``; it runs before the shuffle.  With ``revisions`` the revision
    map is kept as ``revisions``.  Without either, only the header is parsed,
    which skips all comment text.
    """
    light = messages is None and not revisions
    copies = gerrit_copies(change_pages, schemas.GERRIT_HEADER_PAGE if light else schemas.GERRIT_PAGE)
    payload = gerrit_header(base_url)
    if messages is not None:
        payload.append(messages(F.col("c.messages")).alias("messages"))
    if revisions:
        payload.append(F.col("c.revisions").alias("revisions"))
    return _pick(copies, F.col("c.id"), gerrit_order(), payload)


def github_header() -> list[Column]:
    c = F.col("c")
    return [
        c["id"].alias("pr_id"),
        c["number"].alias("number"),
        F.col("project"),
        c["base"]["ref"].alias("branch"),
        c["state"].alias("state"),
        c["merged_at"].isNotNull().alias("is_merged"),
        github_ts(c["created_at"]).alias("created_ts"),
        github_ts(c["updated_at"]).alias("updated_ts"),
        github_ts(c["merged_at"]).alias("merged_ts"),
        c["url"].alias("url"),
        c["commits_url"].alias("commits_url"),
        c["comments_url"].alias("comments_url"),
    ]


def github_snapshots(pull_pages: DataFrame) -> DataFrame:
    """One row per pull request id holding its current snapshot, ``change_key`` is the id as text."""
    copies = github_pull_copies(pull_pages)
    return _pick(copies, F.col("c.id").cast("string"), github_order(), github_header())


def copies_by_run(change_pages: DataFrame, pull_pages: DataFrame) -> DataFrame:
    """The newest copy of each change in each run that lists it: system, change_key, run_ts, project, is_open, created_ts, updated_ts."""

    def newest(copies: DataFrame, system: str, key: Column, order: Column, header: list[Column], is_open: Column) -> DataFrame:
        typed = copies.select(key.cast("string").alias("change_key"), "run_ts", order.alias("order"), is_open.alias("is_open"), F.struct(*header).alias("h"))
        value = F.struct("h.project", "is_open", "h.created_ts", "h.updated_ts")
        return typed.groupBy("change_key", "run_ts").agg(F.max_by(value, "order").alias("w")).select(F.lit(system).alias("system"), "change_key", "run_ts", "w.*")

    open_ = lambda state, value: F.coalesce(state == value, F.lit(False))
    gerrit = newest(gerrit_copies(change_pages, schemas.GERRIT_HEADER_PAGE), "gerrit", F.col("c.id"), gerrit_order(), gerrit_header(), open_(F.col("c.status"), "NEW"))
    return gerrit.union(newest(github_pull_copies(pull_pages), "github", F.col("c.id"), github_order(), github_header(), open_(F.col("c.state"), "open")))


def dedupe_changes(change_pages: DataFrame, pull_pages: DataFrame) -> DataFrame:
    """Where each change's current snapshot came from, and how many distinct copies were landed."""

    def winners(copies: DataFrame, system: str, key: Column, order: Column) -> DataFrame:
        where = F.struct(*[F.col(c) for c in ("fetch_id", "run_ts", "page", "position")])
        copy_id = F.struct("fetch_id", "page", "attempt", "position")
        return copies.groupBy(key.alias("change_key")).agg(
            F.max_by(where, order).alias("w"), F.count_distinct(copy_id).alias("copies")
        ).select(F.lit(system).alias("system"), "change_key", "w.*", "copies")

    gerrit = winners(gerrit_copies(change_pages, schemas.GERRIT_HEADER_PAGE), "gerrit", F.col("c.id"), gerrit_order())
    github = winners(github_pull_copies(pull_pages), "github", F.col("c.id").cast("string"), github_order())
    return gerrit.unionByName(github)


def page_children(pages: DataFrame, schema, item: str = "item") -> DataFrame:
    """Elements of readable per-pull-request pages (comments or commits) with page and index."""
    return P.exploded(pages, schema, guarded=False, item=item).withColumn(
        "position", F.col("position").cast("int")
    )


def children_of_current(children: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """Keep child elements landed in the winning fetch of their pull request, once per ``id_col``.

    The join shuffles on (fetch_id, pr_id); the following aggregation groups on
    a superset of those keys, so Spark reuses that partitioning instead of
    shuffling again.  Among copies of one element the earliest (page, index)
    gives its place.
    """
    winners = current.select("change_key", F.col("pr_id"), F.col("fetch_id"))
    joined = children.join(winners, ["fetch_id", "pr_id"], "inner")
    fields = [c for c in children.columns if c not in ("fetch_id", "pr_id", "page", "position", "attempt", "fetched_ts")]
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), F.struct("page", "position"))
    return joined.groupBy("fetch_id", "pr_id", "change_key", F.col(id_col).alias("_id")).agg(
        first.alias("w"), F.min(F.struct("page", "position")).alias("place")
    ).select("fetch_id", "pr_id", "change_key", "place", "w.*")
