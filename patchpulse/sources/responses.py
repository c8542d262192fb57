"""When each change got its first comment by another person.

Only the times and writers of comments are parsed, and their texts are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchpulse.functions.times import gerrit_ts, github_ts
from patchpulse.sources import pages as P
from patchpulse.sources import schemas
from patchpulse.sources.snapshots import children_of_current, gerrit_copies, gerrit_order, github_order, page_children

#: Accounts of CI systems, whose comments are no responses.
GERRIT_BOTS = (900001,)
GITHUB_BOTS = r"\[bot\]$"


def _is_other(writer: Column, author: Column) -> Column:
    return writer.isNotNull() & ~writer.eqNullSafe(author)


def gerrit_first_responses(change_pages: DataFrame, bots: Iterable[int] = GERRIT_BOTS) -> DataFrame:
    """Per current Gerrit change: change_key and ``response_ts``, null without a response."""
    c, ignored = F.col("c"), list(bots)

    def counts(m: Column) -> Column:
        writer = m["author"]["_account_id"]
        return _is_other(writer, c["owner"]["_account_id"]) & ~writer.isin(ignored) & (gerrit_ts(m["date"]) > gerrit_ts(c["created"]))

    first = F.array_min(F.transform(F.filter(c["messages"], counts), lambda m: gerrit_ts(m["date"])))
    found = gerrit_copies(change_pages, schemas.GERRIT_WRITERS_PAGE).groupBy(c["id"].alias("change_key"))
    return found.agg(F.max_by(F.struct(first.alias("response_ts")), gerrit_order()).alias("w")).select("change_key", "w.response_ts")


def github_first_responses(pull_pages: DataFrame, comment_pages: DataFrame, bots: str = GITHUB_BOTS) -> DataFrame:
    """Per current pull request with a response: change_key and ``response_ts``.  ``bots`` is a pattern for lower-case logins."""
    c = F.col("c")
    copies = P.exploded(pull_pages, schemas.GITHUB_WRITERS_PAGE, guarded=False, item="c").where(c["id"].isNotNull())
    header = F.struct("fetch_id", github_ts(c["created_at"]).alias("created_ts"), F.lower(c["user"]["login"]).alias("author"))
    pulls = copies.groupBy(c["id"].alias("pr_id")).agg(F.max_by(header, github_order()).alias("w"))
    pulls = pulls.select(F.col("pr_id").cast("string").alias("change_key"), "pr_id", "w.*")
    comments = page_children(comment_pages, schemas.GITHUB_WRITERS_PAGE, item="m").where("m.id is not null").select(
        "fetch_id", "pr_id", "page", "position", F.col("m.id").alias("comment_id"), github_ts(F.col("m.created_at")).alias("message_ts"), F.lower("m.user.login").alias("writer")
    )
    said = children_of_current(comments, pulls, "comment_id").join(pulls.select("change_key", "created_ts", "author"), "change_key")
    writer = F.col("writer")
    said = said.where(_is_other(writer, F.col("author")) & ~writer.rlike(bots) & (F.col("message_ts") > F.col("created_ts")))
    return said.groupBy("change_key").agg(F.min("message_ts").alias("response_ts"))
