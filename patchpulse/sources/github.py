"""Typed GitHub tables from landed pull, comment and commit pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.functions.times import github_ts
from patchpulse.operators.extract import comment_events
from patchpulse.sources import schemas
from patchpulse.sources.snapshots import children_of_current, github_snapshots, page_children

PULL_COLUMNS = (
    "change_key",
    "pr_id",
    "number",
    "project",
    "branch",
    "state",
    "is_merged",
    "created_ts",
    "updated_ts",
    "merged_ts",
    "url",
)


def github_pull_requests(pull_pages: DataFrame) -> DataFrame:
    """The typed current snapshot of every pull request, all states and projects."""
    return github_snapshots(pull_pages).select(*PULL_COLUMNS, "commits_url", "comments_url")


def comment_elements(comment_pages: DataFrame, text: bool = True) -> DataFrame:
    """Comment elements of readable comment pages: (fetch_id, pr_id, page, position, comment_id, message_ts), with text if wanted."""
    rows = page_children(comment_pages, schemas.GITHUB_COMMENT_PAGE, item="cm")
    columns = [F.col("cm.id").alias("comment_id"), github_ts(F.col("cm.created_at")).alias("message_ts")]
    columns += [F.col("cm.body").alias("text")] if text else []
    return rows.select("fetch_id", "pr_id", "page", "position", *columns).where(F.col("comment_id").isNotNull())


def telling_comments(comment_pages: DataFrame, read: Callable[[Column, str], Column] = comment_events) -> DataFrame:
    """Comment elements that report something, as typed values in place of their text.

    ``read`` maps an array of comments to what they report.  It runs where the
    page is parsed, so texts never meet their pull requests in a shuffle.
    """
    rows = page_children(comment_pages, schemas.GITHUB_COMMENT_PAGE, item="cm")
    comment = F.struct(F.col("cm.id").alias("id"), F.col("cm.created_at").alias("date"), F.col("cm.body").alias("message"))
    found = rows.select("fetch_id", "pr_id", "page", "position", "fetched_ts", F.inline(read(F.array(comment), "github")))
    return found.withColumnRenamed("message_id", "comment_id").where(F.col("comment_id").isNotNull())


def github_comments(pull_pages: DataFrame, comment_pages: DataFrame, text: bool = True) -> DataFrame:
    """The comments of every current pull request, numbered by page then index, with their text if wanted."""
    comments = children_of_current(comment_elements(comment_pages, text), github_snapshots(pull_pages), "comment_id")
    # A pull request's comments are ranked within that pull request only.
    order = Window.partitionBy("change_key").orderBy(F.col("place"), F.col("comment_id"))
    return comments.select(
        "change_key",
        "comment_id",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "message_ts",
        *(["text"] if text else []),
    )


def commit_elements(commit_pages: DataFrame) -> DataFrame:
    rows = page_children(commit_pages, schemas.GITHUB_COMMIT_PAGE, item="cm")
    return rows.select(
        "fetch_id",
        "pr_id",
        "page",
        "position",
        "fetched_ts",
        F.col("cm.sha").alias("sha"),
        github_ts(F.col("cm.commit.author.date")).alias("author_ts"),
    ).where(F.col("sha").isNotNull())


def github_commits(pull_pages: DataFrame, commit_pages: DataFrame) -> DataFrame:
    """The commits of every current pull request, numbered by page then index."""
    commits = children_of_current(commit_elements(commit_pages), github_snapshots(pull_pages), "sha")
    order = Window.partitionBy("change_key").orderBy(F.col("place"), F.col("sha"))
    return commits.select(
        "change_key",
        "sha",
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "author_ts",
    )


def child_counts(
    pulls: DataFrame, comment_pages: DataFrame, commit_pages: DataFrame, comments: bool = True
) -> DataFrame:
    """Distinct commits and comments of each current pull request's winning fetch.

    Only identifiers travel: elements are reduced to (fetch_id, pr_id, id) and
    counted per fetch and pull request before meeting the pull requests.
    """

    def counted(elements: DataFrame, id_col: str, name: str) -> DataFrame:
        return elements.groupBy("fetch_id", "pr_id").agg(F.count_distinct(id_col).alias(name))

    commits = counted(commit_elements(commit_pages).select("fetch_id", "pr_id", "sha"), "sha", "revision_count")
    keyed = pulls.select("change_key", "pr_id", "fetch_id").join(commits, ["fetch_id", "pr_id"], "left")
    columns = ["change_key", F.coalesce("revision_count", F.lit(0)).cast("bigint").alias("revision_count")]
    if comments:
        ids = comment_elements(comment_pages, text=False)
        keyed = keyed.join(counted(ids, "comment_id", "comment_count"), ["fetch_id", "pr_id"], "left")
        columns.append(F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"))
    return keyed.select(*columns)


def ingest_github_pages(pull_pages: DataFrame, comment_pages: DataFrame, commit_pages: DataFrame) -> DataFrame:
    """Current pull requests with distinct commit and comment counts and the winning fetch."""
    pulls = github_snapshots(pull_pages)
    counts = child_counts(pulls, comment_pages, commit_pages)
    return pulls.join(counts, "change_key", "left").select(
        *PULL_COLUMNS, "revision_count", "comment_count", "fetch_id"
    )
