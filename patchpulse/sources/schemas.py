"""Declared JSON schemas of the landed API responses.

Bodies are always parsed with these schemas and never inferred: inference
would turn the hash-keyed revision map into one column per commit.  Fields not
listed here are ignored by the parser.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

GERRIT_MESSAGE = StructType(
    [
        StructField("id", StringType()),
        StructField("date", StringType()),
        StructField("message", StringType()),
        StructField("_revision_number", IntegerType()),
    ]
)

GERRIT_REVISION = StructType(
    [
        StructField("_number", IntegerType()),
        StructField("created", StringType()),
        # Only the file names are used; each value is kept as raw JSON text.
        StructField("files", MapType(StringType(), StringType())),
    ]
)

GERRIT_CHANGE = StructType(
    [
        StructField("id", StringType()),
        StructField("change_id", StringType()),
        StructField("_number", LongType()),
        StructField("project", StringType()),
        StructField("branch", StringType()),
        StructField("status", StringType()),
        StructField("created", StringType()),
        StructField("updated", StringType()),
        StructField("submitted", StringType()),
        StructField("revisions", MapType(StringType(), GERRIT_REVISION)),
        StructField("messages", ArrayType(GERRIT_MESSAGE)),
        StructField("_more_changes", BooleanType()),
    ]
)

GERRIT_PAGE = ArrayType(GERRIT_CHANGE)

# The change header alone: comment text and file lists are skipped by the parser.
GERRIT_HEADER = StructType(
    [f for f in GERRIT_CHANGE.fields if f.name not in ("revisions", "messages")]
    + [
        StructField("revisions", MapType(StringType(), StructType([StructField("_number", IntegerType())]))),
        StructField("messages", ArrayType(StructType([StructField("id", StringType())]))),
    ]
)

GERRIT_HEADER_PAGE = ArrayType(GERRIT_HEADER)

GITHUB_PULL = StructType(
    [
        StructField("id", LongType()),
        StructField("number", LongType()),
        StructField("state", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
        StructField("merged_at", StringType()),
        StructField("url", StringType()),
        StructField("commits_url", StringType()),
        StructField("comments_url", StringType()),
        StructField(
            "base",
            StructType(
                [
                    StructField("ref", StringType()),
                    StructField("repo", StructType([StructField("full_name", StringType())])),
                ]
            ),
        ),
    ]
)

GITHUB_PULL_PAGE = ArrayType(GITHUB_PULL)

GITHUB_COMMENT = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("body", StringType()),
    ]
)

GITHUB_COMMENT_PAGE = ArrayType(GITHUB_COMMENT)

GITHUB_COMMIT = StructType(
    [
        StructField("sha", StringType()),
        StructField(
            "commit",
            StructType([StructField("author", StructType([StructField("date", StringType())]))]),
        ),
    ]
)

GITHUB_COMMIT_PAGE = ArrayType(GITHUB_COMMIT)

# Who wrote a change and its comments, and when; texts are skipped by the parser.
GERRIT_ACCOUNT = StructType([StructField("_account_id", LongType())])

GERRIT_WRITERS_PAGE = ArrayType(
    StructType(
        [
            StructField("id", StringType()),
            StructField("created", StringType()),
            StructField("owner", GERRIT_ACCOUNT),
            StructField("messages", ArrayType(StructType([StructField("date", StringType()), StructField("author", GERRIT_ACCOUNT)]))),
        ]
    )
)

# Pull requests and their comments name their writers alike.
GITHUB_WRITERS_PAGE = ArrayType(
    StructType(
        [
            StructField("id", LongType()),
            StructField("created_at", StringType()),
            StructField("user", StructType([StructField("login", StringType())])),
        ]
    )
)

CATALOG_ENTRY = StructType(
    [
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("team", StringType()),
    ]
)

CATALOG = StructType(
    [
        StructField("gerrit", ArrayType(CATALOG_ENTRY)),
        StructField("github", ArrayType(CATALOG_ENTRY)),
    ]
)
