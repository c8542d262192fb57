"""Access to the landed response tables.

A fetcher outside this library saves every API response as one row of a
Parquet table.  ``LandedTables`` names those tables under one folder (or any
mapping of name to DataFrame, which tests and streams use) and reads them
lazily, so a job only scans the tables it touches.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "catalog_files",
    "fetch_log",
    "gerrit_change_pages",
    "gerrit_file_bodies",
    "github_pull_pages",
    "github_comment_pages",
    "github_commit_pages",
)
PAGE_TABLES = ("gerrit_change_pages", "github_pull_pages", "github_comment_pages", "github_commit_pages")


class LandedTables:
    """The landed tables of one review history, read from a folder or given as DataFrames.

    With ``since``, only pages fetched from then on are scanned.  A change that
    was updated since then was also fetched since then, with its comments, so a
    report on a trailing window needs no older pages.

    The session setting ``spark.patchpulse.parse.tasks`` deals page rows to that many
    tasks before they are parsed.  It is for small tables stored in few row
    groups; unset, nothing is shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        since: datetime | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.since = since
        self._frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no landed table {name!r}")
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        if name in PAGE_TABLES:
            if tasks := self.spark.conf.get("spark.patchpulse.parse.tasks", None):
                rows = rows.repartition(int(tasks))
            if self.since is not None:
                rows = rows.where(F.col("fetched_ts") >= F.lit(self.since))
        return rows

    def with_tables(self, **frames: DataFrame) -> LandedTables:
        merged = {**self._frames, **frames}
        return LandedTables(self.spark, self.folder, merged)

    @property
    def catalog_files(self) -> DataFrame:
        return self.table("catalog_files")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def gerrit_change_pages(self) -> DataFrame:
        return self.table("gerrit_change_pages")

    @property
    def gerrit_file_bodies(self) -> DataFrame:
        return self.table("gerrit_file_bodies")

    @property
    def github_pull_pages(self) -> DataFrame:
        return self.table("github_pull_pages")

    @property
    def github_comment_pages(self) -> DataFrame:
        return self.table("github_comment_pages")

    @property
    def github_commit_pages(self) -> DataFrame:
        return self.table("github_commit_pages")
