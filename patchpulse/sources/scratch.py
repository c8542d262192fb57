"""Intermediate tables in the storage that every executor can read.

``ScratchTables`` writes a DataFrame as Parquet and reads it back.  That cuts
the lineage (a lost executor re-reads files instead of repeating the work
before them) and lets several branches of a job share one result.  The folder
lies in ``spark.checkpoint.dir``; a session without that setting, as in tests,
uses its warehouse folder.  A job deletes tables that it no longer needs; the
rest is removed when the application ends.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files: ``spark.checkpoint.dir``, else a folder in the warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder.rstrip("/") if folder else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it wants it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


class ScratchTables:
    """Parquet tables of one job, in a new folder of its own."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._files, path = file_system(spark, self.folder)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        self._saved: dict[str, DataFrame] = {}
        self._numbers = count(1)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back from storage."""
        path = f"{self.folder}/{next(self._numbers)}"
        df.write.parquet(path)
        self._saved[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._saved[path]

    def keep(self, *tables: DataFrame) -> None:
        """Delete what ``save`` has written so far, except for ``tables`` as it returned them."""
        for path in [p for p, df in self._saved.items() if not any(df is t for t in tables)]:
            del self._saved[path]
            self._files.delete(file_system(self.spark, path)[1], True)
