"""Exact deduplication of documents against a persistent index of text digests.

The index is a table of one row per distinct text: its SHA-256 digest and the
id of the document that stays.  It is bucketed by digest and sorted within
buckets.  A new load is reduced to distinct digests first, so a text with very
many copies is one row before any join.  Those rows are anti-joined with the
index by a sort-merge join that doesn't shuffle the index, and the new ones are
appended.  The whole plan is made of SQL functions.

Defined results for odd input: a null text counts as empty; equal texts differ
at most in the case of A-Z; of the equal texts of a load the largest id stays,
unless an earlier load brought the text already; rows that share both id and
text get the same verdict; a null id stays only if no row with an id has its
text; an empty load adds nothing.
"""

from __future__ import annotations

from hashlib import md5
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z only, as 32 bytes."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """The persistent index in ``folder``, created there if it is new.

    An existing index must be opened with the number of buckets it was made
    with.  About one bucket for each task of a join lets appends write one file
    per bucket.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark = spark
        self.table = "digest_index_" + md5(f"{buckets} {folder}".encode()).hexdigest()
        location = folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Add those of ``texts`` (digest, keep_id; one row per digest) that the index doesn't hold yet."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(
    docs: DataFrame, index: DigestIndex, scratch: ScratchTables, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add a load of documents to the index and say which of them stay.

    Returns one row per document: its id, ``keep_id`` (the document that holds
    its text in the index), ``group_size`` (rows of this load with the text),
    ``kept`` and ``digest``.  Running the same load again gives the same answer,
    since the index remembers which document it kept.
    """
    digests = scratch.save(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")))
    texts = scratch.save(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    index.append_new(texts)
    # Written out so that the last join shuffles both sides and a digest with very many copies can be split.
    verdicts = scratch.save(texts.drop("keep_id").join(index.rows().hint("merge"), "digest"))
    return digests.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def new_index(spark: SparkSession, scratch: ScratchTables) -> DigestIndex:
    """An empty index for one job, with as many buckets as the session's joins have tasks."""
    return DigestIndex(spark, f"{scratch.folder}/index", int(spark.conf.get("spark.sql.shuffle.partitions")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: whether it stays, and which document keeps its text."""
    scratch = ScratchTables(spark, "exact-dedup")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = deduplicate(docs, new_index(spark, scratch), scratch)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each text, with the columns it came with.

    Rows are told apart by id and text together, so those without an id, or
    with the same one, don't go because another of them is a copy.
    """
    scratch = ScratchTables(spark, "exact-dedup")
    found = scratch.save(deduplicate(docs, new_index(spark, scratch), scratch).select("doc_id", "digest", "kept"))
    gone = scratch.save(found.filter("not kept").select(F.col("doc_id").alias("gone_id"), F.col("digest").alias("gone_digest")).distinct())
    # Rows that agree in id and text are all kept so far.
    repeated = scratch.save(found.filter("kept").groupBy("digest").count().filter("count > 1").select(F.col("digest").alias("repeated")))
    scratch.keep(gone, repeated)
    digest = text_digest(docs["text"])
    left = docs.join(gone.hint("merge"), docs["doc_id"].eqNullSafe(gone["gone_id"]) & (digest == gone["gone_digest"]), "left_anti")
    if repeated.isEmpty():
        return left
    single = left.join(repeated, digest == repeated["repeated"], "left_anti")
    several = left.join(repeated, digest == repeated["repeated"], "left_semi")
    first = several.select(digest.alias("digest"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).dropDuplicates(["digest"])
    return single.union(first.select("row.*"))
