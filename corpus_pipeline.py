"""The corpus pipeline: documents made fit for training, step by step.

Toxic documents go first, then exact and near copies; personal data gets
surrogates; and what is left is packed into sequences.  Each stage is written
as Parquet and read again by the next, so a failed run can resume from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.llm import exact_dedup, ngram_join, packing, pii, toxicity
from patchpulse.sources.scratch import ScratchTables


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_duplicates(spark, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.drop_near_duplicates(spark, docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced; ``n_chars`` follows the new text."""
    found = pii.replace_entities(docs, pii.secret_key(spark), ScratchTables(spark, "pii"))
    return found.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))).drop("n_replaced")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_rows(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("surrogates", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; returns the packed pieces with their token ids."""
    scratch = ScratchTables(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
