"""Exact top-k search by inner product, with whole blocks of vectors pruned by bounds.

Vectors are sorted so that similar ones are near each other, and cut into
shards and those into blocks.  For each component a block knows its largest and smallest value, whose
products with the query sum up to a bound on every score in the block.  A query
visits the blocks of a shard from the highest bound down and scores their rows
until the next bound is below its k-th best score.  The best of all shards are
then merged.  Queries come in chunks, so a task holds one shard and one chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer components as rows, with zeros after shorter vectors."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int, block: int) -> pd.DataFrame:
    """The k best rows of one shard for each query, by score and then by smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max([1, *rows["vector"].map(len), *queries["vector"].map(len)])
    vectors, wanted = _matrix(rows["vector"], width), _matrix(queries["vector"], width)
    if width * float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2**53:
        vectors, wanted = vectors.astype(float), wanted.astype(float)  # exact, and much faster
    ids, starts = rows["vec_id"].to_numpy(), np.arange(0, len(rows), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(wanted, 0) @ high.T + np.minimum(wanted, 0) @ low.T
    found = []
    for query, vector, bound in zip(queries["vec_id"], wanted, bounds, strict=True):
        best_scores, best_ids = np.zeros(0, vectors.dtype), np.zeros(0, ids.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(best_scores) == k and bound[b] < best_scores[-1]:
                break
            part = slice(starts[b], starts[b] + block)
            others = ids[part] != query
            scores = np.concatenate([best_scores, (vectors[part] @ vector)[others]])
            candidates = np.concatenate([best_ids, ids[part][others]])
            order = np.lexsort((candidates, -scores))[:k]
            best_scores, best_ids = scores[order], candidates[order]
        found += [(query, i, int(s)) for i, s in zip(best_ids, best_scores, strict=True)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def top_matches(
    vectors: DataFrame, is_query: str, scratch: ScratchTables, k: int = 5, scale: int = 256, shard: int = 4096, block: int = 128, chunk: int = 2048
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that meets ``is_query``, the k best other rows.

    Components count as floor(scale * x).  Returns query_id, rank from 1,
    vec_id, score; ties go to the smaller vec_id.  If there are fewer than k
    other rows, all are returned.

    Vectors that are null or hold null or non-finite components take no part.
    Vectors of different lengths are compared as if zeros followed the shorter
    one.  Rows that share an id count as one, with the smallest of their
    vectors, so an id is one query and takes one rank at most.
    """
    whole = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    usable = vectors.select("vec_id", "embedding").filter(whole)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # Vectors with the same largest components point the same way.
    strongest = F.expr("slice(reverse(array_sort(transform(vector, (x, i) -> struct(x, i)))), 1, 2).i")
    rows = scratch.save(usable.select("vec_id", vector.alias("vector")).withColumn("place", strongest))
    n, named, ids = rows.agg(F.count("*"), F.count("vec_id"), F.countDistinct("vec_id")).first()
    if ids < named:
        least = rows.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("vector", "place")).alias("least"))
        rows = scratch.save(least.select("vec_id", "least.*").union(rows.filter("vec_id is null")))
    ordered = rows.repartitionByRange(max(1, -(-n // shard)), "place", "vec_id").sortWithinPartitions("place", "vec_id")
    numbered = ordered.select("vec_id", "vector", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("at"))
    shards = scratch.save(numbered)
    chunks = max(1, n // 50 // chunk)
    wanted = shards.filter(is_query).select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"))
    last = shards.agg(F.max("shard")).first()[0] or 0
    # Every chunk of queries meets every shard once.
    left = wanted.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last)))).groupBy("chunk", "shard")
    right = shards.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).groupBy("chunk", "shard")

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return search_shard(queries, rows.sort_values("at"), k, block)

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0", ScratchTables(spark, "topk"))
