"""Chat logs turned into training texts, without snapshots of the same conversation.

A chat service logs a conversation anew after each turn, so most logs are the
beginning of a longer one.  Every turn gets a hash of all turns up to it.  A
conversation whose last hash occurs inside a longer conversation is dropped by
an anti-join, equal conversations are reduced to one, and the rest is rendered.

Running values are computed in blocks of turns and carried from block to block,
so a conversation that holds a large part of all turns is spread over tasks.
The whole plan is made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

#: Turns per block, and per part of a rendered conversation.
BLOCK = 512


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``at`` (1 for the first turn) and the hashes ``p1`` and ``p2`` of all turns up to each one."""
    block = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))))
    sizes = block.groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "h")
    placed = block.join(starts, ["conv_id", "block"]).withColumn("at", F.col("start") + F.row_number().over(inside))
    for k in (1, 2):
        placed = placed.withColumn(f"own{k}", F.xxhash64(F.lit(k), "at", "h"))
    totals = placed.groupBy("conv_id", "block").agg(*(F.bit_xor(f"own{k}").alias(f"sum{k}") for k in (1, 2)))
    carried = totals.select("conv_id", "block", *(F.coalesce(F.expr(f"bit_xor(sum{k})").over(before), F.lit(0)).alias(f"carry{k}") for k in (1, 2)))
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.join(carried, ["conv_id", "block"])
    for k in (1, 2):
        hashed = hashed.withColumn(f"p{k}", F.bit_xor(f"own{k}").over(running).bitwiseXOR(F.col(f"carry{k}")))
    return hashed.select("conv_id", "at", "p1", "p2", "role", "text")


def maximal_conversations(turns: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The turns (conv_id, at, role, text) of conversations that aren't the beginning of another one.

    Of equal conversations the one with the smallest id stays.  Null roles and
    texts count as empty.  Repeated rows are one turn; different rows with the
    same turn number follow each other in a fixed order; turns without a number
    come first.  Rows without a conversation id belong to no conversation and
    are left out.
    """
    plain = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    distinct = plain.withColumn("h", F.sha2(F.concat_ws("\x1f", "role", "text"), 256)).dropDuplicates(["conv_id", "turn", "h"])
    hashed = scratch.save(_with_prefix_hashes(distinct))
    ends = scratch.save(hashed.groupBy("conv_id").agg(F.max(F.struct("at", "p1", "p2")).alias("end")).select("conv_id", "end.*"))
    inner = hashed.join(ends.select("conv_id", F.col("at").alias("length")), "conv_id").filter("at < length")
    inner = inner.select("at", "p1", "p2").distinct()
    # Equal conversations are reduced to one before the join, where they would all meet in one task.
    distinct_ends = scratch.save(ends.groupBy("at", "p1", "p2").agg(F.min("conv_id").alias("conv_id")))
    alone = distinct_ends.join(inner, ["at", "p1", "p2"], "left_anti")
    return hashed.join(scratch.save(alone.select("conv_id")), "conv_id", "left_semi").select("conv_id", "at", "role", "text")


def rendered(turns: DataFrame) -> DataFrame:
    """Training texts in ChatML, one row per conversation and part of at most ``BLOCK`` turns.

    The parts of a conversation, joined in order, are its text.  Markers that
    stand in a turn are broken up, so that no turn can pose as another.
    """
    plain = lambda c: F.regexp_replace(c, r"<\|", "< |")
    segment = F.concat(F.lit("<|im_start|>"), plain(F.col("role")), F.lit("\n"), plain(F.col("text")), F.lit("<|im_end|>\n"))
    parts = turns.groupBy("conv_id", F.floor((F.col("at") - 1) / BLOCK).alias("part")).agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("at", segment.alias("segment")))).alias("segments")
    )
    return parts.select("conv_id", "part", "n_turns", F.array_join(F.col("segments.segment"), "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations as training texts, each told once."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return rendered(maximal_conversations(turns, ScratchTables(spark, "chat")))
