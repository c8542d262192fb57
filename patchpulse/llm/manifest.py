"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a tree for each group, and the roots of these trees are
the leaves of one more.  Every node is labelled with the interval of leaf ranks
that it covers.  So the parent of a node is the node of the next level whose
interval contains it.  Each level is joined in buckets as wide as its nodes, so
a node is compared with one candidate.  The siblings of a node are the parts of
the parent's interval that its own leaves over.

Ranks come from a range partitioning, so a group that holds most of the rows is
spread over tasks like any other.  Each level is an eighth of the one below.
The digests beside a path are gathered from the top down, once for each node and
not once for each row.  The whole plan is made of SQL functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

FANOUT = 8


def digest_of(*values: Column) -> Column:
    """SHA-256 of a row in lower-case hexadecimal: each value with its length in bytes, and ``-`` for null."""
    coded = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*coded), 256)


def ranked(leaves: DataFrame, order: list[str], scratch: ScratchTables, rows_per_task: int = 1_000_000) -> DataFrame:
    """Add ``size``, the number of leaves with the same ``tree``, and ``lo``, a leaf's place from 0 among them.

    They stand in ascending ``order``, nulls first.
    """
    tasks = max(leaves.count() // rows_per_task, int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = leaves.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
    placed = scratch.save(dealt.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")))
    # One row for each task and tree in it.
    parts = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("tree").alias("t"), F.col("task").alias("k"), F.sum("n").over(tree).alias("size"), (before - F.col("first")).alias("shift"))
    found = placed.join(parts, F.expr("tree <=> t and task = k"))
    return scratch.save(found.select(*leaves.columns, "size", (F.col("at") + F.col("shift")).alias("lo")))


def grown(leaves: DataFrame, scratch: ScratchTables) -> list[DataFrame]:
    """The levels above ``leaves`` (tree, size, lo, digest): nodes with their interval from ``lo`` to before ``hi``, digest and children.

    A level has the trees that have several nodes in the level below.
    """
    level, levels = leaves.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest"), []
    while True:
        below = FANOUT ** len(levels)
        runs = level.where(F.col("size") > below).groupBy("tree", "size", F.floor(F.col("lo") / (FANOUT * below)).alias("run"))
        nodes = runs.agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        covered = F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi")
        nodes = scratch.save(nodes.select("tree", "size", *covered, F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"))
        if nodes.isEmpty():
            return levels
        levels.append(nodes)
        level = nodes.drop("children")


def top_nodes(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The tree and digest of the nodes that cover a whole tree."""
    tops = [n.where((F.col("lo") == 0) & (F.col("size") <= FANOUT**k)).select("tree", "size", "digest") for k, n in enumerate([leaves, *levels])]
    return reduce(DataFrame.union, tops).select("tree", "digest")


def _beside() -> Column:
    """The digests left and right of a node: the interval of its parent without its own."""
    digests = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    before = F.filter("family", lambda c: c["hi"] <= F.col("lo"))
    after = F.filter("family", lambda c: c["lo"] >= F.col("hi"))
    return F.struct(digests(before).alias("left"), digests(after).alias("right"))


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add to ``leaves`` (tree, size, lo, ...) the column ``root`` that ``tops`` (tree, root, above) has for their tree, and ``path``.

    The path lists what stands left and right of a leaf and of each of its
    ancestors, from the leaf up, and ends with ``above``.
    """
    tops = tops.select(F.col("tree").alias("t"), "root", F.col("above").alias("path"))
    parents = None
    for k, nodes in reversed(list(enumerate([leaves.withColumn("hi", F.col("lo") + 1), *levels]))):
        found = nodes.where(F.col("size") <= FANOUT**k).join(tops, F.expr("tree <=> t")).select(*nodes.columns, "root", "path")
        if parents is not None:
            width = FANOUT ** (k + 1)
            inside = F.expr(f"tree <=> t and floor(lo / {width}) = floor(from / {width}) and from <= lo and hi <= to")
            below = nodes.join(parents, inside).select(*nodes.columns, "root", F.concat(F.array(_beside()), "rest").alias("path"))
            found = found.union(below)
        if k:
            found = scratch.save(found)
            parents = found.select(F.col("tree").alias("t"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("family"), F.col("root"), F.col("path").alias("rest"))
    return found.drop("hi")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def manifest(rows: DataFrame, scratch: ScratchTables, id_col: str = "doc_id") -> DataFrame:
    """Add to ``rows`` (an id, ``tree``, ``leaf``, ...) the root of their tree, that of all trees, and their path.

    ``leaf`` is the digest of a row.  Leaves stand in the order of their ids;
    rows that share an id, or have none, in that of their digests.  Trees stand
    in the order of their names, a null one first.  The new columns are
    ``subroot``, ``root`` and ``path``.  No rows give no rows.
    """
    leaves = ranked(rows.select("tree", F.col(id_col).alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row")), ["id", "digest"], scratch)
    levels = grown(leaves, scratch)
    # The same once more, with the trees as leaves of a single one.
    trees = top_nodes(leaves, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    trees = ranked(trees, ["name"], scratch)
    upper = grown(trees, scratch)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = top_nodes(trees, upper).select("tree", F.col("digest").alias("root"), nothing.alias("above"))
    above = with_paths(trees, upper, root, scratch)
    above = scratch.save(above.select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), "root").alias("root"), F.col("path").alias("above")))
    return with_paths(leaves, levels, above, scratch).select("row.*", "root.*", "path")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in a manifest by language, and whether it finds texts that lost their capitals.

    A third of the documents, chosen by a checksum of the id, is checked with
    the text in lower case.
    """
    scratch = ScratchTables(spark, "manifest")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = digest_of(*fields[:-1], F.translate("text", ascii_uppercase, ascii_lowercase))
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), digest_of(*fields).alias("leaf"), F.when(tampered, lowered).alias("tampered"))
    found = manifest(scratch.save(leaves), scratch)
    proof = F.sha2(F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), ""), 256)
    found = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
