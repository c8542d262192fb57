"""What each filter of a chain removes, for every order in which the filters can run.

Every filter has a table of the rows that it fails.  A row that a filter fails
is removed by it only if the filters before it let the row pass.  So what a
filter removes after some others is its own table, anti-joined with theirs.
The order of the filters before it makes no difference, so a few such sets
answer all orders.

All of them are made together.  One anti-join for each filter extends every set
found so far, and all joins are on row numbers, which no skew can gather.  Only
rows that fail a filter are joined.  The whole plan is made of SQL functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

TALLIES = ("removed", "good_lost", "toxic_lost")


def removals(rows: DataFrame, failing: dict[str, DataFrame], scratch: ScratchTables) -> DataFrame:
    """Count what each filter removes after each set of others.

    ``rows`` has row, part, good and toxic.  ``failing`` has a table of rows for
    each filter, named by one letter.  Returns part, filter, ``before`` (the
    letters of the filters that ran, in alphabetical order) and the tallies.
    What removes nothing has no row.
    """
    own = [rows.join(f, "row", "left_semi").select(F.lit(name).alias("filter"), F.lit("").alias("before"), "*") for name, f in failing.items()]
    passing = scratch.save(reduce(DataFrame.union, own))
    for name in sorted(failing):
        past = passing.where(F.col("filter") != name).join(failing[name], "row", "left_anti")
        passing = passing.union(past.select(*[F.concat("before", F.lit(name)).alias(c) if c == "before" else c for c in passing.columns]))
    return passing.groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )


def audit(rows: DataFrame, failing: dict[str, DataFrame], scratch: ScratchTables) -> DataFrame:
    """The effect of every step of every order of the filters, for each part of ``rows`` (row, part, good, toxic).

    Returns part, filter_order, step, and counts: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failed, but removed before), ``unique_fails``
    (failed by this filter only), ``good_lost``, ``toxic_lost``, and ``shapley``:
    what the step's filter removes, summed over all orders.

    A part that loses nothing has zeros, and no rows give no parts.
    """
    names = sorted(failing)
    spark = rows.sparkSession
    found = scratch.save(removals(rows, failing, scratch))
    sets = [(f, "".join(s)) for f in names for n in range(len(names)) for s in combinations([x for x in names if x != f], n)]
    sets = F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(s).alias("before")) for f, s in sets])
    parts = rows.groupBy("part").agg(F.count("*").alias("total")).select("part", "total", F.inline(sets))
    tallied = parts.join(found, ["part", "filter", "before"], "left").na.fill(0, TALLIES)
    by_filter = Window.partitionBy("part", "filter")
    alone = F.max(F.when(F.length("before") == len(names) - 1, F.col("removed"))).over(by_filter)
    fails = F.max(F.when(F.col("before") == "", F.col("removed"))).over(by_filter)
    tallied = scratch.save(tallied.select("*", alone.alias("unique_fails"), (fails - F.col("removed")).alias("redundant")))
    steps = [("".join(o), k + 1, o[k], "".join(sorted(o[:k]))) for o in permutations(names) for k in range(len(names))]
    steps = tallied.join(spark.createDataFrame(steps, "filter_order string, step int, filter string, before string"), ["filter", "before"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(by_filter).alias("shapley"),
    )


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (row, doc_id, digest) whose text a row with a smaller id has too; of equal ids one row is first."""
    first = texts.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return texts.select("row").join(first, "row", "left_anti")


def _failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: whether it fails."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    n_capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * n_capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five filters on all documents, by source.

    A: short texts.  B: repetitive ones.  C: many capitals.  D: symbols.
    E: copies of a document with a smaller id.

    Null texts count as empty, and a null source as an empty one.  A document
    is good or toxic if any of its labels says so.
    """
    scratch = ScratchTables(spark, "filter-audit")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(k) for k, c in _failures(text).items()])
    # Written once, so that a row has the same number wherever it is read.
    judged = scratch.save(judged.withColumn("row", F.monotonically_increasing_id()))
    labels = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = scratch.save(judged.join(labels, "doc_id", "left").select("row", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))
    failing = {k: scratch.save(judged.where(k).select("row")) for k in "ABCD"}
    return audit(rows, failing | {"E": scratch.save(later_copies(judged))}, scratch)
