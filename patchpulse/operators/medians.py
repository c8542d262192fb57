"""Exact medians of groups that can be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The median of ``value`` for each group of ``keys``, as the column ``name``.

    It is the middle value, or the mean of the two middle ones.  Nulls don't
    count, and groups without other values have no row.

    Equal values are counted first.  Then the counts of ranges of values show in
    which range the middle lies, and only that range is sorted.  A range spans
    about a thousandth of its values, so there are few, however many the rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("v")).agg(F.count("*").alias("n"))
    size = F.log(F.abs("v") + 1) * 1000
    counts = counts.withColumn("span", F.when(F.col("v") < 0, -F.ceil(size)).otherwise(F.floor(size)))
    group, up_to = Window.partitionBy(*keys), Window.unboundedPreceding
    spans = counts.groupBy(*keys, "span").agg(F.sum("n").alias("held"))
    end = F.sum("held").over(group.orderBy("span").rowsBetween(up_to, 0))
    spans = spans.select(*keys, "span", "held", F.sum("held").over(group).alias("total"), end.alias("end"))
    # Places of the middle, from 1: two equal ones if the number is odd.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    start = F.col("end") - F.col("held")
    middle = spans.where((start < high) & (F.col("end") >= low)).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("span").alias("_span"), start.alias("start"), low.alias("low"), high.alias("high"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near = counts.join(middle, [*same, F.col("span") == F.col("_span")])
    end = F.col("start") + F.sum("n").over(Window.partitionBy(*keys, "span").orderBy("v").rowsBetween(up_to, 0))
    near = near.withColumn("end", end)
    holds = lambda place: (F.col("end") - F.col("n") < F.col(place)) & (F.col("end") >= F.col(place))
    ends = near.groupBy(*keys).agg(F.max(F.when(holds("low"), F.col("v"))).alias("a"), F.max(F.when(holds("high"), F.col("v"))).alias("b"))
    return ends.select(*keys, ((F.col("a") + F.col("b")) / 2).alias(name))
