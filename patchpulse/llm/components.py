"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

#: Ids of each list that are compared with all others there, before the rest is compared pair by pair.
TURNS = 2


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Distributed union-find over ``links`` (a, b): rows (node, component), the component being its smallest node.

    In each round every node links its neighbours and itself to the smallest
    of them.  Distances halve, so a few rounds leave stars whose centres are
    the components.  The smallest neighbours are written out before they are
    joined back, so both sides of that join are shuffled and a node with very
    many neighbours can be split.  Nodes without links are not returned.
    """
    links = links.filter("a <> b")
    edges, before = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = scratch.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        near = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = smallest.select("a", F.col("m").alias("b"))
        edges = scratch.save(near.union(own).filter("a <> b").distinct())
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def groups_from_lists(
    lists: DataFrame, verify: Callable[[DataFrame], DataFrame], scratch: ScratchTables, possible: Callable[[Column, Column], Column], about: DataFrame | None = None
) -> DataFrame:
    """Components (id, component) of the links between ids that meet in a list, from ``lists`` (list, id).

    ``possible`` tells from what two ids have in ``about`` (id, about) whether
    they can be linked; without that table, ``lists`` has the column ``about``.
    ``verify`` returns those of the pairs (a, b) that are links.

    In each of a few turns, one id of every list is compared with the others
    there that are not in its group yet, and then leaves the list.  That joins
    most groups in about as many pairs as they have members.  Then come all pairs
    that still meet in a list and are in different groups.  For these,
    ``possible`` is a condition of the join, so other pairs are never written or
    shuffled.  Pairs inside a known group are never made.
    """
    about = lists.select("id", "about").distinct() if about is None else about
    members, compared, links = lists.select("list", "id", F.col("id").alias("grp")), None, None
    pair, of_list = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")], Window.partitionBy("list")

    def compare(pairs: DataFrame) -> None:
        nonlocal compared, links
        pairs = scratch.save(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        found = scratch.save(verify(pairs))
        compared, links = (pairs, found) if compared is None else (compared.union(pairs), links.union(found))

    for _ in range(TURNS):
        members = members.withColumn("first", F.min(F.struct("id", "grp")).over(of_list)).filter("id <> first.id")
        members = scratch.save(members.select("list", "id", "grp", F.col("first.id").alias("other"), F.col("first.grp").alias("other_grp")))
        pairs = members.filter("grp <> other_grp").select(*pair).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(about.select(F.col("id").alias(side), F.col("about").alias(f"about_{side}")), side)
        compare(pairs.filter(possible(F.col("about_a"), F.col("about_b"))).select("a", "b"))
        groups = scratch.save(connected_components(links, scratch).withColumnRenamed("node", "id"))
        links = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))  # joins the same ids, over shorter ways
        members = members.select("list", "id").join(groups, "id", "left").select("list", "id", F.coalesce("component", "id").alias("grp"))
        several = F.min("grp").over(of_list) < F.max("grp").over(of_list)
        members = scratch.save(members.withColumn("several", several).filter("several").drop("several"))
    members = scratch.save(members.join(about, "id"))
    others = members.select("list", F.col("id").alias("other"), F.col("about").alias("other_about"), F.col("grp").alias("other_grp"))
    rest = members.join(others, "list").filter("id < other and grp <> other_grp").filter(possible(F.col("about"), F.col("other_about")))
    compare(rest.select(*pair).distinct())
    return connected_components(links, scratch).withColumnRenamed("node", "id")
