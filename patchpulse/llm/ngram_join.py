"""Documents whose word n-gram sets are nearly equal, found by a prefix-filtered Jaccard join.

All n-grams have one global order, rarest first.  Two sets with a high Jaccard
similarity must share an n-gram among the first few of each (its *prefix*), so
only documents that meet at a prefix n-gram are compared.  Before a text is
read again, a pair must pass three bounds on the size of the intersection:

* length: the smaller set is large enough to reach the threshold;
* position: what comes from the shared n-gram on suffices;
* suffix: n-grams are dealt into slots, and the counts per slot bound the overlap.
  A longer text has more slots, so that the bound is as sharp as for a short one.

Each pair that is left is verified once, on the whole sets of both texts.

The result is the group that a document belongs to, so pairs inside a group
that is known already are never made.  Documents with equal sets are
represented by one of them.  Each list of documents at an n-gram is first
compared with its most typical member, which joins a large group of near
copies in as many pairs as it has members.  Then come all pairs in a list
that are still in different groups.  No link between groups is lost.

Rarity comes from a fixed number of counters over the n-grams of all
documents.  It sets the order, and with it the speed, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.llm.components import connected_components
from patchpulse.llm.shingles import mixed, shingle_set, text_bytes
from patchpulse.sources.scratch import ScratchTables

COUNTERS, PARTS = 1 << 18, 16
#: Slots of a short text, and the most n-grams that a slot of a longer one holds on average.
SLOTS, PER_SLOT = 64, 4


def slot_counts(grams: np.ndarray) -> np.ndarray:
    """How many of the n-grams fall into each slot; 255 or more count as 255.  The number of slots is a power of two."""
    slots = max(SLOTS, 1 << (-(-len(grams) // PER_SLOT) - 1).bit_length()) if len(grams) else SLOTS
    return np.minimum(np.bincount((grams >> np.uint64(40)).astype(np.int64) % slots, minlength=slots), 255).astype(np.uint8)


def most_shared(x: np.ndarray, y: np.ndarray, sizes: int) -> int:
    """How many n-grams two sets of ``sizes`` n-grams together can share, by their counts per slot."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    slots = min(len(x), len(y))
    # Fewer slots hold the sums of more.  Counts that were cut at 255 are cut again.
    x, y = (np.minimum(c.reshape(-1, slots).sum(axis=0), 255) for c in (x, y))
    return (sizes - int(np.abs(x - y).sum())) // 2


def _rarity(docs: DataFrame, width: int) -> np.ndarray:
    """For each counter, how far its n-grams stand out from the mean: 0 for rare ones, one more for each doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for data in text_bytes(batch.column(0)):
                waiting.append(shingle_set(data, width) % np.uint64(COUNTERS))
                held += len(waiting[-1])
                if held > 1 << 20:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
        if total.any():
            parts = [x.tobytes() for x in np.split(total, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part int, counts binary"
    total = np.zeros((PARTS, COUNTERS // PARTS))
    for row in docs.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    mean = total.mean()
    return np.log2(1 + np.maximum(0, total.ravel() - mean - 4 * np.sqrt(mean))).astype(np.uint8)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the size of its n-gram set, a signature of the set, its prefix and its counts per slot."""
    rarity = _rarity(docs, width)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, prefixes, slots = [], [], [], [], []
            for data in text_bytes(batch.column(1)):
                grams = shingle_set(data, width)
                n = len(grams)
                rarest_first = np.argsort(rarity[grams % np.uint64(COUNTERS)], kind="stable")
                sizes.append(n)
                low.append(grams.sum(dtype=np.uint64).view(np.int64))
                high.append(mixed(grams).sum(dtype=np.uint64).view(np.int64))
                prefixes.append(grams[rarest_first[: n - -(-percent * n // 100) + 1]].view(np.int64) if n else [])
                slots.append(slot_counts(grams).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(slots, pa.binary()),
                ],
                ["doc_id", "n", "low", "high", "prefix", "slots"],
            )

    return docs.mapInArrow(profile, "doc_id long, n long, low long, high long, prefix array<long>, slots binary")


def _enough(overlap: str, percent: int) -> str:
    """SQL: sets of n_a and n_b n-grams that share at most ``overlap`` can still reach the threshold."""
    return f"(100 + {percent}) * ({overlap}) >= {percent} * (n_a + n_b)"


def _meeting(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that meet at an n-gram and pass the bounds on length and position.

    A pair that is similar enough passes at the first n-gram that both have:
    all they share stands at that place or after it.
    """
    a = left.select("gram", *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "at", "grp")))
    b = right.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "at", "grp")))
    overlap = "least(n_a - at_a, n_b - at_b)"
    pairs = a.join(b, "gram").filter("grp_a <> grp_b").filter(_enough("least(n_a, n_b)", percent)).filter(_enough(overlap, percent))
    return pairs.select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")
    ).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, scratch: ScratchTables, width: int, percent: int) -> DataFrame:
    """Those of the pairs whose whole n-gram sets reach the threshold."""
    for side in ("a", "b"):
        own = sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("slots").alias(f"slots_{side}"))
        pairs = pairs.join(own, side)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            slots = zip(batch.column(4), batch.column(5), sizes, strict=True)
            shared = [most_shared(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), n) for x, y, n in slots]
            enough = [(100 + percent) * most >= percent * n for most, n in zip(shared, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(enough, pa.bool_()))

    left = scratch.save(pairs.select("a", "b", "n_a", "n_b", "slots_a", "slots_b").mapInArrow(possible, "a long, b long"))
    needed = scratch.save(left.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = scratch.save(docs.join(needed, "doc_id", "left_semi"))
    for side in ("a", "b"):
        left = left.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(text_bytes(batch.column(2)), text_bytes(batch.column(3)), strict=True):
                x, y = shingle_set(x, width), shingle_set(y, width)
                both = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return scratch.save(left.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


def similar_groups(docs: DataFrame, scratch: ScratchTables, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) that are linked, directly or through others, by a Jaccard similarity.

    Two documents are linked when the intersection of their sets of
    ``width``-word shingles is at least ``percent`` per cent of the union.
    Words are runs without ASCII white space, compared without the case of A-Z.
    A text of fewer words is one shingle.  Returns one row per document:
    doc_id, n_shingles, component_id (the smallest id of the group).

    Null texts, empty texts and texts without words have no shingles and are
    linked with nothing; so are rows whose id is null.  Rows that share an id
    are one document.
    """
    docs = docs.select("doc_id", "text")
    profiles = scratch.save(_profiles(docs, width, percent))
    key = ["n", "low", "high"]
    sets = scratch.save(profiles.filter("n > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("id")))
    ours = scratch.save(
        profiles.join(sets.select("id", *(F.col(c).alias(f"{c}_") for c in key)), F.expr("doc_id = id and n = n_ and low = low_ and high = high_"))
        .select("id", "n", "prefix", "slots")
    )
    at_gram = ours.select("id", "n", F.posexplode("prefix").alias("at", "gram"))
    common = scratch.save(at_gram.groupBy("gram").agg(F.count("*").alias("held_by")).filter("held_by > 1"))
    lists = scratch.save(at_gram.join(common, "gram"))

    typical = lists.groupBy("id").agg((F.sum("held_by") / F.first("n")).alias("weight"))
    members = scratch.save(lists.join(typical, "id").withColumn("grp", F.col("id")))
    heads = members.groupBy("gram").agg(F.max(F.struct("weight", "id", "n", "at", "grp")).alias("head")).select("gram", "head.*")
    first = scratch.save(_meeting(scratch.save(heads), members, percent))
    links = _linked(first, ours, docs, scratch, width, percent)

    groups = scratch.save(connected_components(links, scratch))
    members = members.drop("grp").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("grp", F.coalesce("component", "id"))
    members = scratch.save(members.select("gram", "id", "n", "at", "grp"))
    open_lists = scratch.save(members.groupBy("gram").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).filter("lo < hi").select("gram"))
    members = scratch.save(members.join(open_lists, "gram"))
    rest = _meeting(members, members, percent).join(first, ["a", "b"], "left_anti")
    links = links.union(_linked(rest, ours, docs, scratch, width, percent))

    groups = scratch.save(connected_components(links, scratch))
    rows = profiles.select("doc_id", *key).join(sets, key, "left")
    return rows.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the group of documents whose 4-word shingles agree to 85 per cent."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_groups(docs, ScratchTables(spark, "ngram-join"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8): the one with the smallest id."""
    scratch = ScratchTables(spark, "ngram-join")
    groups = similar_groups(docs, scratch, width=5, percent=80)
    gone = scratch.save(groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("gone_id")).distinct())
    scratch.keep(gone)
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["gone_id"], "left_anti")
