"""Toxicity scores by weak supervision.

1. *Voters.*  A bounded sample of labelled rows shows which words, and which
   word beginnings, stand out in toxic texts.  They are dealt into many small
   lexicons of words and patterns of beginnings.  Each votes on a text by
   whether it finds one of its terms.  The given label is one more vote.
2. *Label model.*  A generative model with a hidden class explains the votes:
   expectation maximisation estimates how often each voter fires in either
   class.  Voters that agree more than the class explains are correlated, and
   count for less.  Its posterior is a soft label for every sampled row, which
   irons out single wrong labels and accidental terms.
3. *Classifier.*  A logistic regression on the terms learns the soft labels and
   scores every document by its whole text, whatever its language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchpulse.sources.scratch import ScratchTables

WORD = re.compile(r"\w+")
FOLDS, HELD_OUT = 5, 0


def terms(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and their first four and five letters, marked by ``*``."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in (4, 5) for w in words if len(w) > n}


def held_out(doc_id):
    """Whether a document belongs to the fold that is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def _telling_terms(sample: DataFrame, most: int, support: int) -> list[str]:
    """The terms that stand out most in toxic rows, by the evidence of a likelihood ratio."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update(terms(text))
            if sum(map(len, seen.values())) > 500_000:
                yield pd.DataFrame([(t, k, n) for k, c in seen.items() for t, n in c.items()], columns=["term", "toxic", "n"])
                seen = {0: Counter(), 1: Counter()}
        yield pd.DataFrame([(t, k, n) for k, c in seen.items() for t, n in c.items()], columns=["term", "toxic", "n"])

    rows = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        return []
    found = sample.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long").groupBy("term")
    found = found.agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    lift = F.log((F.col("t") + 0.5) / (rows[1] + 1)) - F.log((F.col("c") + 0.5) / (rows[0] + 1))
    found = found.filter(F.col("t") >= support).withColumn("lift", lift).filter(F.col("lift") > np.log(8))
    return [r["term"] for r in found.orderBy((-F.col("lift") * F.col("t")), "term").limit(most).collect()]


def label_model(votes: np.ndarray, weights: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability of the hidden class for each distinct vote vector.

    ``votes`` has a row per distinct vector and a column per voter;
    ``weights`` says how often each vector occurs.
    """
    share = votes.mean(axis=1)
    posterior = np.where(share >= np.quantile(np.repeat(share, weights), 1 - prior), 0.9, 0.1) * (share > 0)
    discount = np.ones(votes.shape[1])
    for _ in range(rounds):
        fires = []
        for belief in (1 - posterior, posterior):
            w = belief * weights
            fires.append(np.clip((w @ votes + 0.1) / (w.sum() + 0.2), 1e-4, 1 - 1e-4))
        clean, toxic = fires
        # What is left of each vote after the class explains its part; voters that still agree share their say.
        expected = posterior[:, None] * toxic + (1 - posterior[:, None]) * clean
        rest = (votes - expected) * np.sqrt(weights)[:, None]
        together = rest.T @ rest
        scale = np.sqrt(np.outer(np.diag(together), np.diag(together))) + 1e-9
        discount = 1 / np.maximum(1, np.clip(together / scale, 0, 1).sum(axis=1))
        evidence = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        logit = np.log(prior / (1 - prior)) + evidence @ discount
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: the weight of each feature, and the intercept."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - labels)) + penalty * w
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 4 / np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def learnt_scorer(
    docs: DataFrame, labels: DataFrame, scratch: ScratchTables, max_rows: int = 20_000, max_terms: int = 600, voters: int = 24, support: int = 4
) -> Callable[[pd.Series], np.ndarray]:
    """Learn from documents (doc_id, text) and ``labels`` (doc_id, toxic); returns a function that scores texts from 0 to 1.

    At most ``max_rows`` labelled rows outside the held-out fold are learnt
    from, chosen by a hash of their id.

    Null texts count as empty and get the score of a text without any telling
    term.  Labels that are null, or belong to no document, are skipped.  If the
    labels show only one class, or no term stands out, all scores are 0.
    """
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
    chosen = scratch.save(usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = scratch.save(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    telling = _telling_terms(sample, max_terms, support)
    index = {term: k for k, term in enumerate(telling)}
    weights, base = np.zeros(len(telling)), -np.inf

    def hits(text: str | None) -> list[int]:
        return sorted(index[t] for t in terms(text) & index.keys())

    if telling:
        # Words and word beginnings are dealt to different voters, the strongest terms to different ones.
        dealt = np.array([2 * (k % (voters // 2)) + term.endswith("*") for k, term in enumerate(telling)])

        def vote(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [hits(text) for text in batch["text"]]
                cast = [int(sum((1 << int(v) for v in set(dealt[f])), int(given) << voters)) for f, given in zip(found, batch["toxic"], strict=True)]
                yield pd.DataFrame({"toxic": batch["toxic"], "hits": found, "votes": cast})

        voted = scratch.save(sample.mapInPandas(vote, "toxic int, hits array<int>, votes long"))
        patterns = voted.groupBy("votes").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
        vectors = (patterns["votes"].to_numpy()[:, None] >> np.arange(voters + 1)) & 1
        posterior = label_model(vectors, patterns["n"].to_numpy(), float(patterns["toxic"].sum() / patterns["n"].sum()))
        belief = dict(zip(patterns["votes"].tolist(), posterior.tolist(), strict=True))
        rows = voted.groupBy("hits", "votes").agg(F.count("*").alias("n")).toPandas()
        features = np.zeros((len(rows), len(telling)), np.float32)
        for k, found in enumerate(rows["hits"]):
            features[k, found] = 1
        weights, base = fit_linear(features, np.array([belief[v] for v in rows["votes"].tolist()]), rows["n"].to_numpy())

    def score(texts: pd.Series) -> np.ndarray:
        logits = np.array([base + weights[hits(text)].sum() for text in texts])
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-logits))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Score documents (doc_id, text) for toxicity as ``labels`` (doc_id, toxic) marks it.

    Returns one row per document: doc_id, held_out, score from 0 to 1,
    predicted (1 from a score of 0.5).
    """
    scorer = learnt_scorer(docs, labels, scratch)

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scorer(batch["text"])})

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])
    scored = docs.select("doc_id", "text").mapInPandas(score, schema)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs, labels, ScratchTables(spark, "toxicity"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't find toxic, with the columns they came with.

    Each row is judged by its own text, whatever its id.
    """
    scorer = learnt_scorer(docs, labels, ScratchTables(spark, "toxicity"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer(texts))

    return docs.filter(score(docs["text"]) < 0.5)
