"""Quality filtering by weak supervision: rules vote, and a model weighs their votes.

A usual filter drops a text as soon as one rule fails.  Here every rule votes
for good or for bad, or abstains where it has no evidence.  Expectation
maximisation finds, without any labels, how often each rule votes for good in
good and in bad texts, and how many texts are good.  Rules that tell the two
apart count for much, others for little.  A text stays if it is more likely
good than bad.

Texts are measured once, in Python workers.  Votes are SQL expressions over the
measures.  There are few distinct vote patterns, whatever the number of texts,
so the model is fitted to their counts over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchpulse.sources.scratch import ScratchTables

WHITE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: ASCII characters other than letters and white space.
MARKS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in WHITE)
PUNCTUATION = ".,;:!?…\"'()„“”«»¿¡-"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_plain", "n_marks", "n_shouted", "n_exclaimed")

#: Rules as SQL conditions on the measures: a vote for good, a vote for bad.  A rule abstains if neither holds.
RULES = {
    "word length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    "symbols": ("50 * n_symbols < n_words", "10 * n_symbols > n_words"),
    "plain words": ("100 * n_plain > 95 * n_words", "100 * n_plain < 80 * n_words"),
    "marks": ("20 * n_marks < word_chars", "10 * n_marks > word_chars"),
    "shouting": ("20 * n_shouted < n_words", "5 * n_shouted > n_words"),
    "exclamations": ("50 * n_exclaimed < n_words", "10 * n_exclaimed > n_words"),
    "repeated lines": ("n_lines > 2 and n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
    "repeated words": ("n_words >= 50 and 20 * n_repeat_words < n_words", "5 * n_repeat_words > n_words"),
}


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Small numbers for pairs of small numbers, equal for equal pairs."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text has more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    code = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    window = _joined(_joined(code[:-2], code[1:-1]), code[2:])
    repeated = np.bincount(window)[window] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(repeated)] |= repeated
    return int(inside.sum())


def measured(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text; null counts as empty."""
    text = text or ""
    words, data = WORD.findall(text), text.encode("utf-8", "replace")
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(w.strip(PUNCTUATION).isalpha() for w in words),
        len(data) - len(data.translate(None, MARKS)),
        sum(len(w) > 1 and w.isupper() for w in words),
        text.count("!"),
    )


def measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and its measures."""

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([measured(text) for text in batch["text"]], columns=list(MEASURES), dtype="int64")
            yield rows.assign(doc_id=batch["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(measure, ", ".join(f"{m} long" for m in MEASURES) + ", doc_id long")


def vote(good: str, bad: str) -> Column:
    """1 for good, -1 for bad, 0 for abstaining."""
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100, trust: float = 0.02) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the votes (a row per pattern, a column per rule), which occur ``counts`` times.

    Returns the log odds of good: before any vote, and what each rule's vote for
    good and for bad adds.  Each rule starts as mostly right.  That belief counts
    like a share ``trust`` of all rows, so it decides only where votes are few.
    """
    counts = counts / counts.sum()
    given, for_good = votes != 0, votes > 0
    posterior = 1 - (votes < 0).sum(axis=1) / np.maximum(1, given.sum(axis=1))
    posterior = np.where((votes < 0).sum(axis=1) >= 2, 0.1, posterior)
    for _ in range(rounds):
        good, bad = counts * posterior, counts * (1 - posterior)
        in_good = (good @ for_good + 0.9 * trust) / (good @ given + trust)
        in_bad = (bad @ for_good + 0.3 * trust) / (bad @ given + trust)
        prior = (good.sum() + 0.9 * trust) / (1 + trust)
        start, up, down = np.log(prior / (1 - prior)), np.log(in_good / in_bad), np.log((1 - in_good) / (1 - in_bad))
        # A vote never speaks against itself.
        up, down = np.maximum(up, 0), np.minimum(down, 0)
        posterior = 1 / (1 + np.exp(-(start + for_good @ up + (votes < 0) @ down)))
    return float(start), up, down


def quality(docs: DataFrame, scratch: ScratchTables, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """The measures of documents (doc_id, text), and ``quality``: how likely each is good, from 0 to 1.

    Null texts count as empty.  Repeated rows are measured each on its own, with
    equal results; no rows give no rows.
    """
    rows = scratch.save(measures(docs))
    names = [f"vote_{k}" for k in range(len(rules))]
    voted = rows.select("*", *[vote(*rule).alias(n) for n, rule in zip(names, rules.values(), strict=True)])
    patterns = voted.groupBy(*names).count().toPandas()
    if patterns.empty:
        return rows.withColumn("quality", F.lit(0.0))
    start, up, down = label_model(patterns[names].to_numpy(), patterns["count"].to_numpy())
    said = [F.when(F.col(n) > 0, float(u)).when(F.col(n) < 0, float(d)).otherwise(0.0) for n, u, d in zip(names, up, down, strict=True)]
    return voted.withColumn("quality", 1 / (1 + F.exp(-reduce(Column.__add__, said, F.lit(start))))).drop(*names)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long enough, not mostly repetition, and more likely good than bad by the votes."""
    rows = quality(spark.read.parquet(f"{folder}/documents.parquet"), ScratchTables(spark, "quality"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
