"""Packing of tokenised examples into training sequences, as vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss.  Within each partition, pieces wait in a small pool.  The
open sequence takes the waiting piece whose demands have the largest dot
product with the room that is left, both as shares of the limits.  When none
fits whole, one is cut to fill the room.  What remains at the end of a
partition is cut into sequences whose lengths are powers of two, which need no
padding.

Partitions are packed on their own, so nothing is shuffled and a lost task is
simply run again.  Memory is bounded by the pool and one example.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary splits texts before merging; part of its public definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space that is too long for the pattern, which goes back over it step by step.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")
PIECES = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Limits:
    """What a sequence can hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


def encoder(vocabulary: str):
    """The byte-level BPE encoder for a file of base64 tokens and ranks."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text.

    The pattern takes white space as one part, without its last character if
    more text follows.  Very long white space is cut out in the same way.
    """
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode(text[at : space.start()], allowed_special="all") + encoding._encode_single_piece(text[space.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


@dataclass
class _Piece:
    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        """Tokens, segments, loss-bearing tokens from ``start`` on."""
        return len(self.ids) - self.start, 1, len(self.ids) - max(self.start, self.loss_from)

    def fitting(self, tokens: int, loss: int) -> int:
        """How many tokens from ``start`` on fit into that room."""
        return min(tokens, len(self.ids) - self.start, max(0, self.loss_from - self.start) + loss)


class _Packer:
    """Packs the pieces of one partition; ``rows`` holds finished rows."""

    def __init__(self, limits: Limits, first_sequence: int, pool: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.pool, self.waiting = pool, []
        self.demands = np.zeros((pool + 1, 3), np.int64)
        self.sequence, self.offset, self.room = first_sequence, 0, self.limits.copy()
        self.rows: list[tuple] = []

    def add(self, piece: _Piece) -> None:
        self._wait(piece)
        while len(self.waiting) > self.pool:
            self._place()

    def finish(self) -> None:
        while self.waiting:
            if self.room[0] == self.limits[0]:
                left = int(self.demands[: len(self.waiting), 0].sum())
                if left < self.limits[0]:
                    self.room[0] = 1 << (left.bit_length() - 1)
            self._place()

    def _wait(self, piece: _Piece) -> None:
        self.demands[len(self.waiting)] = piece.demand()
        self.waiting.append(piece)

    def _place(self) -> None:
        demands = self.demands[: len(self.waiting)]
        fits = (demands <= self.room).all(axis=1)
        score = (demands / self.limits) @ (self.room / self.limits)
        k = int(np.argmax(np.where(fits, score, -1))) if fits.any() else int(np.argmax(score))
        piece = self.waiting[k]
        last = len(self.waiting) - 1
        self.waiting[k], self.demands[k] = self.waiting[last], self.demands[last]
        self.waiting.pop()
        n = piece.fitting(int(self.room[0]), int(self.room[2]))
        if n:
            end = piece.start + n
            loss = end - max(piece.start, min(end, piece.loss_from))
            offset = self.offset
            self.rows.append(
                (piece.doc_id, piece.start, n, loss, len(piece.ids), self.sequence, offset, piece.ids[piece.start : end].tobytes())
            )
            self.offset += n
            self.room = self.room - (n, 1, loss)
            piece.start = end
        if piece.start < len(piece.ids):
            self._wait(piece)
        if not n or self.room[0] == 0 or self.room[1] == 0:
            self.sequence, self.room, self.offset = self.sequence + 1, self.limits.copy(), 0


def pack(examples: DataFrame, vocabulary: str, limits: Limits = Limits(), pool: int = 256) -> DataFrame:
    """Pack ``examples`` (doc_id, prompt, text) into sequences; returns one row per piece.

    An example is the tokens of the prompt, those of the text, and id 0.  The
    prompt's tokens bear no loss.  A row says which tokens of the example it
    holds (``start``, ``length``, ``ids`` as little-endian 32-bit integers), and
    the sequence and offset where they stand.  Each token is in one piece; the
    pieces of a sequence follow each other without gaps.

    Null prompts and texts count as empty, so every row has at least the final
    id; rows that share an id are packed each on its own; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, names = encoder(vocabulary), [c.split()[0] for c in PIECES.split(", ")]
        packer = _Packer(limits, TaskContext.get().partitionId() << 32, pool)

        def finished() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names
            )

        for batch in batches:
            for doc_id, prompt, text in zip(*batch.columns, strict=True):
                parts = [token_ids(encoding, x.as_py() or "") for x in (prompt, text)]
                packer.add(_Piece(doc_id.as_py(), np.array([*parts[0], *parts[1], 0], "<u4"), len(parts[0])))
                if len(packer.rows) > 2000:
                    yield finished()
        packer.finish()
        if packer.rows:
            yield finished()

    return examples.select("doc_id", "prompt", "text").mapInArrow(run, PIECES)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack documents (doc_id, text) as plain text; returns the pieces with their token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs.withColumn("prompt", F.lit("")), vocabulary)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of at most 1,024 tokens, with a checksum in place of the token ids."""
    pieces = pack_rows(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
