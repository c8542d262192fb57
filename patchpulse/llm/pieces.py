"""Encoding of texts into the pieces of a SentencePiece model, and decoding.

A text is marked: a ``▁`` is put before it and in place of each space.  No
piece has a mark after another character, so the text can be encoded word by
word.  The distinct words of a batch are sorted, which is a depth-first walk
through their trie, and what is known of the prefix that a word shares with the
one before is used again.

The model merges pieces by their scores, best first, so its encoding is not the
one with the largest sum of scores.  But a beginning of a text is encoded alike
wherever it stands, up to its last piece.  And a piece can follow another one
only if the two together are encoded as just these two.  So the last piece of
every prefix is found from those of shorter prefixes.  A character that no piece
covers becomes its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceVocabulary:
    """Pieces, scores and byte pieces of a model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
        #: The endings of all pieces, and whether they are pieces themselves.
        self.endings = {piece[k:]: piece[k:] in self.scores for piece in self.scores for k in range(len(piece))}
        #: By piece: which others may follow it, as far as that was asked.
        self._after: dict[str, dict[str, bool]] = {}
        self._asked = 0
        self.texts = {i: piece.replace(MARK, " ").encode() for piece, (_, i) in self.scores.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()}

    def merged(self, text: str) -> list[str]:
        """A short text as the model merges it: the pair with the best score first, and of equal ones the first."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, (-np.inf,))[0] for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """The pieces of each word."""
        found, previous = {}, ""
        if self._asked > 2_000_000:  # so that memory stays bounded
            self._after, self._asked = {}, 0
        # By end: the last piece of a prefix, and what may follow it.  The piece before the first one is empty.
        last, after = [""], [self._after.setdefault("", {})]
        scores, endings = self.scores, self.endings
        for word in sorted(words):
            shared = len(commonprefix((previous, word)))
            del last[shared + 1 :], after[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                piece, begin = word[end - 1], end - 1
                while begin >= 0:
                    ending = word[begin:end]
                    is_piece = endings.get(ending)
                    if is_piece is None:
                        break
                    if is_piece:
                        fits = after[begin].get(ending)
                        if fits is None:
                            self._asked += 1
                            pair = [last[begin], ending] if begin else [ending]
                            fits = after[begin][ending] = self.merged("".join(pair)) == pair
                        if fits:
                            piece = ending
                            break
                    begin -= 1
                last.append(piece)
                after.append(self._after.setdefault(piece, {}))
            ids, end = [], len(word)
            while end:
                piece = last[end]
                ids += [scores[piece][1]] if piece in scores else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            found[word], previous = ids[::-1], word
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of pieces, without the mark before it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


def encode(docs: DataFrame, model_file: str, texts_at_once: int = 256, known_words: int = 400_000) -> DataFrame:
    """Encode documents (doc_id, text); returns doc_id, ``ids`` and ``restored``: whether decoding the ids gives the text back.

    Null and empty texts have no ids and count as restored.  The marks ``▁`` of
    a text itself are read back as spaces, as the model defines it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = PieceVocabulary(model_file), {}
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                part = batch.slice(at, texts_at_once)
                words = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in part.column(1).to_pylist()]
                if len(known) > known_words:
                    known = {}
                known |= vocabulary.encode_words(set().union(*words) - known.keys())
                ids = [list(chain.from_iterable(map(known.__getitem__, text))) for text in words]
                restored = [vocabulary.decode(i) == (t or "") for i, t in zip(ids, part.column(1).to_pylist(), strict=True)]
                columns = [part.column(0), pa.array([np.array(i, np.int32) for i in ids], pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``encoded`` (doc_id, ids); returns doc_id and ``text``.  Null or no ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model_file)
        for batch in batches:
            texts = [vocabulary.decode(ids.as_py()) if ids.is_valid else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they give its text back."""
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
