"""The corpus pipeline from documents to packed token ids. All texts are made up for the tests."""

import os

import numpy as np

import corpus_pipeline
from patchpulse.llm import packing


def test_packed_ids_give_the_texts_back(spark, tmp_path):
    texts = {1: "A short note on rivers.", 2: "Naïve 漢字, and a second line\nhere.", 3: "a SHORT note on rivers."}
    spark.createDataFrame([(k, t, len(t)) for k, t in texts.items()], "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    encoding = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    ids = pieces.groupby("doc_id").ids.agg(lambda parts: np.frombuffer(b"".join(parts), "<u4").tolist())
    assert {k: encoding.decode(tokens[:-1]) for k, tokens in ids.items()} == {2: texts[2], 3: texts[3]}
