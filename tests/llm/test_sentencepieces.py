"""SentencePiece ids and texts against the sentencepiece library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rarecatch.llm import sentencepieces, tokens
from tests.llm.test_tokens import ODD, random_texts

MODEL = tokens.tokenizer_path(sentencepieces.TOKENIZER)


def test_ids_equal_the_library(sf001, spark, monkeypatch):
    monkeypatch.setattr(sentencepieces, "INDEX_BYTES", 20_000)
    plain, ours = SentencePieceProcessor(model_file=MODEL), sentencepieces.PieceEncoder(MODEL)
    docs = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    for texts in (ODD, random_texts(1_000), docs, ["a▁b ▁", "aaaaaaab" * 500, "    def f(x):\n        return  x"], [None]):
        got = []
        for _, ids, bounds in ours.encode(pa.array(texts, pa.string())):
            got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        for text, ids in zip(texts, got, strict=True):
            assert ids == plain.encode(text or ""), text
            assert ours.decode(np.array(ids)) == plain.decode(ids)


def test_round_trip_with_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD + ODD[:3])]
    df = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    back = sentencepieces.decode_pieces(sentencepieces.encode_pieces(df, MODEL), MODEL)
    assert back.count() == len(rows)
    assert back.where(F.coalesce("text", F.lit("")) != F.col("decoded")).count() == 0
    assert sentencepieces.encode_pieces(df.limit(0), MODEL).count() == 0


def test_documents_come_back(spark, sf0001):
    rows = sentencepieces.pieces_from_tables(spark, sf0001).collect()
    assert rows and all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) for r in rows)
