"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rarecatch.llm import packing, simhash, tokens


def test_stages_follow_each_other(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            docs = spark.read.parquet(f"{scratch}/{i}")
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    groups = simhash.near_duplicates(spark.read.parquet(f"{scratch}/1"))
    assert groups.where("doc_id != component_id").count() == 0
    assert docs.where(r"text RLIKE 'AKIA[A-Z0-9]{16}'").count() == 0
    ids = {}
    for r in spark.read.parquet(f"{scratch}/3").orderBy("doc_id", "start").collect():
        ids.setdefault(r["doc_id"], []).append(r["tokens"])
    plain = Tokenizer.from_file(tokens.tokenizer_path(packing.TOKENIZER))
    for r in docs.collect():
        got = np.frombuffer(b"".join(ids.pop(r["doc_id"])), "<u4")
        assert got.tolist() == plain.encode(r["text"], add_special_tokens=False).ids + [0]
    assert not ids


def test_whole_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_empty_and_null_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for i, rows in enumerate(([], [(1, None, None, None, None), (2, "", None, None, 0)])):
        docs = spark.createDataFrame(rows, schema)
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}-{k}")
            docs = spark.read.parquet(f"{scratch}/{i}-{k}")
        assert docs.count() == 0
