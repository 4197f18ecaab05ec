"""Token ids against encoding each text whole; packing and file round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rarecatch.llm import packing, token_files, tokens

# texts made up for the test
ODD = [
    None,
    "",
    " ",
    "  two  spaces   three\n\n next \n line \t tab  ",
    "a b 　c  d é Å Iİ ΣΣ don't I'LL 12,345.67",
    "<|endoftext|> x<|startoftext|> <|EndOfText|>  y",
    "nul\x00 byte \x00",
    "\U0001f600 emoji‍ 漢字かな",
    "word " * 3_000,
    "x" * 5_000,
]


def random_texts(n):
    rng = random.Random(4)
    parts = ["the", " ", "  ", "\n", "\t", " ", "and", ",", ". ", "'s", "Über", " 42", "<|", "é", "\r\n", "\x1f", "\x0b"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("name", [token_files.TOKENIZER, packing.TOKENIZER])
def test_ids_equal_encoding_each_text_whole(name, monkeypatch):
    monkeypatch.setattr(tokens, "IDS_AT_ONCE", 500)
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    path = tokens.tokenizer_path(name)
    plain, ours = Tokenizer.from_file(path), tokens.TextEncoder(path)
    for texts in (ODD, random_texts(2_000), ["plain words"] * 3, ODD):
        got = []
        for first, ids, bounds in ours.encode(pa.array(texts, pa.string()), 7):
            assert first == len(got)
            got += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]


def test_pieces_are_powers_of_two():
    sizes = np.array([1, 2, 3, 1023, 1024, 1025, 5_000])
    lengths, doc = packing.piece_lengths(sizes)
    assert np.bincount(doc, lengths).tolist() == sizes.tolist()
    assert lengths[doc == 3].tolist() == [512, 256, 128, 64, 32, 16, 8, 4, 2, 1]
    assert lengths[doc == 6].tolist() == [1024] * 4 + [512, 256, 128, 8]


def test_packing_keeps_every_id_once(spark, scratch):
    path = tokens.tokenizer_path(packing.TOKENIZER)
    rows = [(i, t, "x") for i, t in enumerate(ODD + random_texts(50))]
    df = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    packed = packing.pack(df, path)
    pieces = packed.collect()
    assert len({r["sequence_id"] for r in pieces}) == len(pieces) and {r["offset"] for r in pieces} == {0}
    plain = Tokenizer.from_file(path)
    for i, text, _ in rows:
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert all(r["doc_tokens"] == len(ids) and r["length"] & (r["length"] - 1) == 0 for r in own)
    packing.write_sequences(packed, f"{scratch}/sequences")
    assert spark.read.parquet(f"{scratch}/sequences").where("bucket != length").count() == 0
    assert packing.pack(df.limit(0), path).count() == 0


@pytest.mark.parametrize("few", [True, False])
def test_files_round_trip(spark, scratch, few):
    path = tokens.tokenizer_path(token_files.TOKENIZER)
    texts = ODD if few else ODD + random_texts(300) + [" ".join(random.Random(i).choices("abcdef", k=400)) for i in range(200)]
    rows = [(i * 7 % 1_009, t) for i, t in enumerate(texts)] + [(7, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    token_files.write_token_files(df, f"{scratch}/ids", path)
    assert few or spark.read.parquet(f"{scratch}/ids/dictionary").first()["data"]
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    plain, start = Tokenizer.from_file(path), 0
    for r, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["key"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (key, start, len(ids), ids)
        start += len(ids)
    one = token_files.read_token_files(spark, f"{scratch}/ids", (7, 7)).collect()
    assert sorted(map(tuple, one)) == sorted(tuple(r) for r in got if r["key"] == 7) and len(one) == 2


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(df, f"{scratch}/none", tokens.tokenizer_path(token_files.TOKENIZER))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_checksums_of_documents(spark, sf0001):
    plain = Tokenizer.from_file(tokens.tokenizer_path(token_files.TOKENIZER))
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = token_files.token_files_from_tables(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = np.array(plain.encode(docs[r["doc_id"]], add_special_tokens=False).ids + [2], "<u4")
        assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_sequences_are_bucketed_by_length(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tokenizer = tokens.tokenizer_path(packing.TOKENIZER)
    stored = packing.pack_by_length(docs, tokenizer)
    want = packing.pack(docs, tokenizer).select("doc_id", "start", "length", "tokens")
    assert stored.where("bucket <> length").count() == 0 < stored.where("bucket = 512").count()
    assert stored.select(*want.columns).exceptAll(want).count() == 0 and stored.count() == want.count()
