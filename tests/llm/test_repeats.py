"""Removed passages against a scan that remembers every string, and merged transforms against a plain sort."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rarecatch.llm import repeats, suffixes


def slow_cut(docs, length):
    """``{number of the document: (kept bytes, number of spans)}`` of documents in order."""
    seen, out = set(), {}
    for key, data in docs:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            gone[i : i + length] |= window in seen
            seen.add(window)
        out[key] = bytes(b for b, g in zip(data, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return out


def made_up_texts(rng, n):
    words = ["Zeile", "été", "one", "two", "three", "-", "aaaa", "ab", "\n", "\0", "x"]
    prose = lambda k: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(k))
    passages = [prose(25) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [prose(rng.randrange(12)) for _ in range(3)]
        texts.append(rng.choice(passages).join(parts) if rng.random() < 0.6 else parts[0])
    texts += texts[:8] + [t[:40] + "!" + t[41:] for t in texts[:8]] + [None, "", "-" * 500, "ab" * 300, "abc" * 200 + "-" * 300]
    return texts


@pytest.mark.parametrize("length,most", [(100, 1 << 14), (30, 1 << 14), (30, 2), (9, 1 << 14)])
def test_cut_equals_a_scan(spark, monkeypatch, length, most):
    for name, value in (("MOST_PIECES", most), ("MERGED", 20_000)):
        monkeypatch.setattr(repeats, name, value)
    texts = made_up_texts(random.Random(length), 60)
    docs = [(3 * i, t) for i, t in enumerate(texts)]
    random.Random(1).shuffle(docs)
    got = repeats.remove_repeats(spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, doc int, spans int"), length=length)
    want = slow_cut([(k, (t or "").encode()) for k, t in sorted(docs)], length)
    assert {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in got.collect()} == want


def test_given_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = slow_cut(sorted((r["doc_id"], (r["text"] or "").encode()) for r in rows), 100)
    got = repeats.unrepeated_documents_from_tables(spark, sf0001).collect()
    assert {r["doc_id"]: (r["kept_sha256"], r["n_spans"]) for r in got} == {k: (hashlib.sha256(t).hexdigest(), n) for k, (t, n) in want.items()}
    assert all(r["n_bytes"] - r["n_removed"] == len(want[r["doc_id"]][0]) for r in got)


def test_repeated_keys(spark):
    long, other = "x y z " * 30 + "end", "".join(map(str, range(100)))
    rows = [(1, long), (1, other), (1, other), (None, other), (2, long + "."), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in repeats.remove_repeats(df).collect())
    assert got[0] == (0, 0, 0) and got[1] == (0, len(other), len(other))
    assert [g for g in got if g[:2] == (1, len(other))] == [(1, len(other), 0)] * 2
    assert repeats.remove_repeats(df.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [50, 700, 1 << 20])
def test_later_windows_of_many_shards(monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    rng = np.random.default_rng(shard)
    pieces = [rng.integers(0, 2, rng.integers(9, 60)).astype(np.uint8) for _ in range(80)]
    seen, want, at = set(), [], 0
    for piece in pieces:
        windows = [piece[i : i + 9].tobytes() for i in range(len(piece) - 8)]
        for i, window in enumerate(windows):
            want += [at + i] if window in seen else []
            seen.add(window)
        at += len(piece) + 1
    assert repeats.later_windows(pieces, 9).tolist() == want


def test_merged_transforms_equal_one_sort():
    rng = np.random.default_rng(3)
    shards, strings = [], []
    for _ in range(4):
        some = [rng.integers(1, 4, rng.integers(0, 40)) for _ in range(12)]
        strings += [s.tolist() for s in some]
        shards.append(np.concatenate([np.append(s, 0) for s in some]).astype(np.uint8))
    tails, at = {}, 0
    for number, s in enumerate(strings):
        tails |= {at + i: tuple(s[i : i + 6]) for i in range(len(s) - 5)}
        at += len(s) + 1
    count = Counter(tails.values())
    found, interval = suffixes.repeated_intervals(shards, 6)
    got = list(zip([tails[f] for f in found], interval))
    assert sorted(found) == sorted(f for f, tail in tails.items() if count[tail] > 1)
    assert got == sorted(got) and len(set(got)) == len(set(interval)) == len({tail for tail, _ in got})
