"""SimHash groups against comparing all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rarecatch.llm import simhash
from rarecatch.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, links):
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        head[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [" ".join(word() for _ in range(rng.choice([1, 2, 3, 60, 200]))) for _ in range(60)]
    out = list(base)
    for t in base[:40]:
        words = t.split()
        words[rng.randrange(len(words))] = word()
        out += [" ".join(words), t.upper()]
    return [None, "", " \t\n", "é b", "long " * 70_000, *out, base[0], base[0]]


def test_groups_equal_all_pairs(spark):
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("old"))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = slow_components(prints, links)
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(df).collect()}
    assert kept == set(want.values())


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4])
def test_every_near_pair_is_found(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) - (1 << 63) for _ in range(150)}
    for p in list(prints)[:100]:
        q = p & (1 << 64) - 1
        for b in rng.sample(range(64), rng.randint(1, 5)):
            q ^= 1 << b
        prints.add(q - (1 << 64) if q >> 63 else q)
    prints = sorted(prints)
    df = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    got = {tuple(sorted(r)) for r in simhash.near_pairs(df, bits).collect()}
    near = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= bits
    assert got == {(a, b) for b in range(len(prints)) for a in range(b) if near(a, b)}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (100, 101), (60, 59)]
    df = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = slow_components({n for pair in links for n in pair}, links)
    assert got == want
    assert connected_components(df.limit(0)).count() == 0


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_duplicates_go_by_row(spark):
    # documents made up for the test
    one, two, three = ("".join(f"{w}{i} " for i in range(40)) for w in ("a", "b", "c"))
    rows = [(1, one, 5), (2, one, 5), (2, two, 5), (3, three, 5), (3, three, 5), (None, one, 5), (None, "alone here", 5), (4, None, 5), (5, "", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, number int")
    got = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, two), (3, three), (None, "alone here"), (4, None)], key=str)
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0
