"""Jump hashing: what one more shard moves, and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from rarecatch.llm import sharding


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    rows = keys.select(*[sharding.jump_shard(F.col("id"), n).alias(str(n)) for n in (1, 7, 8, 9)]).collect()
    assert {r["1"] for r in rows} == {0}
    for small, large in ((7, 8), (8, 9)):
        moved = [r for r in rows if r[str(small)] != r[str(large)]]
        assert {r[str(large)] for r in moved} == {small}
        assert abs(len(moved) / len(rows) - 1 / large) < 0.02
    sizes = Counter(r["8"] for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_slots_are_gapless_over_several_slices(spark):
    df = spark.range(3_000).selectExpr("id % 2500 AS doc_id", "'x' AS Shard", "id AS slot")
    out = sharding.assign_shards(df, n_shards=5, rows_per_slice=50).collect()
    slots = defaultdict(list)
    by_key = defaultdict(set)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        by_key[r["doc_id"]].add((r["shard"], r["grown_shard"]))
    assert len(out) == 3_000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values())


def test_documents_with_odd_rows(spark, scratch):
    # texts made up for the test
    rows = [(1, None), (2, ""), (3, "äö"), (4, "x" * 200_000), (5, "x" * 200_000), (None, "n")]
    path = f"{scratch}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    out = {r["doc_id"]: r for r in sharding.shard_documents_from_tables(spark, scratch).collect()}
    assert len(out) == 6
    for key, text in rows:
        data = (text or "").encode()
        assert (out[key]["size"], out[key]["text_crc32"]) == (len(data) + 16, zlib.crc32(data))


def test_empty_table_and_files_per_shard(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(empty).count() == 0
    sharding.write_shards(spark.range(500).withColumnRenamed("id", "doc_id"), f"{scratch}/shards", n_shards=4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 500 and back.select("shard").distinct().count() == 4


def _hashed(*values):
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v.to_bytes(8, "little", signed=True), seed)
    return seed


def _walked(key, n_shards):
    shard, onward = -1, 0
    while onward < n_shards:
        shard, onward = onward, int((onward + 1) / (((_hashed(key, onward) >> 11) + 1) / 2**53))
    return shard


def test_against_a_plain_walk_with_clashing_columns(spark):
    names = ["row", "key", "slice", "before", "rank", "count", "_slice", "_rank", "_before", "a.b"]
    df = spark.range(-500, 1500).withColumnRenamed("id", "doc_id")
    df = df.select("doc_id", *[(F.col("doc_id") * 2).alias(n) for n in names])
    out = sharding.assign_shards(df, n_shards=7, rows_per_slice=60).collect()
    n_slices = round(2000 / (7 * 60))
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    order = sorted(range(-500, 1500), key=lambda k: (signed(_hashed("slice", k)) % n_slices, k))
    slots = Counter()
    want = {}
    for k in order:
        shard = _walked(k, 7)
        want[k] = (shard, slots[shard], _walked(k, 8))
        slots[shard] += 1
    assert {r["doc_id"]: (r["shard"], r["slot"], r["grown_shard"]) for r in out} == want
    assert all(r[n] == 2 * r["doc_id"] for r in out for n in names)
