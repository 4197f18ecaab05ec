"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.llm.common import stored
from rarecatch.llm.components import connected_components
from rarecatch.session import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENT_BITS = 32
#: Shingle hashes whose bits are counted at once.
SLICE = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text: a bit is set if more than half the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer words than a
    shingle is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SLICE):
        some = words[start : min(start + SLICE, n) + words_per_shingle - 1]
        shingles = zip(*(some[k:] for k in range(words_per_shingle))) if len(some) >= words_per_shingle else [some]
        hashes = np.array([digest(join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, words_per_shingle: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _fingerprinted(rows: DataFrame) -> DataFrame:
    """``(number, content, fingerprint)`` from ``(number, content, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["number", "content", "fingerprint"])

    return rows.mapInArrow(run, "number long, content long, fingerprint long")


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` holds ``(id, fingerprint)`` with no fingerprint twice. Both 32-bit halves of every
    fingerprint are entered in one table. If two fingerprints are near, then either their first
    halves lie within half the distance (rounded down), or their second halves do, by one bit
    less when the distance is even. So each half is looked up together with the few values in
    that small Hamming ball, and the whole distance of what is found is checked in the join.
    Of two halves that differ, only the one with a 0 in the lowest differing bit looks.
    """
    radius = max_bits // 2
    halves = (F.shiftrightunsigned("fingerprint", SEGMENT_BITS), F.col("fingerprint").bitwiseAND((1 << 32) - 1))
    balls = (radius, radius if max_bits % 2 else radius - 1)

    def masks(most: int) -> list[int]:
        return [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(SEGMENT_BITS), n)]

    def looks(part: int, half: Column, most: int) -> Column:
        ball = F.array(*[F.lit(m).cast("long") for m in masks(most)])
        ours = F.filter(ball, lambda m: half.bitwiseAND(m).bitwiseAND(-m) == 0)
        return F.transform(ours, lambda m: F.struct(F.lit(part).alias("part"), half.bitwiseXOR(m).alias("value")))

    entries = [F.struct(F.lit(i).alias("part"), h.alias("value")) for i, h in enumerate(halves)]
    table = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*entries)))
    asked = [looks(i, h, most) for i, (h, most) in enumerate(zip(halves, balls)) if most >= 0]
    probes = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.concat(*asked)))
    near = (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits) & (F.col("fa") != F.col("fb"))
    return probes.join(table, ["part", "value"]).where(near).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Two texts are linked if their fingerprints differ in at most ``max_bits`` bits; the component
    is the smallest key reachable by links. Equal fingerprints are collapsed before the search,
    so that copies never meet pairwise. Null and empty texts share fingerprint 0 and link like
    any other; an empty table gives an empty result; rows that repeat a key are kept.
    """
    prints = stored(fingerprints(docs, key, text, words_per_shingle), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash_distinct")
    groups = connected_components(near_pairs(distinct, max_bits))
    heads = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(heads, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows are told apart by key and text, so a key with two texts loses only the one that is a copy, and
    of rows equal in both one stays. Rows without a key come last in their group. An empty table stays empty.
    """
    number, content = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)), F.xxhash64(F.col(text).cast("string"))
    rows = docs.select(number.alias("number"), content.alias("content"), F.col(text).cast("string").alias("text"))
    prints = stored(_fingerprinted(rows), "simhash")
    row = F.struct("number", "content")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "simhash_distinct")
    groups = connected_components(near_pairs(distinct.select(F.col("fingerprint").alias("id"), "fingerprint")))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    kept = joined.groupBy("group").agg(F.min("first").alias("kept"))
    chosen = joined.join(kept, "group").select("fingerprint", "kept")
    gone = stored(prints.join(chosen, "fingerprint").where(row != F.col("kept")).select("number", "content").distinct(), "simhash_gone")
    left = docs.join(gone, (number == gone["number"]) & (content == gone["content"]), "left_anti")
    repeated = prints.groupBy("number", "content").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates([key, text])


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
