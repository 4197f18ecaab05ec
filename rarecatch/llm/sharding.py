"""Spread documents over shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rarecatch.llm.common import crc32, without
from rarecatch.session import read_table

OWN_BYTES = 16


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard of ``key`` among ``n_shards``, from 0.

    The key walks through growing shard counts: from shard ``b`` it jumps to
    ``floor((b + 1) / r)``, with ``r`` in (0, 1] drawn from a hash of key and ``b``, and stays at
    the last shard that exists. One more shard thus only ever takes rows into itself, about
    ``1 / (n_shards + 1)`` of them, and no table of shards is needed. A null key is a key like
    any other.
    """

    def step(at: Column, _: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(1 << 53))
        onward = F.least(F.floor((at["next"] + 1) / share), F.lit(1 << 40)).cast("long")
        moved = F.struct(at["next"].alias("shard"), onward.alias("next"))
        return F.when(at["next"] < n_shards, moved).otherwise(at)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), start, step, lambda at: at["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str = "doc_id", n_shards: int = 40, rows_per_slice: int = 100_000) -> DataFrame:
    """``df`` with ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard under one more shard. Slots are numbered in slices of about
    ``rows_per_slice`` rows, whose sizes are summed first, so that no shard has to pass through
    one task. Repeated keys share a shard and get slots of their own; an empty table gives an
    empty result; existing columns with the result's names are replaced.
    """
    kept = without(df, "shard", "slot", "grown_shard").columns
    n_slices = max(1, round(df.count() / (n_shards * rows_per_slice)))
    # The whole row is one column here, so that none of its names can clash with those used for counting.
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(key).alias("key"),
        jump_shard(F.col(key), n_shards).alias("shard"),
        jump_shard(F.col(key), n_shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slice"), key), F.lit(n_slices)).alias("slice"),
    )
    before = W.partitionBy("shard").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    rank = F.row_number().over(W.partitionBy("shard", "slice").orderBy("key")) - 1
    return (
        rows.withColumn("rank", rank)
        .join(offsets, ["shard", "slice"])
        .select(
            "row.*",
            "shard",
            (F.col("before") + F.col("rank")).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def write_shards(df: DataFrame, path: str, key: str = "doc_id", n_shards: int = 40, files_per_shard: int = 8) -> None:
    """Write ``df`` to a new folder ``path``, one ``shard=N`` subfolder per shard."""
    assign_shards(df, key, n_shards).repartition(
        n_shards * files_per_shard, "shard", F.pmod("slot", F.lit(files_per_shard))
    ).write.partitionBy("shard").parquet(path)


def shard_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 40, its place there, and its size and checksum.

    The size is the text's UTF-8 bytes (none for a null text) plus 16 for the row itself.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OWN_BYTES).cast("long").alias("size"),
        crc32(F.col("text")).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
