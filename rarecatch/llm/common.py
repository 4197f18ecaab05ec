"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared working folder and read it back.

    Later steps then start from the files, so neither a second reader nor a lost executor
    repeats the work behind ``df``.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crc32(value: Column) -> Column:
    """Unsigned CRC-32 of a string (its UTF-8 bytes) or binary; null counts as empty."""
    return F.crc32(F.coalesce(value.cast("binary"), F.lit(b"")))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that a result is about to replace (any letter case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
