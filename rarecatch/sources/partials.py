"""Tables kept as per-batch partial aggregates, merged when read.

Each batch of input (a log file, a stream micro-batch) writes its partial result as a
new version tagged with the batch id. Readers take the newest complete version of
every batch, so writing the same batch again supersedes it: re-applying a batch
changes nothing, and a job stopped midway can simply be rerun. Nothing is deleted.
Readers merge the partials per key with an aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarecatch.sources.versions import latest_per_tag, log_rows, not_replaced, write_version


def write_partial(partial: DataFrame, path: str, batch_id: str | int) -> None:
    """Store ``partial`` as the contribution of ``batch_id`` (superseding an earlier one)."""
    write_version(
        partial.sparkSession,
        path,
        lambda p: partial.write.mode("errorifexists").parquet(p),
        tag=str(batch_id),
    )


def read_partials(spark: SparkSession, path: str, schema: T.StructType, skip: str | None = None) -> DataFrame:
    """The newest partial of every batch but ``skip``; empty before the first batch."""
    paths = latest_per_tag(spark, path, skip)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge_partials(spark: SparkSession, path: str, schema: T.StructType, skip: str | None = None, least: int = 2) -> int:
    """Store the partials of all batches but ``skip`` as one if there are ``least`` or more; returns how many were merged.

    Readers see the old partials or the merged one, which hold the same rows. Merged batches
    must not be written again, so ``skip`` names the one that still may be.
    """
    old = [r for r in not_replaced(log_rows(spark, path)) if r["tag"] != skip]
    if len(old) < least:
        return 0
    rows = read_partials(spark, path, schema, skip)
    replaces = tuple(r["version"] for r in old)
    write_version(spark, path, rows.write.mode("errorifexists").parquet, tag=f"merged {replaces[-1]}", replaces=replaces)
    return len(old)
