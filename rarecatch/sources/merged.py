"""Tables that grow by merging: the same rows in any batches and any order give the same table.

Every batch is stored as a version of its own, and readers merge what they find. This needs a merge
that may be applied again to its own result and in any grouping, such as "the newest row of each key".
Then a batch that arrives late, twice or after a stopped run changes nothing but what it should, and many small
versions can be merged into one while readers go on: they see either the old ones or the new one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rarecatch.sources.versions import live_versions, write_version


@dataclass(frozen=True)
class MergedTable:
    """A table in ``folder`` whose batches are combined by ``merge``."""

    folder: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct

    def _write(self, rows: DataFrame, replaces: tuple[str, ...] = ()) -> None:
        merged = self.merge(rows.select(*self.schema.fieldNames()))
        write_version(rows.sparkSession, self.folder, merged.write.mode("errorifexists").parquet, replaces=replaces)

    def add(self, rows: DataFrame) -> None:
        """Merge one batch into the table."""
        self._write(rows)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table; empty before the first batch."""
        paths = list(live_versions(spark, self.folder).values())
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        return rows if len(paths) == 1 else self.merge(rows)

    def compact(self, spark: SparkSession, least: int = 2) -> int:
        """Merge all stored batches into one if there are ``least`` or more; returns how many were merged.

        Batches that arrive meanwhile stay beside the new one. Two compactions at once are harmless.
        """
        old = live_versions(spark, self.folder)
        if len(old) < least:
            return 0
        self._write(spark.read.schema(self.schema).parquet(*old.values()), tuple(old))
        return len(old)
