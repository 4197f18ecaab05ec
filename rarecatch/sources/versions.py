"""Append-only versioned folders: replacing a table never deletes anything.

A write goes to a new ``<folder>/version=<stamp>`` folder and, once complete, appends
one row to ``<folder>/_versions``. Readers follow the log, so they see the newest
complete version (or, for tables built from many writes, every complete write) and
never a half-written one. Old versions stay where they are; nothing at a path given
to the library is removed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("replaces", T.ArrayType(T.StringType())),
    ]
)


def new_stamp() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(
    spark: SparkSession, folder: str, write: Callable[[str], None], tag: str = "", replaces: tuple[str, ...] = ()
) -> str:
    """Run ``write(path)`` into a fresh version folder, then log it; returns the path.

    ``replaces`` names versions whose content the new one holds too; readers of all versions skip them.
    """
    version = new_stamp()
    path = f"{folder}/version={version}"
    write(path)
    entry = spark.createDataFrame([(version, path, tag, dt.datetime.now(dt.timezone.utc), list(replaces))], LOG_SCHEMA)
    append_entry(entry, f"{folder}/_versions", version)
    return path


def append_entry(entry: DataFrame, log: str, name: str) -> None:
    """Add a row to a log. Each has a folder of its own, since Spark writers that share one disturb each other."""
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{log}/{name}")


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame | None:
    """All complete rows of a log, or None before the first one."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(log)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def version_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """The complete versions of ``folder``, or None before the first one."""
    return read_log(spark, f"{folder}/_versions", LOG_SCHEMA)


def current_path(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version, or None."""
    log = version_log(spark, folder)
    if log is None:
        return None
    row = log.orderBy(F.desc("version")).select("path").first()
    return row[0] if row else None


def log_rows(spark: SparkSession, folder: str) -> list[Row]:
    """The log of ``folder`` in order of versions, one small row per write; empty before the first."""
    log = version_log(spark, folder)
    return log.orderBy("version").collect() if log is not None else []


def not_replaced(log: list[Row]) -> list[Row]:
    """The versions that no other one replaces."""
    gone = {name for r in log for name in r["replaces"] or ()}
    return [r for r in log if r["version"] not in gone]


def latest_per_tag(spark: SparkSession, folder: str, skip: str | None = None) -> list[str]:
    """Paths of the newest complete version of every tag (one per batch, say) but ``skip``."""
    return list({r["tag"]: r["path"] for r in not_replaced(log_rows(spark, folder)) if r["tag"] != skip}.values())


def live_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Version name -> path of every complete version that no other one replaces, oldest first."""
    return {r["version"]: r["path"] for r in not_replaced(log_rows(spark, folder))}


def all_paths(spark: SparkSession, folder: str) -> list[str]:
    """Paths of every complete version that no other one replaces, oldest first."""
    return list(live_versions(spark, folder).values())
