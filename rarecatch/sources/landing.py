"""Landing raw files: archive expansion, the raw zone and incremental landing.

Input is a binary-file listing: one row per file with ``path`` and ``content``
(``spark.read.format("binaryFile")`` gives this shape). ZIP archives are expanded on
the executors with ``mapInPandas``, one archive at a time, so the parallelism is one
task per batch of archives and no archive passes through the driver. Everything else
is DataFrame work.
"""

from __future__ import annotations

import datetime as dt
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.session import cut_lineage, read_table, stored, work_dir
from rarecatch.sources.merged import MergedTable
from rarecatch.sources.versions import all_paths, write_version

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_ZIP = r"(?i)\.zip$"


def is_archive(path: str = "path") -> F.Column:
    return F.col(path).rlike(_ZIP)


def unsafe_member(name: str) -> str | None:
    """Why a member path may not be extracted, or None when it is safe."""
    if name.startswith(("/", "\\")) or re.match(r"^[A-Za-z]:", name):
        return "absolute member path"
    if any(part == ".." for part in re.split(r"[/\\]", name)):
        return "member path leaves the archive"
    return None


#: What damaged, truncated and encrypted archives raise (encryption is a RuntimeError).
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zipfile.LargeZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    ValueError,
    NotImplementedError,
    RuntimeError,
)


def _archive_rows(path: str, content: bytes) -> Iterator[tuple]:
    """Rows for one archive, one member at a time.

    The archive is checked completely first (every member's CRC), so a truncated or
    corrupt archive gives a single rejection row and no members; members are then
    decompressed and emitted one by one, so memory holds one member at a time. Of
    members that share a name the last one counts, as in every ZIP tool.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        broken = zf.testzip()
    except _ARCHIVE_ERRORS as err:
        yield (path, None, None, None, f"unreadable archive: {type(err).__name__}: {err}")
        return
    if broken is not None:
        yield (path, None, None, None, f"unreadable archive: bad member {broken}")
        return
    with zf:
        for info in {i.filename: i for i in zf.infolist()}.values():
            if info.is_dir():
                continue
            why = unsafe_member(info.filename)
            if why:
                yield (path, info.filename, None, None, why)
                continue
            data = zf.read(info)
            yield (path, info.filename, len(data), data, None)


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in MEMBER_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _archive_rows(path, bytes(content)):
                yield pd.DataFrame([row], columns=columns)


def expand_archives(files: DataFrame) -> DataFrame:
    """One row per member of each landed ZIP archive, plus rows explaining rejections.

    Member rows have a null ``reason``; an unreadable archive gives one row with a null
    member and a reason; a member with an unsafe path gives a row without content.
    """
    archives = files.where(is_archive()).select("path", "content")
    return archives.mapInPandas(_expand, MEMBER_SCHEMA)


def archive_members(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, rejections) of every landed archive; the expansion runs once."""
    expanded = cut_lineage(expand_archives(files))
    members = expanded.where(F.col("reason").isNull()).drop("reason")
    rejected = expanded.where(F.col("reason").isNotNull()).select(
        F.col("archive").alias("source_path"), "member", "reason"
    )
    return members, rejected


#: What a landing run stores: objects, and rejections as rows without content.
LANDED_SCHEMA = T.StructType([*OBJECT_SCHEMA.fields, *QUARANTINE_SCHEMA.fields[1:]])


def raw_objects(files: DataFrame) -> DataFrame:
    """Objects and rejections of ``files`` in one pass: plain files keep their path, members go under the archive's name."""
    plain = files.where(~is_archive()).select(
        F.col("path").alias("object_name"),
        F.col("path").alias("source_path"),
        F.length("content").cast("long").alias("size"),
        "content",
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("string").alias("reason"),
    )
    name = F.concat(F.regexp_replace("archive", _ZIP, ""), F.lit("/"), F.col("member"))
    inside = expand_archives(files).select(
        F.when(F.col("reason").isNull(), name).alias("object_name"),
        F.col("archive").alias("source_path"),
        "size",
        "content",
        "member",
        "reason",
    )
    return plain.unionByName(inside)


def read_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every object of the raw zone, in its most recently landed form."""
    return current_objects(spark, raw_dir).select(*OBJECT_SCHEMA.fieldNames())


def current_objects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw zone's objects with the member of the archive that each came from, if any.

    Which stored copy of a name counts (of the newest run, then of the greatest source path) is found from
    the names alone. The others are listed, and contents move between machines only if that list is long.
    """
    paths = all_paths(spark, raw_dir)
    if not paths:
        return spark.createDataFrame([], LANDED_SCHEMA)
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField("version", T.StringType())])
    objects = spark.read.schema(schema).option("basePath", raw_dir).parquet(*paths).where("object_name IS NOT NULL")
    copy = F.struct("version", "source_path")
    newest = objects.groupBy("object_name").agg(F.max(copy).alias("newest"))
    names = ["object_name", "version", "source_path"]
    older = stored(objects.select(*names).join(newest, "object_name").where(copy < F.col("newest")).select(*names), "older_objects")
    return objects.join(older, names, "left_anti")


def write_objects(files: DataFrame, raw_dir: str) -> DataFrame:
    """Add the objects of ``files`` to the raw zone; returns the rejections.

    Each landing run is a new version of the zone, written in one pass without moving contents between
    machines. Nothing is rewritten or deleted; readers take the newest copy of each name, so landing the same
    files again leaves the zone's content unchanged.
    """
    path = write_version(files.sparkSession, raw_dir, raw_objects(files).write.mode("errorifexists").parquet)
    landed = files.sparkSession.read.schema(LANDED_SCHEMA).parquet(path)
    return landed.where("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.fieldNames())


def quarantine(folder: str) -> MergedTable:
    """The rejections of all landing runs, each listed once."""
    return MergedTable(folder, QUARANTINE_SCHEMA)


def land_raw_files(files: DataFrame, raw_dir: str, quarantine_dir: str) -> None:
    """Land every file and archive member into ``raw_dir``."""
    quarantine(quarantine_dir).add(write_objects(files, raw_dir))


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def land_new_files(files: DataFrame, raw_dir: str, quarantine_dir: str, manifest_dir: str) -> int:
    """Land only files whose path is not in the manifest; returns how many were processed.

    Objects are upserted first and the manifest entries appended last, so a run stopped
    midway leaves its files unrecorded; the restart lands them again under the same
    object names, which replaces rather than repeats them.
    """
    spark = files.sparkSession
    done = read_manifest(spark, manifest_dir).select("path")
    new = stored(files.select("path", "modification_time").join(done, "path", "left_anti"), "new_files")
    n = new.count()
    if n == 0:
        return 0
    rejected = write_objects(files.join(new.select("path"), "path", "left_semi"), raw_dir)
    quarantine(quarantine_dir).add(rejected)
    failed = rejected.where(F.col("member").isNull()).select(F.col("source_path").alias("path"), F.lit(1).alias("_bad"))
    entries = new.join(failed, "path", "left").select(
        "path",
        "modification_time",
        F.when(F.col("_bad").isNotNull(), "quarantined").otherwise("landed").alias("outcome"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("processed_at"),
    )
    entries.write.mode("append").parquet(manifest_dir)
    return n


def archive_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every landed archive; rejections go to a side table."""
    members, rejected = archive_members(read_table(spark, tables_dir, "landed_files"))
    rejected.write.mode("errorifexists").parquet(work_dir(spark, "archive_rejections"))
    return members


def land_raw_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every landed file into a fresh raw zone and return the zone's objects."""
    out = work_dir(spark, "raw_zone")
    files = read_table(spark, tables_dir, "landed_files")
    land_raw_files(files, f"{out}/raw", f"{out}/quarantine")
    return read_raw_zone(spark, f"{out}/raw")
