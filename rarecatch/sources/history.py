"""One lasting payment history from transaction files that arrive late, twice or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.schema import RAW_TXN_SCHEMA
from rarecatch.session import stored
from rarecatch.sources.csv import csv_sources, parse_transactions
from rarecatch.sources.merged import MergedTable

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        *RAW_TXN_SCHEMA.fields,
    ]
)
FILE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType())])
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def newest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per ``trans_num``: of the newest file, then the greatest source, then the greatest ``row_index``."""
    columns = [c for c in DELIVERY_SCHEMA.fieldNames() if c != "trans_num"]
    newest = rows.groupBy("trans_num").agg(F.max(F.struct(*columns)).alias("newest"))
    return newest.select("trans_num", "newest.*").select(*DELIVERY_SCHEMA.fieldNames())


def payments(folder: str) -> MergedTable:
    """The payments of a history, one row each."""
    return MergedTable(f"{folder}/payments", DELIVERY_SCHEMA, newest_deliveries)


def rejections(folder: str) -> MergedTable:
    """What a history could not take in: archives, members, sources and lines, with the reason."""
    return MergedTable(f"{folder}/rejections", REJECTED_SCHEMA)


def taken_files(folder: str) -> MergedTable:
    """The files that a history has taken in completely."""
    return MergedTable(f"{folder}/files", FILE_SCHEMA)


def parse_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: the dated payments of landed files, and everything that gives none."""
    sources, unread = csv_sources(files)
    parsed, bad_lines, bad_sources = parse_transactions(sources)
    dates = stored(sources.select("source", "path").join(files.select("path", "modification_time"), "path").drop("path"), "source_dates")
    rows = parsed.join(dates, "source")
    nothing = F.lit(None).cast("string")
    joined = lambda text, names: F.concat(F.lit(text), F.array_join(names, ", "))
    unnamed = rows.where("trans_num IS NULL").select(
        "source", F.lit(None).cast("int"), F.lit("no trans_num"), F.concat(F.lit("row_index "), F.coalesce(F.col("row_index").cast("string"), F.lit("unknown")))
    )
    rejected = (
        unread.select(F.concat_ws("!", "source_path", "member"), F.lit(None).cast("int"), "reason", nothing)
        .union(bad_sources.select("source", F.lit(None).cast("int"), joined("missing columns: ", "missing"), nothing))
        .union(bad_lines.select("source", "line_number", joined("bad values: ", "bad_columns"), "line"))
        .union(unnamed)
    )
    return rows.where("trans_num IS NOT NULL"), rejected.toDF(*REJECTED_SCHEMA.fieldNames())


def take_in(files: DataFrame, folder: str) -> int:
    """Merge the landed files that are new into the history in ``folder``; returns how many there were.

    ``files`` holds ``(path, modification_time, content)``. A file is noted as taken in only after its payments and
    rejections are stored. A run stopped midway is simply repeated: merging the same rows again changes nothing.
    """
    spark = files.sparkSession
    done = taken_files(folder).read(spark)
    listed = files.select("path", "modification_time")
    new = stored(listed.join(done, ["path", "modification_time"], "left_anti"), "new_deliveries")
    n = new.count()
    if n:
        rows, rejected = parse_deliveries(files.join(new, ["path", "modification_time"], "left_semi"))
        payments(folder).add(rows)
        rejections(folder).add(rejected)
        taken_files(folder).add(new)
    return n
