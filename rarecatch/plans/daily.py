"""The daily end-to-end run: land, parse, prepare, train, validate and publish.

One entry point runs the stages in order on one session. Every stage writes its
output under the run folder, so a failed run can be inspected stage by stage and a
rerun over the same input gives the same counts at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecatch.plans.preparation import prepare_dataset
from rarecatch.plans.selection import train_and_select
from rarecatch.schema import RAW_TXN_COLUMNS
from rarecatch.session import read_table, work_dir
from rarecatch.sources.csv import landed_sources, read_sources
from rarecatch.sources.landing import land_raw_files

ROW_BITS = 32


def with_unique_ids(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, refused)``: ``row_index`` replaced by an id unique per (source, row_index).

    Sources are numbered in name order (one row per source file), and the id is
    ``source_number * 2^32 + row_index``. Rows whose index is null or outside [0, 2^32) can't be told apart and are refused.
    """
    usable = F.coalesce(F.col("row_index").between(0, (1 << ROW_BITS) - 1), F.lit(False))
    # One row per source file: the numbering window runs over the file list only.
    numbers = parsed.select("source").distinct().withColumn(
        "_source_no", F.row_number().over(Window.orderBy("source")).cast("long")
    )
    ided = parsed.where(usable).join(numbers, "source").withColumn(
        "row_index", F.shiftleft("_source_no", ROW_BITS) + F.col("row_index")
    )
    return ided.select(*RAW_TXN_COLUMNS), parsed.where(~usable)


def etl_train_daily(files: DataFrame, registry: DataFrame | None, out: str, store: str) -> DataFrame:
    """Raw files to a published model; returns this run's leaderboard."""
    spark = files.sparkSession
    land_raw_files(files, f"{out}/raw", f"{out}/landing_quarantine")
    parsed = read_sources(landed_sources(spark, f"{out}/raw"), f"{out}/parse_quarantine")
    rows, refused = with_unique_ids(parsed)
    rows.write.mode("errorifexists").parquet(f"{out}/transactions")
    refused.write.mode("errorifexists").parquet(f"{out}/parse_quarantine/unnumbered_rows")
    txns = spark.read.parquet(f"{out}/transactions")
    prepared = prepare_dataset(txns, f"{out}/prepared")
    return train_and_select(prepared, spark, f"{out}/training", store, registry)


def etl_train_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "etl_train_daily")
    return etl_train_daily(
        read_table(spark, tables_dir, "landed_files"),
        read_table(spark, tables_dir, "model_registry"),
        out,
        f"{out}/store",
    )
