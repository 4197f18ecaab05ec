"""Cleaning raw transactions: exact-repeat removal, profiling, validation, column drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.functions.encoding import gender_scoring_code, gender_training_code
from rarecatch.functions.rules import VALID, first_broken, raw_transaction_rules
from rarecatch.schema import LABEL, UNUSED_COLUMNS
from rarecatch.session import read_table, work_dir

# Distinct raw rows (null equals null, NaN equals NaN).
DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM card_txns"

# Row, column and fraud counts before and after removing exact repeats.
SHAPE_PROFILE_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows, 23 AS n_columns,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud FROM card_txns
UNION ALL
SELECT 'deduplicated', count(*), 23, count(*) FILTER (WHERE is_fraud = 1)
FROM (SELECT DISTINCT * FROM card_txns)
"""

# The modelling columns of every raw row.
DROP_UNUSED_COLUMNS_SQL = """
SELECT category, amt, gender, zip, lat, long, city_pop, merch_lat, merch_long, is_fraud
FROM card_txns
"""

_REASON_SQL = """
CASE
  WHEN amt IS NULL OR CAST(amt AS VARCHAR) ILIKE '%nan' OR amt < 0 THEN 'amt_invalid'
  WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'gender_invalid'
  WHEN category IS NULL OR category NOT IN ('entertainment', 'food_dining', 'gas_transport',
       'grocery_net', 'grocery_pos', 'health_fitness', 'home', 'kids_pets', 'misc_net',
       'misc_pos', 'personal_care', 'shopping_net', 'shopping_pos', 'travel')
    THEN 'category_invalid'
  WHEN zip IS NULL OR zip < 0 THEN 'zip_invalid'
  WHEN city_pop IS NULL OR city_pop < 0 THEN 'city_pop_invalid'
  WHEN lat IS NULL OR CAST(lat AS VARCHAR) ILIKE '%nan' OR long IS NULL OR CAST(long AS VARCHAR) ILIKE '%nan'
       OR merch_lat IS NULL OR CAST(merch_lat AS VARCHAR) ILIKE '%nan' OR merch_long IS NULL OR CAST(merch_long AS VARCHAR) ILIKE '%nan'
    THEN 'geo_missing'
END
"""

# First broken input rule per raw row.
RAW_TXN_VALIDATE_SQL = f"""
SELECT row_index, trans_num, r IS NULL AS is_valid, r AS reason
FROM (SELECT *, {_REASON_SQL} AS r FROM card_txns)
"""

# Rows and frauds per validation outcome.
VALIDATION_SUMMARY_SQL = f"""
SELECT coalesce({_REASON_SQL}, 'valid') AS outcome, count(*) AS n_rows,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud
FROM card_txns GROUP BY 1
"""

# Both gender codings per stored gender value.
GENDER_ENCODE_SQL = """
SELECT gender, count(*) AS n_rows,
       CAST(CASE WHEN gender = 'F' THEN 1 WHEN gender = 'M' THEN 0 END AS BIGINT) AS training_code,
       CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS BIGINT) AS scoring_code
FROM card_txns GROUP BY gender
"""


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in ``subset``) kept once; nulls and NaNs compare equal.

    A hash aggregate on the full row: it combines map-side, so repeated deliveries of
    the same row are collapsed before the shuffle.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def shape_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, columns and frauds before and after exact-repeat removal, in one pass."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return profile_copies(copies, len(df.columns), label)


def profile_copies(copies: DataFrame, n_columns: int, label: str = LABEL) -> DataFrame:
    """The two-stage shape profile from distinct rows carrying their ``_copies`` count."""
    fraud = F.col(label) == 1
    totals = copies.agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.sum(F.when(fraud, F.col("_copies")).otherwise(0)).cast("long").alias("raw_fraud"),
        F.count(F.lit(1)).alias("dedup_rows"),
        F.count_if(fraud).alias("dedup_fraud"),
    )
    width = F.lit(n_columns).cast("int")
    return totals.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("raw").alias("stage"),
                    F.coalesce("raw_rows", F.lit(0)).alias("n_rows"),
                    width.alias("n_columns"),
                    F.coalesce("raw_fraud", F.lit(0)).alias("n_fraud"),
                ),
                F.struct(
                    F.lit("deduplicated").alias("stage"),
                    F.col("dedup_rows").alias("n_rows"),
                    width.alias("n_columns"),
                    F.col("dedup_fraud").alias("n_fraud"),
                ),
            )
        ).alias("s")
    ).select("s.*")


def drop_unused_columns(df: DataFrame, names: tuple[str, ...] = UNUSED_COLUMNS) -> DataFrame:
    """Drop identifier, personal and time columns; absent names are skipped."""
    return df.drop(*names)


def label_separate(df: DataFrame, label: str = LABEL, key: str = "row_index") -> tuple[DataFrame, DataFrame]:
    """(features, labels): the table without its label, and (key, label).

    Both keep ``key`` so they stay aligned by value, not by position. A table without
    the label column is an error.
    """
    if label not in df.columns:
        raise ValueError(f"the table has no {label!r} label column")
    return df.drop(label), df.select(key, label)


def with_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first model input rule the row breaks, or null."""
    return df.withColumn("reason", first_broken(raw_transaction_rules()))


def validate_transactions(df: DataFrame) -> DataFrame:
    """One row per input row: row_index, trans_num, is_valid, reason."""
    return with_reason(df).select(
        "row_index", "trans_num", F.col("reason").isNull().alias("is_valid"), "reason"
    )


def route_transactions(df: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows (with reason) as two tables under ``out_path``.

    One pass: rows are written once, partitioned by outcome, so ``status=valid`` and
    ``status=quarantine`` are separate folders readable on their own. The returned
    frames read the stored rows, so later steps do not recompute the checks.
    """
    spark = df.sparkSession
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    with_reason(df).withColumn("status", status).write.mode("errorifexists").partitionBy(
        "status"
    ).parquet(out_path)
    stored = spark.read.parquet(out_path)
    valid = stored.where(F.col("status") == "valid").drop("status", "reason")
    quarantined = stored.where(F.col("status") == "quarantine").drop("status")
    return valid, quarantined


def validation_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and frauds per validation outcome ('valid' or the first broken rule)."""
    outcome = F.coalesce(first_broken(raw_transaction_rules()), F.lit(VALID))
    return df.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_fraud")
    )


def gender_encode(df: DataFrame) -> DataFrame:
    """Per stored gender value (null too): its count, training code and scoring code."""
    return (
        df.groupBy("gender")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("gender", "n_rows", gender_training_code().alias("training_code"),
                gender_scoring_code().alias("scoring_code"))
    )


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def dedup_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_rows(_txns(spark, tables_dir))


def shape_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_profile(_txns(spark, tables_dir))


def drop_unused_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_unused_columns(_txns(spark, tables_dir))


def raw_txn_validate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every raw row, writing valid and quarantined rows to separate tables."""
    out = work_dir(spark, "raw_txn_validate")
    valid, quarantined = route_transactions(_txns(spark, tables_dir), out)
    return valid.select(
        "row_index", "trans_num", F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason")
    ).unionByName(
        quarantined.select("row_index", "trans_num", F.lit(False).alias("is_valid"), "reason")
    )


def validation_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_summary(_txns(spark, tables_dir))


def gender_encode_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_encode(_txns(spark, tables_dir))
