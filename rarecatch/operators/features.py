"""Model features: standardisation statistics, category vocabulary and the 22 inputs.

Fitting is one aggregate over the whole table (map-side combined, one small row to
the driver); applying is a single projection with the statistics as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecatch.functions.encoding import (
    category_flags,
    finite,
    gender_training_code,
    standardised,
)
from rarecatch.functions.rules import first_broken, raw_transaction_rules
from rarecatch.operators.cleaning import dedup_rows
from rarecatch.schema import (
    CATEGORIES,
    FEATURE_NAMES,
    LABEL,
    NUMERIC_FEATURES,
    SCALER_REPORT_ORDER,
)
from rarecatch.session import cut_lineage, read_table

_NUMERIC_SQL = {
    n: f"CASE WHEN CAST({n} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST({n} AS DOUBLE) END"
    for n in NUMERIC_FEATURES
}

# Mean and population deviation of the seven numerics over distinct rows.
SCALER_FIT_SQL = "WITH d AS (SELECT DISTINCT * FROM card_txns)\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature, {i} AS position, count({_NUMERIC_SQL[n]}) AS n, "
    f"avg({_NUMERIC_SQL[n]}) AS mean, stddev_pop({_NUMERIC_SQL[n]}) AS std, "
    f"CASE WHEN coalesce(stddev_pop({_NUMERIC_SQL[n]}), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({_NUMERIC_SQL[n]}) END AS scale FROM d"
    for i, n in enumerate(SCALER_REPORT_ORDER)
)

# Distinct non-null categories with their rank and row count.
CATEGORY_VOCABULARY_SQL = """
SELECT category, 'category_' || category AS column_name,
       CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM card_txns) WHERE category IS NOT NULL GROUP BY category
"""

_STATS_CTE = "s AS (SELECT " + ", ".join(
    f"avg({_NUMERIC_SQL[n]}) AS m_{n}, "
    f"CASE WHEN coalesce(stddev_pop({_NUMERIC_SQL[n]}), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({_NUMERIC_SQL[n]}) END AS s_{n}"
    for n in NUMERIC_FEATURES
)

# The 22 training features of every distinct row, scaled over the distinct rows.
TRAINING_FEATURES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM card_txns),\n"
    + _STATS_CTE
    + " FROM d)\nSELECT row_index, is_fraud, "
    + ", ".join(
        f"({_NUMERIC_SQL[n]} - m_{n}) / s_{n} AS {n}" if n in NUMERIC_FEATURES else
        ("CAST(CASE WHEN gender = 'F' THEN 1 WHEN gender = 'M' THEN 0 END AS BIGINT) AS gender"
         if n == "gender" else
         f"CAST(CASE WHEN category = '{n[9:]}' THEN 1 ELSE 0 END AS BIGINT) AS {n}")
        for n in FEATURE_NAMES
    )
    + " FROM d, s"
)


def scaler_stats(df: DataFrame, columns: tuple[str, ...] = SCALER_REPORT_ORDER) -> DataFrame:
    """Per column: n (values neither null nor NaN), mean, population std, scale (std, or 1).

    All columns are fitted in one aggregate; NaN and null are ignored.
    """
    aggs = []
    for n in columns:
        x = finite(n)
        aggs += [F.count(x).alias(f"n_{n}"), F.avg(x).alias(f"m_{n}"), F.stddev_pop(x).alias(f"s_{n}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("feature"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"n_{n}").alias("n"),
            F.col(f"m_{n}").alias("mean"),
            F.col(f"s_{n}").alias("std"),
            F.when(F.coalesce(F.col(f"s_{n}"), F.lit(0.0)) == 0, F.lit(1.0))
            .otherwise(F.col(f"s_{n}"))
            .alias("scale"),
        )
        for i, n in enumerate(columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def fit_scaler(df: DataFrame, columns: tuple[str, ...] = NUMERIC_FEATURES) -> dict[str, tuple[float | None, float]]:
    """Per column: (mean, scale). The driver receives one row per column."""
    fitted = {r["feature"]: (r["mean"], r["scale"]) for r in scaler_stats(df, columns).collect()}
    return {n: fitted[n] for n in columns}


def category_vocabulary(df: DataFrame, col: str = "category") -> DataFrame:
    """Distinct non-null values exactly as stored, ranked in binary order, with row counts."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per distinct value: the ranking window runs over the vocabulary only.
    ranked = Window.orderBy(col)
    return counts.select(
        F.col(col).alias("category"),
        F.concat(F.lit("category_"), F.col(col)).alias("column_name"),
        (F.row_number().over(ranked) - 1).cast("int").alias("position"),
        "n_rows",
    )


def onehot_discovered(df: DataFrame, vocabulary: list[str], col: str = "category") -> DataFrame:
    """Replace ``col`` by one 0/1 ``category_<v>`` column per vocabulary value, in order.

    The vocabulary comes from ``category_vocabulary`` on the training rows and is stored
    with the model, so every later table is encoded with the same columns; a value
    outside it (or null) gives all zeros.
    """
    keep = [F.col(c) for c in df.columns if c != col]
    return df.select(*keep, *category_flags(tuple(vocabulary), col))


def learned_vocabulary(df: DataFrame, col: str = "category") -> list[str]:
    """The vocabulary values in binary order; the driver receives one row per value."""
    return [r["category"] for r in category_vocabulary(df, col).orderBy("position").collect()]


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows breaking none of the model's input rules."""
    return df.where(first_broken(raw_transaction_rules()).isNull())


def model_features(
    df: DataFrame,
    scaler: dict[str, tuple[float | None, float]],
    keep: list[str],
    categories: tuple[str, ...] = CATEGORIES,
) -> DataFrame:
    """``keep`` columns, then the 22 inputs in model order with the training gender rule."""
    scaled = {n: standardised(n, m, s) for n, (m, s) in scaler.items()}
    cols: list[Column] = [F.col(c) for c in keep]
    for name in FEATURE_NAMES[:8]:
        cols.append(gender_training_code().alias("gender") if name == "gender" else scaled[name].alias(name))
    cols += category_flags(categories)
    return df.select(*cols)


def training_features(df: DataFrame) -> DataFrame:
    """Distinct rows as row_index, is_fraud and the 22 inputs, scaled over those rows."""
    distinct = cut_lineage(dedup_rows(df))
    return model_features(distinct, fit_scaler(distinct), ["row_index", LABEL])


def standardised_valid_features(df: DataFrame) -> DataFrame:
    """Valid distinct rows as row_index, is_fraud and the 22 inputs scaled over them."""
    kept = cut_lineage(valid_rows(dedup_rows(df)))
    return model_features(kept, fit_scaler(kept), ["row_index", LABEL])


def scaler_fit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaler_stats(dedup_rows(read_table(spark, tables_dir, "card_txns")))


def category_vocabulary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_vocabulary(dedup_rows(read_table(spark, tables_dir, "card_txns")))


def training_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_features(read_table(spark, tables_dir, "card_txns"))
