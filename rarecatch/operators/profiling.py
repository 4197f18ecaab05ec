"""Label profiles of the training history: where and when fraud concentrates.

Both are one hash aggregate over the distinct, valid rows, so a hot category or hour
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.operators.cleaning import _REASON_SQL, dedup_rows
from rarecatch.operators.features import valid_rows
from rarecatch.schema import LABEL
from rarecatch.session import read_table

_KEPT = f"k AS (SELECT * FROM (SELECT DISTINCT * FROM card_txns) WHERE ({_REASON_SQL}) IS NULL)"

# Rows, frauds and fraud rate per category of distinct valid rows.
CATEGORY_FRAUD_RATES_SQL = f"""
WITH {_KEPT}
SELECT category, count(*) AS n_rows, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM k GROUP BY category
"""

# Rows, frauds and fraud rate per hour of the day of distinct valid rows.
FRAUD_RATE_BY_HOUR_SQL = f"""
WITH {_KEPT}
SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM k GROUP BY 1
"""


def _rates(df: DataFrame, key) -> DataFrame:
    fraud = F.count_if(F.col(LABEL) == 1)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        fraud.alias("n_fraud"),
        (fraud / F.count(F.lit(1))).alias("fraud_rate"),
    )


def category_fraud_rates(txns: DataFrame) -> DataFrame:
    """Per category: distinct valid rows, frauds among them and the fraud rate."""
    return _rates(valid_rows(dedup_rows(txns)), "category")


def fraud_rate_by_hour(txns: DataFrame) -> DataFrame:
    """Per hour of the day (0-23, local to the export): rows, frauds and the fraud rate."""
    hour = F.hour("trans_date_trans_time").cast("int").alias("hour")
    return _rates(valid_rows(dedup_rows(txns)), hour)


def category_fraud_rates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_fraud_rates(read_table(spark, tables_dir, "card_txns"))


def fraud_rate_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_rate_by_hour(read_table(spark, tables_dir, "card_txns"))
