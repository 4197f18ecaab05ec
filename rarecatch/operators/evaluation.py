"""Evaluation reports over scored rows: confusion matrix, metrics, shares and rankings.

Each report is one small aggregate over the scored rows. The scored rows are expected
to be persisted or written once by the caller when several reports share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecatch.functions.encoding import verdict_label
from rarecatch.functions.metrics import confusion_counts, with_rates
from rarecatch.operators.verdicts import _VERDICT_CTE, first_rows, scored_rows
from rarecatch.session import read_table

_SCORED_CTE = (
    _VERDICT_CTE
    + """, scored AS (
  SELECT e.*, e.is_fraud AS actual, v.predicted, v.model_version
  FROM card_txns_eval e JOIN verdicts v ON e.trans_num = v.trans_num)
"""
)

# Counts per (actual, predicted) over the labels seen, empty cells included.
CONFUSION_MATRIX_SQL = (
    _SCORED_CTE
    + """, labels AS (SELECT actual AS label FROM scored UNION SELECT predicted FROM scored)
SELECT a.label AS actual, p.label AS predicted,
       CAST((SELECT count(*) FROM scored s WHERE s.actual = a.label AND s.predicted = p.label)
            AS BIGINT) AS n
FROM labels a, labels p
"""
)

# Accuracy, recall and F1 for the fraud class.
CLASSIFICATION_METRICS_SQL = (
    _SCORED_CTE
    + """, c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual <> 1 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted <> 1) AS fn,
         count(*) FILTER (WHERE actual <> 1 AND predicted <> 1) AS tn
  FROM scored)
SELECT n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""
)

_PER_VERSION_CTE = """
WITH answers AS (
  SELECT trans_num, model_version, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num, model_version
                                 ORDER BY scored_at DESC, predicted DESC) AS rn
    FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1),
actuals AS (
  SELECT trans_num, is_fraud AS actual FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_index) AS rn
    FROM card_txns_eval) WHERE rn = 1),
c AS (
  SELECT a.model_version, count(*) AS n,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual <> 1 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted <> 1) AS fn,
         count(*) FILTER (WHERE actual <> 1 AND predicted <> 1) AS tn
  FROM answers a JOIN actuals t ON a.trans_num = t.trans_num
  GROUP BY a.model_version),
m AS (
  SELECT *,
         CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM c)
"""

# Confusion counts and metrics of each deployed model version's answers.
METRICS_BY_MODEL_VERSION_SQL = (
    _PER_VERSION_CTE
    + "SELECT model_version, n, tp, fp, fn, tn, accuracy, recall, f1 FROM m"
)

# The version with the best recall, lower version winning ties, none when recall is 0.
CHAMPION_SELECT_SQL = (
    _PER_VERSION_CTE
    + """SELECT model_version, recall FROM m WHERE recall > 0
ORDER BY recall DESC, model_version LIMIT 1"""
)

# Count and share of scored rows per verdict label.
PREDICTION_DISTRIBUTION_SQL = (
    _SCORED_CTE
    + """, d AS (
  SELECT CASE WHEN predicted = 1 THEN 'Fraud' ELSE 'Not Fraud' END AS predicted_label,
         count(*) AS n
  FROM scored GROUP BY 1)
SELECT predicted_label, n, 100.0 * n / sum(n) OVER () AS percent,
       CAST(row_number() OVER (ORDER BY n DESC, predicted_label) AS INTEGER) AS position
FROM d
"""
)

# Rows flagged as fraud per category, most first.
FRAUD_COUNT_BY_CATEGORY_SQL = (
    _SCORED_CTE
    + """, d AS (
  SELECT category, count(*) AS n FROM scored
  WHERE predicted = 1 AND category IS NOT NULL GROUP BY category)
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position
FROM d
"""
)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) over the sorted labels seen, empty cells included."""
    cells = scored.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    labels = cells.select(
        F.array_sort(
            F.array_distinct(
                F.concat(
                    F.collect_set(F.col("actual").cast("int")),
                    F.collect_set(F.col("predicted").cast("int")),
                )
            )
        ).alias("labels")
    )
    # The label set has one entry per class, so the grid is classes x classes.
    grid = labels.select(F.explode("labels").alias("actual"), "labels").select(
        "actual", F.explode("labels").alias("predicted")
    )
    return grid.join(cells, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def classification_metrics(scored: DataFrame) -> DataFrame:
    """One row: n, tp, fp, fn, tn, accuracy, recall, f1."""
    return with_rates(scored.agg(*confusion_counts()))


def version_answers(txns: DataFrame, served: DataFrame) -> DataFrame:
    """One answer per (trans_num, model_version) joined to the payment's actual label."""
    answers = (
        served.where(F.col("predicted").isNotNull())
        .groupBy("trans_num", "model_version")
        .agg(F.max(F.struct("scored_at", "predicted")).alias("best"))
        .select("trans_num", "model_version", F.col("best.predicted").alias("predicted"))
    )
    actuals = first_rows(txns, ["is_fraud"]).withColumnRenamed("is_fraud", "actual")
    return answers.join(actuals, "trans_num")


def metrics_by_model_version(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, recall and F1 per deployed model version."""
    counts = version_answers(txns, served).groupBy("model_version").agg(*confusion_counts())
    return with_rates(counts)


def champion_select(version_metrics: DataFrame) -> DataFrame:
    """The first version (ascending) with the highest recall, only if that recall is above 0."""
    return (
        version_metrics.where(F.col("recall") > 0)
        .orderBy(F.desc("recall"), F.asc("model_version"))
        .limit(1)
        .select("model_version", "recall")
    )


def prediction_distribution(scored: DataFrame) -> DataFrame:
    """Count, share and rank of scored rows per verdict label."""
    counts = scored.groupBy(verdict_label().alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The window runs over the two aggregated label rows only.
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("n"), F.asc("predicted_label"))
    return counts.select(
        "predicted_label",
        "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(everything)).alias("percent"),
        F.row_number().over(ranked).cast("int").alias("position"),
    )


def fraud_count_by_category(scored: DataFrame) -> DataFrame:
    """Rows flagged as fraud per category, most first; null categories left out."""
    counts = (
        scored.where((F.col("predicted") == 1) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per category present, so this ranking window is small.
    ranked = Window.orderBy(F.desc("n"), F.asc("category"))
    return counts.select("category", "n", F.row_number().over(ranked).cast("int").alias("position"))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(
        read_table(spark, tables_dir, "card_txns_eval"),
        read_table(spark, tables_dir, "served_predictions"),
    )


def confusion_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(_scored(spark, tables_dir))


def classification_metrics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_metrics(_scored(spark, tables_dir))


def prediction_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_distribution(_scored(spark, tables_dir))


def fraud_count_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_count_by_category(_scored(spark, tables_dir))


def metrics_by_model_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_by_model_version(
        read_table(spark, tables_dir, "card_txns_eval"),
        read_table(spark, tables_dir, "served_predictions"),
    )


def champion_select_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champion_select(metrics_by_model_version_from_tables(spark, tables_dir))
