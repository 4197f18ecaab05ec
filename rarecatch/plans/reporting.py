"""Batch evaluation: score a labelled table once, then derive every report from it.

Scored rows are written once and read back, so the five reports share one scoring
pass; each report is a small aggregate over the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.functions.encoding import verdict_label
from rarecatch.operators.box_stats import amount_rows, box_stats
from rarecatch.operators.evaluation import (
    classification_metrics,
    confusion_matrix,
    fraud_count_by_category,
    prediction_distribution,
)
from rarecatch.operators.scoring import SCORING_MODEL, score_transactions
from rarecatch.schema import LABEL
from rarecatch.session import read_table, work_dir
from rarecatch.sources.registry import ModelBundle, latest_registry_bundle

REPORTED_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("trans_num", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("predicted_label", T.StringType()),
        T.StructField("model_version", T.LongType()),
    ]
)


def score_for_report(txns: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Scored rows: raw amount and category beside the label, verdict and version."""
    if LABEL not in txns.columns:
        raise ValueError(f"the table to evaluate has no {LABEL!r} label column")
    has_category = "category" in txns.columns
    if not has_category:
        txns = txns.withColumn("category", F.lit(None).cast("string"))
    raw = txns.select("*", F.col("amt").alias("_raw_amt"), F.col("category").alias("_raw_category"))
    scored = score_transactions(raw, bundle, ["row_index", "trans_num", LABEL, "_raw_amt", "_raw_category"])
    return scored.select(
        "row_index",
        "trans_num",
        F.col("_raw_category").alias("category"),
        F.col("_raw_amt").alias("amt"),
        F.col(LABEL).alias("actual"),
        "predicted",
        verdict_label().alias("predicted_label"),
        F.lit(bundle.version).cast("long").alias("model_version"),
    )


def batch_inference_report(txns: DataFrame, bundle: ModelBundle, out: str) -> DataFrame:
    """Score ``txns`` once, write the scored rows and the five reports under ``out``."""
    spark = txns.sparkSession
    has_category = "category" in txns.columns
    score_for_report(txns, bundle).write.mode("errorifexists").parquet(f"{out}/scored")
    scored = spark.read.schema(REPORTED_SCHEMA).parquet(f"{out}/scored")
    measured = scored.where(F.col("predicted").isNotNull())
    classification_metrics(measured).write.mode("errorifexists").parquet(f"{out}/metrics")
    confusion_matrix(measured).write.mode("errorifexists").parquet(f"{out}/confusion_matrix")
    prediction_distribution(measured).write.mode("errorifexists").parquet(f"{out}/prediction_distribution")
    if has_category:
        box_stats(amount_rows(measured)).write.mode("errorifexists").parquet(f"{out}/amount_box_stats")
        fraud_count_by_category(measured).write.mode("errorifexists").parquet(f"{out}/fraud_count_by_category")
    return scored


def batch_inference_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = latest_registry_bundle(read_table(spark, tables_dir, "model_registry"), SCORING_MODEL)
    if bundle is None:
        return spark.createDataFrame([], REPORTED_SCHEMA)
    txns = read_table(spark, tables_dir, "card_txns_eval")
    return batch_inference_report(txns, bundle, work_dir(spark, "batch_inference_report"))
