"""Command line: run one batch job over a folder of tables and store its result.

    python -m rarecatch list
    python -m rarecatch run JOB TABLES_DIR OUT_DIR

``TABLES_DIR`` holds ``<table>.parquet`` folders; the result is written as Parquet to
``OUT_DIR``, which must not exist yet. Working folders go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from rarecatch.operators import (
    box_stats,
    cleaning,
    evaluation,
    features,
    monitoring,
    oversample,
    profiling,
    sampling,
    scoring,
    stored_forests,
    training,
    verdicts,
)
from rarecatch.plans import daily, deployment, preparation, reporting, selection
from rarecatch.sources import csv, landing

JOBS = {
    "dedup_rows": cleaning.dedup_rows_from_tables,
    "shape_profile": cleaning.shape_profile_from_tables,
    "drop_unused_columns": cleaning.drop_unused_columns_from_tables,
    "raw_txn_validate": cleaning.raw_txn_validate_from_tables,
    "validation_summary": cleaning.validation_summary_from_tables,
    "gender_encode": cleaning.gender_encode_from_tables,
    "resolve_latest_version": scoring.resolve_latest_version_from_tables,
    "scaler_transform": scoring.scaler_transform_from_tables,
    "serving_features": scoring.serving_features_from_tables,
    "batch_predict": scoring.batch_predict_from_tables,
    "score_latest_model": scoring.score_latest_model_from_tables,
    "request_validate": scoring.request_validate_from_tables,
    "score_requests": scoring.score_requests_from_tables,
    "schema_conform": scoring.schema_conform_from_tables,
    "model_bundle_roundtrip": scoring.model_bundle_roundtrip_from_tables,
    "publish_model_version": scoring.publish_model_version_from_tables,
    "latest_verdict_per_payment": verdicts.latest_verdict_per_payment_from_tables,
    "attach_predictions": verdicts.attach_predictions_from_tables,
    "flagged_transactions": verdicts.flagged_transactions_from_tables,
    "unscored_payments": verdicts.unscored_payments_from_tables,
    "orphan_predictions": verdicts.orphan_predictions_from_tables,
    "confusion_matrix": evaluation.confusion_matrix_from_tables,
    "classification_metrics": evaluation.classification_metrics_from_tables,
    "metrics_by_model_version": evaluation.metrics_by_model_version_from_tables,
    "champion_select": evaluation.champion_select_from_tables,
    "prediction_distribution": evaluation.prediction_distribution_from_tables,
    "fraud_count_by_category": evaluation.fraud_count_by_category_from_tables,
    "amount_box_stats": box_stats.amount_box_stats_from_tables,
    "amount_outliers": box_stats.amount_outliers_from_tables,
    "amount_box_stats_approx": box_stats.amount_box_stats_approx_from_tables,
    "stratified_split": sampling.stratified_split_from_tables,
    "stratified_kfold": sampling.stratified_kfold_from_tables,
    "scaler_fit": features.scaler_fit_from_tables,
    "category_vocabulary": features.category_vocabulary_from_tables,
    "training_features": features.training_features_from_tables,
    "minority_knn": oversample.minority_knn_from_tables,
    "smote_oversample": oversample.smote_oversample_from_tables,
    "prepare_dataset": preparation.prepare_dataset_from_tables,
    "prepared_splits_io": preparation.prepared_splits_io_from_tables,
    "logistic_regression_fit": training.logistic_regression_fit_from_tables,
    "random_forest_fit": training.random_forest_fit_from_tables,
    "grid_search_cv": selection.grid_search_cv_from_tables,
    "validation_leaderboard": selection.validation_leaderboard_from_tables,
    "train_and_select": selection.train_and_select_from_tables,
    "etl_train_daily": daily.etl_train_daily_from_tables,
    "batch_inference_report": reporting.batch_inference_report_from_tables,
    "archive_extract": landing.archive_extract_from_tables,
    "land_raw_files": landing.land_raw_files_from_tables,
    "read_raw_transactions": csv.read_raw_transactions_from_tables,
    "export_csv": csv.export_csv_from_tables,
    "category_fraud_rates": profiling.category_fraud_rates_from_tables,
    "fraud_rate_by_hour": profiling.fraud_rate_by_hour_from_tables,
    "model_drift_by_version": monitoring.model_drift_by_version_from_tables,
    "request_drift_by_month": monitoring.request_drift_by_month_from_tables,
    "serving_parity_audit": monitoring.serving_parity_audit_from_tables,
    "score_backlog": monitoring.score_backlog_from_tables,
    "forest_bundle_scoring": stored_forests.forest_bundle_scoring_from_tables,
    "backtest_model_versions": stored_forests.backtest_model_versions_from_tables,
    "score_with_champion": deployment.score_with_champion_from_tables,
    "category_flags_learned": deployment.category_flags_learned_from_tables,
}


def main(argv: list[str]) -> int:
    if argv[:1] == ["list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 4 or argv[0] != "run" or argv[1] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    _, job, tables_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"rarecatch-{job}").getOrCreate()
    JOBS[job](spark, tables_dir).write.mode("errorifexists").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
