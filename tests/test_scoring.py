"""Scoring with stored coefficients, request checks and conforming, against SQL."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from rarecatch.operators import cleaning, scoring
from rarecatch.sources import registry
from tests.oracle import assert_same

CASES = [
    (cleaning.dedup_rows_from_tables, cleaning.DEDUP_ROWS_SQL),
    (cleaning.shape_profile_from_tables, cleaning.SHAPE_PROFILE_SQL),
    (cleaning.drop_unused_columns_from_tables, cleaning.DROP_UNUSED_COLUMNS_SQL),
    (cleaning.raw_txn_validate_from_tables, cleaning.RAW_TXN_VALIDATE_SQL),
    (cleaning.validation_summary_from_tables, cleaning.VALIDATION_SUMMARY_SQL),
    (cleaning.gender_encode_from_tables, cleaning.GENDER_ENCODE_SQL),
    (scoring.resolve_latest_version_from_tables, registry.RESOLVE_LATEST_VERSION_SQL),
    (scoring.scaler_transform_from_tables, scoring.SCALER_TRANSFORM_SQL),
    (scoring.serving_features_from_tables, scoring.SERVING_FEATURES_SQL),
    (scoring.batch_predict_from_tables, scoring.BATCH_PREDICT_SQL),
    (scoring.score_latest_model_from_tables, scoring.SCORE_LATEST_MODEL_SQL),
    (scoring.request_validate_from_tables, scoring.REQUEST_VALIDATE_SQL),
    (scoring.score_requests_from_tables, scoring.SCORE_REQUESTS_SQL),
    (scoring.schema_conform_from_tables, scoring.SCHEMA_CONFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for tables in (sf001, odd_dir):
        assert_same(job(spark, tables), tables, sql)


def test_gender_rules(spark):
    df = spark.createDataFrame([("F",), ("M",), ("f",), (None,)], "gender string")
    got = cleaning.gender_encode(df).collect()
    codes = {r.gender: (r.training_code, r.scoring_code) for r in got}
    assert codes == {"F": (1, 1), "M": (0, 0), "f": (None, 0), None: (None, 0)}


def test_dedup_keeps_rows_differing_in_index(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (2, None, float("nan"))],
        "row_index long, merchant string, amt double",
    )
    assert cleaning.dedup_rows(df).count() == 2


def test_conform_adds_zeros_and_truncates(spark):
    df = spark.createDataFrame([(0.99, None, 3.7), (None, None, -2.5)], "gender double, amt double, zip double")
    out = scoring.schema_conform(df).collect()
    assert [r.gender for r in out] == [0, 0]
    assert out[0].amt is None and out[0].category_home == 0
    assert [r.zip for r in out] == [3.7, -2.5]


def test_roundtrip_scores_identically(spark, sf001):
    out = scoring.model_bundle_roundtrip_from_tables(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/card_txns_eval.parquet").count()
    assert out.where(~F.col("predicted_before").eqNullSafe(F.col("predicted_after"))).count() == 0


def test_no_ready_version_skips(spark, sf001):
    reg = spark.read.parquet(f"{sf001}/model_registry.parquet").where(F.col("status") != "READY")
    eval_df = spark.read.parquet(f"{sf001}/card_txns_eval.parquet")
    assert scoring.score_latest_model(eval_df, reg) is None


def test_label_separate(spark):
    df = spark.createDataFrame([(1, 2.0, 1)], "row_index long, amt double, is_fraud int")
    x, y = cleaning.label_separate(df)
    assert x.columns == ["row_index", "amt"] and y.columns == ["row_index", "is_fraud"]
    with pytest.raises(ValueError):
        cleaning.label_separate(df.drop("is_fraud"))
