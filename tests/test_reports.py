"""Served-verdict reports against independent SQL over the same tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecatch.operators import evaluation, verdicts
from tests.oracle import assert_same


def _scored(spark, actual, predicted):
    rows = list(zip(actual, predicted))
    return spark.createDataFrame(rows, "actual int, predicted int")


def test_metrics_hand_worked(spark):
    df = _scored(spark, [1, 1, 0, 0, 0], [1, 0, 1, 0, 0])
    m = evaluation.classification_metrics(df).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (2, 1, 1, 1)
    assert m.accuracy == pytest.approx(0.6) and m.recall == 0.5 and m.f1 == 0.5
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}


def test_metrics_single_class(spark):
    df = _scored(spark, [0, 0], [0, 0])
    m = evaluation.classification_metrics(df).first()
    assert (m.accuracy, m.recall, m.f1) == (1.0, 0.0, 0.0)
    assert [tuple(r) for r in evaluation.confusion_matrix(df).collect()] == [(0, 0, 2)]


def _amounts(spark, values):
    return spark.createDataFrame(
        [("home", "Fraud", float(v)) for v in values], "category string, predicted_label string, amt double"
    )


def test_verdict_prefers_latest_then_higher_version(spark):
    served = spark.createDataFrame(
        [
            ("a", 9, 0, "2026-07-01 10:00:00"),
            ("a", 10, 1, "2026-07-01 10:00:00"),
            ("a", 10, None, "2026-07-02 10:00:00"),
            ("b", 9, 1, "2026-07-01 10:00:00"),
            ("b", 9, 1, "2026-07-01 10:00:00"),
        ],
        "trans_num string, model_version long, predicted int, scored_at string",
    ).withColumn("scored_at", F.to_timestamp("scored_at"))
    got = {r.trans_num: (r.model_version, r.predicted, r.n_answers) for r in verdicts.latest_verdicts(served).collect()}
    assert got == {"a": (10, 1, 2), "b": (9, 1, 2)}


def test_label_profiles_match_sql(spark, sf001, odd_dir):
    from rarecatch.operators import profiling

    for tables in (sf001, odd_dir):
        assert_same(profiling.category_fraud_rates_from_tables(spark, tables), tables, profiling.CATEGORY_FRAUD_RATES_SQL)
        assert_same(profiling.fraud_rate_by_hour_from_tables(spark, tables), tables, profiling.FRAUD_RATE_BY_HOUR_SQL)
