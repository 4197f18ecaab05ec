"""Scoring with stored forests and with bundles that training published."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecatch.operators import scoring, stored_forests
from rarecatch.schema import FEATURE_NAMES
from rarecatch.sources.registry import ModelBundle
from tests.oracle import assert_same


def test_stored_forest_equals_sql(spark, sf0001):
    assert_same(stored_forests.forest_bundle_scoring_from_tables(spark, sf0001), sf0001, stored_forests.FOREST_BUNDLE_SCORING_SQL)


def test_backtest_agrees_with_scoring(spark, sf0001):
    rows = stored_forests.backtest_model_versions_from_tables(spark, sf0001).collect()
    assert len({r.n for r in rows}) == 1 and {r.family for r in rows} == {"logistic_regression", "random_forest"}
    txns = spark.read.parquet(f"{sf0001}/card_txns_eval.parquet")
    firsts = txns.groupBy("trans_num").agg(F.min("row_index").alias("row_index"))
    for name, job in ((scoring.SCORING_MODEL, scoring.score_latest_model_from_tables), (stored_forests.FOREST_MODEL, stored_forests.forest_bundle_scoring_from_tables)):
        scored = job(spark, sf0001).distinct().join(firsts, ["trans_num", "row_index"]).where("predicted IS NOT NULL")
        flagged, version = scored.agg(F.sum("predicted"), F.max("model_version")).first()
        assert [r.tp + r.fp for r in rows if (r.model_name, r.version) == (name, version)] == [flagged]


def _bundle(family: str) -> ModelBundle:
    return ModelBundle(family, "m", None, "run", "{}", list(FEATURE_NAMES), [0.0] * 7, [1.0] * 7, vocabulary=["home"])
