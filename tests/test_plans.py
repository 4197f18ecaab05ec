"""Composite jobs: the evaluation report and the verdict table."""

from __future__ import annotations

import pytest

from rarecatch.operators import scoring, verdict_history, verdicts
from rarecatch.plans import reporting
from rarecatch.sources import registry, versions
from tests.oracle import assert_same


def test_report_rows_match_sql(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        assert_same(reporting.batch_inference_report_from_tables(spark, tables), tables, scoring.BATCH_INFERENCE_REPORT_SQL)


def test_report_needs_label(spark, sf001, scratch):
    reg = spark.read.parquet(f"{sf001}/model_registry.parquet")
    bundle = registry.latest_registry_bundle(reg, "card_fraud_detector")
    txns = spark.read.parquet(f"{sf001}/card_txns_eval.parquet").drop("is_fraud")
    with pytest.raises(ValueError, match="is_fraud"):
        reporting.batch_inference_report(txns, bundle, scratch)


def test_report_without_category_skips_category_tables(spark, sf001, scratch):
    reg = spark.read.parquet(f"{sf001}/model_registry.parquet")
    bundle = registry.latest_registry_bundle(reg, "card_fraud_detector")
    txns = spark.read.parquet(f"{sf001}/card_txns_eval.parquet").drop("category")
    reporting.batch_inference_report(txns, bundle, scratch)
    import os

    assert not os.path.exists(f"{scratch}/fraud_count_by_category")


def test_reapplying_the_log_changes_nothing(spark, sf001, scratch):
    log = spark.read.parquet(f"{sf001}/served_predictions.parquet")
    first, second = log.randomSplit([0.5, 0.5], seed=1)
    verdicts.upsert_verdicts(first, scratch)
    verdicts.upsert_verdicts(second, scratch)
    want = sorted(verdicts.latest_verdicts(log).collect())
    assert sorted(verdicts.upsert_verdicts(second, scratch).collect()) == want
    before = verdicts.read_verdicts(spark, scratch)  # a reader that began before the merge
    assert verdicts.compact_verdicts(spark, scratch) == 2
    assert sorted(before.collect()) == want == sorted(verdicts.upsert_verdicts(first, scratch).collect())
    assert len(versions.live_versions(spark, scratch)) == 1


def test_verdict_periods_of_any_batches(spark, sf001, odd_dir, scratch):
    for tables in (sf001, odd_dir):
        log = spark.read.parquet(f"{tables}/served_predictions.parquet")
        kept = verdict_history.answers(f"{scratch}/{tables == odd_dir}")
        first, second, third = log.randomSplit([0.4, 0.3, 0.3], seed=2)
        for part in (third, first, third):
            kept.add(part)
        assert kept.compact(spark) == 3
        kept.add(second)
        assert_same(verdict_history.verdict_periods(kept.read(spark)), tables, verdict_history.VERDICT_HISTORY_SQL)


def test_command_line_lists_and_runs(spark, sf001, scratch, capsys):
    from rarecatch.__main__ import JOBS, main

    assert main(["list"]) == 0 and "batch_predict" in capsys.readouterr().out
    assert main(["run", "gender_encode", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == JOBS["gender_encode"](spark, sf001).count()
    assert main(["run", "no_such_job", sf001, f"{scratch}/x"]) == 2
