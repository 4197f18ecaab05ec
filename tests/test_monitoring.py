"""Monitoring jobs against their SQL, and the verdict log's reruns."""

from __future__ import annotations

import pytest

from rarecatch.operators import monitoring
from tests.oracle import assert_same

CASES = [
    (monitoring.model_drift_by_version_from_tables, monitoring.MODEL_DRIFT_BY_VERSION_SQL),
    (monitoring.request_drift_by_month_from_tables, monitoring.REQUEST_DRIFT_BY_MONTH_SQL),
    (monitoring.serving_parity_audit_from_tables, monitoring.SERVING_PARITY_AUDIT_SQL),
    (monitoring.score_backlog_from_tables, monitoring.SCORE_BACKLOG_SQL),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_equals_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_backlog_is_logged_once(spark, scratch):
    rows = [("a", "served", 1, 1), ("b", "backlog", 2, 0), ("c", "backlog", 2, None)]
    verdicts = spark.createDataFrame(rows, "trans_num string, origin string, model_version long, predicted int")
    for _ in range(2):
        monitoring.append_backlog(verdicts, f"{scratch}/log")
        assert [r.trans_num for r in spark.read.parquet(f"{scratch}/log").collect()] == ["b"]
