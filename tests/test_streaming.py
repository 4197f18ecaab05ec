"""Streaming jobs over a folder that receives files between restarts."""

from __future__ import annotations

import datetime as dt
import os


from rarecatch.schema import REQUEST_SCHEMA, SERVED_SCHEMA
from rarecatch.sources.registry import registry_bundle
from rarecatch.sources.versions import latest_per_tag
from rarecatch.streaming import jobs


def _requests(spark, rows):
    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    data = [(rid, t + dt.timedelta(minutes=m), amt, g, 12345, 39.9, -75.1, 5000, 39.9, -75.2, cat) for rid, m, amt, g, cat in rows]
    return spark.createDataFrame(data, REQUEST_SCHEMA)


def test_request_stream_survives_restart(spark, sf001, scratch):
    reg = spark.read.parquet(f"{sf001}/model_registry.parquet")
    bundle = registry_bundle(reg, "card_fraud_detector", 10)
    args = (f"{scratch}/in", bundle, f"{scratch}/out", f"{scratch}/q", f"{scratch}/ckpt")
    # made-up requests: a retry, a negative amount and an unknown category
    _requests(spark, [(1, 0, 20.0, "F", "home"), (2, 1, -5.0, "M", "home")]).write.mode("append").parquet(f"{scratch}/in")
    jobs.score_request_stream(spark, *args).awaitTermination()
    _requests(spark, [(1, 0, 20.0, "F", "home"), (3, 2, 900.0, "M", "crypto")]).write.mode("append").parquet(f"{scratch}/in")
    jobs.score_request_stream(spark, *args).awaitTermination()
    rows = jobs.read_answers(spark, f"{scratch}/out").collect()
    out = {r.request_id: r for r in rows}
    assert sorted(r.request_id for r in rows) == [1, 2, 3]
    assert out[1].reason is None and out[1].verdict in ("Fraud", "Not Fraud")
    assert (out[2].reason, out[2].predicted) == ("amt_negative", None)
    assert out[3].reason == "category_invalid"
    assert sorted(r.request_id for r in jobs.read_invalid_requests(spark, f"{scratch}/q").collect()) == [2, 3]
    # what has been answered is looked up, so the checkpoint holds no state that could grow
    assert not os.path.exists(f"{scratch}/ckpt/state")


def test_late_retries_repeated_batches_and_merged_answers(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_ANSWERS_AT", 3)
    bundle = registry_bundle(spark.read.parquet(f"{sf001}/model_registry.parquet"), "card_fraud_detector", 10)
    # made-up requests; every batch asks again for the first one and for one without an id
    for batch in range(6):
        rows = _requests(spark, [(i, batch, 20.0, "F", "home") for i in (0, 10 + batch, None, None)])
        for _ in range(2):  # stored, then repeated as after a stop
            jobs.answer_requests(rows, f"b{batch}", bundle, f"{scratch}/out", f"{scratch}/q")
        ids = [r.request_id for r in jobs.read_answers(spark, f"{scratch}/out").collect()]
        assert sorted(ids, key=lambda i: -1 if i is None else i) == [None, 0, *range(10, 11 + batch)]
    assert len(latest_per_tag(spark, f"{scratch}/out")) <= 3


def test_flagged_stream_keeps_earliest_flag(spark, scratch):
    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    txns = spark.createDataFrame(
        [(5, "a", 11, "m", "home", 9.5, dt.datetime(2026, 7, 1)), (6, "a", 11, "m", "home", 9.5, dt.datetime(2026, 7, 1))],
        "row_index long, trans_num string, cc_num long, merchant string, category string, amt double, trans_date_trans_time timestamp_ntz",
    )
    served = lambda rows: spark.createDataFrame(rows, SERVED_SCHEMA)
    args = (f"{scratch}/in", txns, f"{scratch}/flags", f"{scratch}/ckpt")
    served([("a", 10, 1, t + dt.timedelta(hours=5)), ("zz", 10, 1, t)]).write.mode("append").parquet(f"{scratch}/in")
    jobs.flagged_payments_stream(spark, *args).awaitTermination()
    # a late log row with an earlier flag arrives after the first run
    served([("a", 9, 1, t + dt.timedelta(hours=1)), ("a", 9, 0, t)]).write.mode("append").parquet(f"{scratch}/in")
    jobs.flagged_payments_stream(spark, *args).awaitTermination()
    rows = jobs.read_flagged_payments(spark, f"{scratch}/flags").collect()
    assert len(rows) == 1
    assert (rows[0].model_version, rows[0].first_flagged_at.replace(tzinfo=None)) == (9, dt.datetime(2026, 7, 1, 1))


def test_served_metrics_count_a_late_retry_once(spark, scratch):
    jobs.use_disk_backed_state(spark)
    try:
        t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
        txns = spark.createDataFrame([(5, "a", 1), (6, "a", 0), (7, "b", 0)], "row_index long, trans_num string, is_fraud int")
        args = (f"{scratch}/in", txns, f"{scratch}/counts", f"{scratch}/ckpt")
        # made-up answers: a retry after a restart, an unknown payment and a failed call
        for rows in ([("a", 10, 1, t), ("zz", 10, 1, t)], [("a", 10, 1, t), ("b", 10, 0, t), ("b", 10, None, t)]):
            spark.createDataFrame(rows, SERVED_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
            jobs.served_metrics_stream(spark, *args).awaitTermination()
        assert sorted(map(tuple, jobs.read_served_metrics(spark, f"{scratch}/counts").collect())) == [(10, 0, 0, 1), (10, 1, 1, 1)]
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
