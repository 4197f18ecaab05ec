"""A payment history is the same however its files are grouped, ordered and repeated."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rarecatch.sources import csv, history


def newest(spark, tables):
    """The newest delivery of each payment, chosen row by row."""
    files = spark.read.parquet(f"{tables}/landed_files.parquet")
    times = {r.path: r.modification_time for r in files.select("path", "modification_time").collect()}
    best = {}
    for row in csv.read_raw_transactions(files).collect():
        path = next(p for p in (row.source, row.source[: row.source.rfind(".zip!") + 4], row.source[: row.source.rfind(".ZIP!") + 4]) if p in times)
        order = (times[path], row.source.encode(), row.row_index is not None, row.row_index or 0)
        if row.trans_num is not None and (row.trans_num not in best or order > best[row.trans_num][0]):
            best[row.trans_num] = order, row
    return {key: row.asDict() for key, (_, row) in best.items()}


def stored_payments(spark, folder):
    rows = history.payments(folder).read(spark).drop("modification_time").collect()
    assert len(rows) == len({r.trans_num for r in rows})
    return {r.trans_num: r.asDict() for r in rows}


def test_any_grouping_gives_the_newest_deliveries(spark, sf001, odd_dir, scratch):
    for tables in (sf001, odd_dir):
        files = spark.read.parquet(f"{tables}/landed_files.parquet")
        want = newest(spark, tables)
        paths = [r.path for r in files.select("path").collect()]
        random.Random(3).shuffle(paths)
        folder = f"{scratch}/{len(paths)}-{tables.count('odd')}"
        for part in (paths[::3], paths[1::3], paths[::3]):
            history.take_in(files.where(F.col("path").isin(part)), folder)
        # a run stopped after its payments were stored
        history.payments(folder).add(history.parse_deliveries(files.where(F.col("path").isin(paths[2::3])))[0])
        assert history.take_in(files, folder) == len(paths[2::3])
        assert stored_payments(spark, folder) == want
        before = history.payments(folder).read(spark)  # a reader that began before the merge
        assert history.payments(folder).compact(spark) == 4
        assert before.count() == len(want) and stored_payments(spark, folder) == want
        assert history.take_in(files, folder) == 0 == history.payments(folder).compact(spark)


def test_rejections_have_reasons(spark, scratch):
    names = ["" if f.name == "row_index" else f.name for f in csv.RAW_TXN_SCHEMA.fields]
    header = ",".join(sorted(names, key=bool))
    at = sorted(names, key=bool).index("trans_num")
    line = lambda number, trans: ",".join([str(number), *["" if i != at else trans for i in range(1, len(names))]])
    # files made up for the test
    text = "\n".join([header, line(1, "t1"), line(2, ""), line("x", "t3"), line(4, "t1")])
    rows = [("a.csv", text.encode()), ("b.csv", b",amt\n1,2\n"), ("c.zip", b"no archive")]
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary")
    files = files.withColumn("modification_time", F.lit("2026-01-01").cast("timestamp"))
    assert history.take_in(files, scratch) == 3
    assert {k: v["row_index"] for k, v in stored_payments(spark, scratch).items()} == {"t1": 4}
    got = {(r.source, r.line_number, r.reason.split(":")[0]) for r in history.rejections(scratch).read(spark).collect()}
    assert got == {("a.csv", None, "no trans_num"), ("a.csv", 3, "bad values"), ("b.csv", None, "missing columns"), ("c.zip", None, "unreadable archive")}
