"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "card_txns",
    "card_txns_eval",
    "served_predictions",
    "score_requests",
    "landed_files",
    "model_registry",
    "forest_nodes",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, float(f"{v:.6g}")) if isinstance(v, float) else (1, "") if v is None else (2, str(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert that ``df`` equals the SQL result as a multiset; return the row count.

    Doubles are compared with a relative tolerance of 1e-9.
    """
    cols, rows = duckdb_rows(tables_dir, sql)
    assert set(cols) <= set(df.columns), (cols, df.columns)
    got = sorted(spark_rows(df, cols), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        exact_got, exact_want = Counter(got), Counter(want)
        missing = list((exact_want - exact_got).elements())
        extra = list((exact_got - exact_want).elements())
        raise AssertionError(
            f"{len(bad)} rows differ; missing e.g. {missing[:3]}; extra e.g. {extra[:3]}"
        )
    return len(want)
