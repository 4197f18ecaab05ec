"""Whitening against NumPy's own eigenvectors and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rarecatch.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, n long"


def made_up_vectors(n=500, size=12):
    rng = np.random.default_rng(4)
    return (rng.standard_normal((n, size)) @ rng.standard_normal((size, size))).round(3)


def check(rows, got, components):
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in rows.values()], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = ((n * x - sums) / n).astype(float)
    spread = centred.T @ centred / n
    values, vectors = np.linalg.eigh(spread)
    white = np.array([got[k]["whitened"] for k in rows])
    want = centred @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    signs = np.sign((white * want).sum(axis=0))
    np.testing.assert_allclose(white * signs, want, atol=1e-9)
    np.testing.assert_allclose(got[next(iter(rows))]["explained"], values[::-1][:components] / np.trace(spread), rtol=1e-10)
    assert [int(got[k]["deviation"]) for k in rows] == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]
    assert {r["n"] for r in got.values()} == {n} and max(r["identity_error"] for r in got.values()) < 1e-9


def test_whitened_vectors(spark):
    good = {i: v for i, v in enumerate(made_up_vectors().tolist())}
    good |= {1000: good[3], 1001: good[3]}
    odd = [None, [], [1.0, 2.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12]
    rows = [(k, v, "x", 0) for k, v in good.items()] + [(2000 + i, v, "x", 0) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=8).collect()}
    assert set(got) == set(good)
    check(good, got, 8)


def test_deviations_of_far_entries_are_exact(spark):
    entries = [3e7, -5.5, 1e9, 0.25]
    x = [math.floor(64 * c) + 1_000_000 for c in entries]
    got = whitening.whiten(spark.createDataFrame([(i, [c], "x", 0) for i, c in enumerate(entries)], SCHEMA)).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in got} == {i: (4 * v - sum(x)) ** 2 for i, v in enumerate(x)}


def test_given_vectors(spark, sf0001):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    out = whitening.whitened_components_from_tables(spark, sf0001).toPandas().sort_values(["vec_id", "component"])
    got = {k: {c: g[c].tolist() for c in ("whitened", "explained")} | g.iloc[0][["n", "deviation", "identity_error"]].to_dict() for k, g in out.groupby("vec_id")}
    check(rows, got, 32)


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 0) for i in range(5)], SCHEMA)
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(same).collect()] == [([], 0)] * 5
    assert whitening.whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0, 2.0 * i], "x", 0) for i in range(5)], SCHEMA)
    assert {len(r["whitened"]) for r in whitening.whiten(flat).collect()} == {1}


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1, 0], [3, 3 + 1e-9, 1, 1, 1e-3, 1e-9, 0], [1] * 7, [0] * 7])
def test_repeated_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((7, 7)))
    matrix = q * np.array(values, float) @ q.T
    got, vectors = whitening.leading_components((matrix + matrix.T) / 2, 5)
    want = sorted(values, reverse=True)[: len(got)]
    np.testing.assert_allclose(got, want, atol=1e-14 * 7)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * got, atol=1e-12)
