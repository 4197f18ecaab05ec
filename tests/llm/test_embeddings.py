"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from rarecatch.llm import embeddings
from tests.llm.test_simhash import slow_components


def made_up_vectors(size=16):
    rng = np.random.default_rng(2)
    rows = []
    for label in (0, 1, None):
        for _ in range(40):
            v = rng.standard_normal(size)
            near = [v + rng.standard_normal(size) * s for s in (0.05, 0.2, 0.3)]
            rows += [(x.tolist(), label) for x in (v, v, v * 3, *near)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0, 2.0]]
    return rows + [(v, 1) for v in odd] + [([2.0, 4.0], 1), ([1e-200] * size, 1), ([1e200] * size, 1)]


def cosine(a, b):
    if not a or not b or len(a) != len(b) or None in a or None in b:
        return -1
    a, b = np.array(a), np.array(b)
    if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
        return -1
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return a @ b / np.sqrt((a @ a) * (b @ b))


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 50)
    rows = [(i * 2 + 5, v, label, "x") for i, (v, label) in enumerate(made_up_vectors())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(df).collect()}
    links = [
        (a[0], b[0])
        for i, a in enumerate(rows)
        for b in rows[:i]
        if a[2] is not None and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93
    ]
    heads = slow_components([r[0] for r in rows], links)
    assert len(got) == len(rows) and len(links) > 300
    for key, *_ in rows:
        want = (sum(key in pair for pair in links), heads[key], heads[key] == key)
        assert (got[key]["n_links"], got[key]["component_id"], got[key]["kept"]) == want


def test_candidates_hold_every_near_pair():
    rng = np.random.default_rng(0)
    a = rng.standard_normal((300, 64))
    b = a + rng.standard_normal((300, 64)) * rng.uniform(0.1, 0.6, (300, 1))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    found = set(zip(*map(np.ndarray.tolist, embeddings.candidate_pairs(a, b, 0.93))))
    assert {(i, j) for i, j in zip(*np.nonzero(a @ b.T >= 0.93))} <= found and len(found) < 2_000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


def test_vectors_that_share_a_key(spark):
    rows = [(5, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (3, [1.0, 0.01, 0.0]), (9, [0.0, 0.0, 1.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted(tuple(r) for r in embeddings.near_duplicate_vectors(df).collect())
    assert got == [(3, 1, 3, True), (5, 0, 5, True), (5, 1, 3, False), (9, 0, 9, True)]
