"""Document statistics by plain loops, monotonic trees, and accuracy on held-out documents."""

from __future__ import annotations

import random
import re

import numpy as np

from rarecatch.llm import quality
from rarecatch.llm.trees import fit_boosted_trees


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = (text or "").split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", s)) and s in lines[:i] for i, s in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]


def made_up_texts():
    rng = random.Random(8)
    parts = ["a", "b", "c d e f g h i j", "\n", "line one\n", "#", "x|y", " nb", "é", "\x0b", "\x1c", "a b c d e f g h"]
    return [None, "", "\n\n", "w " * 9, *(" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300))]


def test_counts_equal_plain_loops():
    for text in made_up_texts():
        assert quality.text_statistics(text)[0] == slow_counts(text), text


def test_trees_follow_their_directions():
    rng = np.random.default_rng(1)
    x = rng.random((3_000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.3 * rng.standard_normal(3_000) > 0.5).astype(float)
    model = fit_boosted_trees(x, y, np.array([1, 0, -1]))
    assert ((model.score(x) > 0.5) == y).mean() > 0.8
    grid = np.linspace(-0.1, 1.1, 200)
    for at in rng.random((50, 3)):
        for feature, sign in ((0, 1), (2, -1)):
            line = np.repeat(at[None], 200, axis=0)
            line[:, feature] = grid
            assert (np.diff(model.score(line)) * sign >= -1e-12).all()


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    right = [(r["score"] >= 0.5) == (r["quality"] == 1) for r in rows]
    good = [r["score"] >= 0.5 for r in rows if r["quality"] == 1]
    assert len(rows) > 100 and np.mean(right) > 0.95 and np.mean(good) > 0.97


def test_odd_rows_and_clashing_names(spark):
    rows = [(i, t, "old", t) for i, t in enumerate(made_up_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, KEPT string, _judged string")
    nothing = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(df, nothing)
    got = {r["doc_id"]: r for r in quality.judge_quality(df, model).collect()}
    for i, text, *_ in rows:
        counts = slow_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert [got[i][c] for c in quality.COUNTS] == counts and got[i]["base_failed"] == failed == (not got[i]["kept"])
    assert quality.judge_quality(df.limit(0), model).count() == 0
    kept = quality.keep_good_documents(df, nothing)
    assert kept.columns == df.columns and {r["KEPT"] for r in kept.collect()} == {"old"}
