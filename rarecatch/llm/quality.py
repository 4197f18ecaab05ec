"""Keep or reject documents by rules and boosted trees over their statistics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarecatch.llm.common import without
from rarecatch.llm.trees import BoostedTrees, fit_boosted_trees
from rarecatch.session import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Labelled documents used to fit the trees at most, drawn by a hash of the key.
TRAINING_DOCS = 8_000
#: Documents scored below this probability of good quality are rejected.
MIN_SCORE = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether more of it may only lower the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 0,
    "next_word_same_share": -1,
    "upper_case_share": -1,
    "digit_share": 0,
    "punctuation_share": 0,
}
_SYMBOL = re.compile(f"[{re.escape(SYMBOLS)}]")
_OUTSIDE_SYMBOLS = str.maketrans("", "", SYMBOLS)
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGIT = re.compile(r"[0-9]")
_PUNCTUATION = re.compile(r"[!?.,;:]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_window_words(words: list[str], window: int = WINDOW) -> int:
    """Words covered by a run of ``window`` words that occurs more than once in the text."""
    if len(words) <= window or len(set(words)) == len(words):
        return 0
    code = {w: i for i, w in enumerate(dict.fromkeys(words))}
    runs = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    width = 1
    while width < window:  # runs of twice the width, numbered by equality
        more = min(width, window - width)
        pairs = runs[:-more] * (len(runs) + 1) + runs[more:]
        _, runs = np.unique(pairs, return_inverse=True)
        width += more
    often = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(often), 1)
    np.add.at(edges, np.flatnonzero(often) + window, -1)
    return int((edges.cumsum() > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the features of one text; a null text is empty."""
    text = text or ""
    words = _WORD.findall(text)
    n, chars = len(words), sum(map(len, words))
    symbols = len(text) - len(text.translate(_OUTSIDE_SYMBOLS)) if _SYMBOL.search(text) else 0
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = repeated_window_words(words)
    some, letters = max(n, 1), max(chars, 1)
    features = [
        np.log1p(n),
        chars / some,
        symbols / letters,
        repeated_lines / max(len(lines), 1),
        repeated_words / some,
        len(set(words)) / some,
        sum(map(str.__eq__, words, words[1:])) / some,
        len(_UPPER.findall(text)) / letters,
        len(_DIGIT.findall(text)) / letters,
        len(_PUNCTUATION.findall(text)) / letters,
    ]
    return [n, chars, symbols, repeated_lines, repeated_words], features


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    training_docs: int = TRAINING_DOCS,
) -> BoostedTrees:
    """Fit the trees on at most ``training_docs`` labelled documents.

    Null labels are left out. Only the sample's statistics come to the driver. Without labelled
    documents the model accepts whatever passes the rules.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py())[1] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_y"))
    drawn = known.orderBy(F.xxhash64(key), key).limit(training_docs)
    sample = docs.select(key, F.col(text).cast("string").alias("_text")).join(F.broadcast(drawn), key)
    rows = sample.select("_text", "_y").limit(training_docs).mapInArrow(run, "x array<double>, y int").collect()
    rows = sorted((r["x"], r["y"]) for r in rows)
    x = np.array([r[0] for r in rows]).reshape(-1, len(FEATURES))
    return fit_boosted_trees(x, np.array([r[1] for r in rows], float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: BoostedTrees, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the rules with fewer than 20 words, or with more than 30 percent of its words
    in runs of eight that it repeats. What passes them is kept if the trees give it ``min_score``.
    Null and empty texts fail; repeated rows are judged each; an empty table gives an empty
    result; existing columns with the result's names are replaced.
    """
    names = [*COUNTS, "base_failed", "score", "kept"]
    rows = without(docs, *names)
    before = rows.columns
    place = before.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [text_statistics(t.as_py()) for t in batch.column(place)]
            counts = np.array([f[0] for f in found])
            score = model.score(np.array([f[1] for f in found]))
            words, repeated = counts[:, 0], counts[:, 4]
            failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
            results = [*counts.T, failed, score, ~failed & (score >= min_score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, results)], [*before, *names])

    schema = StructType(list(rows.schema.fields))
    for name in names:
        schema = schema.add(name, "long" if name in COUNTS else "double" if name == "score" else "boolean")
    return rows.mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass rules and trees, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    return judge_quality(rows, fit_quality(docs, labels, key, text)).where("kept").select("row.*")


def quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted to the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).drop("text")
