"""Prepare a document corpus for training: filter, deduplicate, redact, and pack into sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarecatch.llm.common import stored
from rarecatch.llm.packing import TOKENIZER, pack_by_length
from rarecatch.llm.quality import keep_good_documents
from rarecatch.llm.secrets import redact_secrets
from rarecatch.llm.simhash import drop_near_duplicates
from rarecatch.llm.tokens import tokenizer_path
from rarecatch.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the rules, or that trees fitted to ``labels`` reject."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into training sequences of power-of-two lengths, bucketed by length."""
    return pack_by_length(docs, tokenizer_path(TOKENIZER), remember=False)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``tables_dir`` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
