"""Validation rules, as ordered (reason, broken-condition) pairs.

A row's reason is the first rule it breaks; comparisons are exact (no trimming or case
folding), and NaN counts as missing for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarecatch.schema import CATEGORIES, REQUEST_DEFAULTS

VALID = "valid"


def _missing(name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c.cast("double"))


def raw_transaction_rules() -> list[tuple[str, Column]]:
    """The model's input rules for raw transactions, in order."""
    return [
        ("amt_invalid", _missing("amt") | (F.col("amt") < 0)),
        ("gender_invalid", ~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False))),
        ("category_invalid", ~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))),
        ("zip_invalid", F.col("zip").isNull() | (F.col("zip") < 0)),
        ("city_pop_invalid", F.col("city_pop").isNull() | (F.col("city_pop") < 0)),
        (
            "geo_missing",
            _missing("lat") | _missing("long") | _missing("merch_lat") | _missing("merch_long"),
        ),
    ]


def request_rules() -> list[tuple[str, Column]]:
    """The scoring form's rules, applied after defaults, in order."""
    return [
        ("amt_negative", F.col("amt") < 0),
        ("zip_negative", F.col("zip") < 0),
        ("city_pop_negative", F.col("city_pop") < 0),
        ("gender_invalid", ~F.coalesce(F.col("gender").isin("M", "F"), F.lit(False))),
        ("category_invalid", ~F.coalesce(F.col("category").isin(*CATEGORIES), F.lit(False))),
    ]


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first broken rule, or null when none is broken."""
    expr = None
    for reason, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def request_with_defaults() -> list[Column]:
    """The nine request fields with nulls replaced by the form's defaults."""
    return [F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in REQUEST_DEFAULTS.items()]
