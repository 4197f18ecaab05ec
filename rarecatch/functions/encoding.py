"""Feature encodings as native column expressions (no Python on the executors)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarecatch.schema import CATEGORIES, FRAUD_LABEL, NOT_FRAUD_LABEL


def finite(name: str) -> Column:
    """``name`` as a double, with NaN turned into null."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def gender_training_code(col: str = "gender") -> Column:
    """Training rule: exactly ``F`` is 1, exactly ``M`` is 0, anything else null."""
    g = F.col(col)
    return F.when(g == "F", F.lit(1).cast("long")).when(g == "M", F.lit(0).cast("long"))


def gender_scoring_code(col: str = "gender") -> Column:
    """Scoring rule: exactly ``F`` is 1, anything else (null too) is 0."""
    return F.when(F.col(col) == "F", 1).otherwise(0).cast("long")


def category_flag(value: str, col: str = "category") -> Column:
    """1 when ``col`` equals ``value`` exactly, else 0; null gives 0."""
    return F.col(col).eqNullSafe(F.lit(value)).cast("long")


def category_flags(
    values: Iterable[str] = CATEGORIES, col: str = "category", known: Iterable[str] | None = None
) -> list[Column]:
    """One ``category_<v>`` flag column per value; always 0 for values outside ``known``, if given."""
    absent = set() if known is None else set(values) - set(known)
    zero = F.lit(0).cast("long")
    return [(zero if v in absent else category_flag(v, col)).alias(f"category_{v}") for v in values]


def standardised(name: str, mean: float | None, scale: float) -> Column:
    """``(x - mean) / scale`` as a double; null or NaN input gives null."""
    x = finite(name)
    if mean is None:
        return F.lit(None).cast("double")
    return (x - F.lit(float(mean))) / F.lit(float(scale))


def verdict_label(col: str = "predicted") -> Column:
    """``Fraud`` when the verdict is 1, ``Not Fraud`` otherwise (null included)."""
    return F.when(F.col(col) == 1, F.lit(FRAUD_LABEL)).otherwise(F.lit(NOT_FRAUD_LABEL))
