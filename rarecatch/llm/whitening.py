"""Whiten embeddings: uncorrelated components of unit variance, fitted and applied in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.llm.common import stored
from rarecatch.session import read_table

COMPONENTS = 32
#: Entries are taken to 1/64 and shifted, as fixed-point numbers.
SCALE, SHIFT = 64, 1_000_000
#: Larger fixed-point entries would not be exact in double precision.
LARGEST = float(1 << 52)
EPS = np.finfo(float).eps


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, q)`` with ``matrix = q @ T @ q.T``, T tridiagonal and q orthogonal."""
    a, n = matrix.copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        p = 2 * (a[k + 1 :, k + 1 :] @ v)
        p -= (v @ p) * v
        a[k + 1 :, k + 1 :] -= np.outer(v, p) + np.outer(p, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), q


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a symmetric tridiagonal matrix, falling, by bisection.

    The number of eigenvalues below x is the number of negative terms in the Sturm sequence at x;
    all wanted eigenvalues are halved in at once.
    """
    n = len(diagonal)
    off = np.concatenate([[0.0], np.abs(beside), [0.0]])
    radius = off[:-1] + off[1:]
    tiny = max(EPS * EPS * np.abs(off).max(), np.finfo(float).tiny)
    low = np.full(k, (diagonal - radius).min())
    high = np.full(k, (diagonal + radius).max())
    wanted = n - 1 - np.arange(k)  # so many eigenvalues lie below the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        term, below = np.ones(k), np.zeros(k, int)
        for i in range(n):
            term = diagonal[i] - middle - off[i] ** 2 / term
            term = np.where(np.abs(term) < tiny, -tiny, term)
            below += term < 0
        high = np.where(below > wanted, middle, high)
        low = np.where(below > wanted, low, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` for a tridiagonal T, with row exchanges."""
    n = len(diagonal)
    main, x = diagonal - shift, right.copy()
    up, up2, down = np.append(beside, 0.0), np.zeros(n), beside
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    for i in range(n - 1):
        if abs(down[i]) > abs(main[i]):
            ratio = main[i] / down[i]
            main[i], up[i], main[i + 1], up2[i], up[i + 1] = (
                down[i],
                main[i + 1],
                up[i] - ratio * main[i + 1],
                up[i + 1],
                -ratio * up[i + 1],
            )
            x[i], x[i + 1] = x[i + 1], x[i] - ratio * x[i + 1]
        else:
            ratio = down[i] / (main[i] if main[i] else tiny)
            main[i + 1] -= ratio * up[i]
            x[i + 1] -= ratio * x[i]
    for i in reversed(range(n)):
        if i + 1 < n:
            x[i] -= up[i] * x[i + 1]
        if i + 2 < n:
            x[i] -= up2[i] * x[i + 2]
        x[i] /= main[i] if abs(main[i]) > tiny else tiny
    return x


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix by inverse iteration.

    Eigenvalues closer than a thousandth of the matrix's norm form a cluster, whose vectors are made
    orthogonal to each other in every iteration.
    """
    n = len(diagonal)
    off = np.concatenate([[0.0], np.abs(beside), [0.0]])
    norm = (np.abs(diagonal) + off[:-1] + off[1:]).max()
    start = np.random.default_rng(11).standard_normal((n, len(values)))
    found, first = np.zeros((n, len(values))), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * norm:
            first = j
        x = start[:, j]
        for _ in range(5):
            x = solve_shifted(diagonal, beside, value, x / np.linalg.norm(x))
            for _ in range(2):
                x = x - found[:, first:j] @ (found[:, first:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(eigenvalues, components)`` of the ``k`` largest eigenvalues above rounding noise."""
    diagonal, beside, q = householder(covariance)
    values = largest_eigenvalues(diagonal, beside, min(k, len(covariance)))
    values = values[values > len(covariance) * EPS * np.abs(covariance).max(initial=0)]
    return values, q @ eigenvectors(diagonal, beside, values)


def _matrix(batch: pa.RecordBatch, dtype: type) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(dtype, copy=False).reshape(len(batch), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum over all rows' vectors ``x`` of ``part(matrix)``, where each task adds up its own rows.

    The sums of the tasks are added cell by cell in Spark, so the driver receives one flat result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch, dtype)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    kind = "long" if dtype is np.int64 else "double"
    cells = rows.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of the whole-number vectors ``x``.

    Entries are centred on the whole number nearest their mean before they are multiplied, so
    products and sums are exact and don't depend on how rows are spread; the rest of the mean, at
    most a half, is taken out at the end.
    """
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre) / n
    products = summed(rows, lambda x: (x - centre).T @ (x - centre), np.float64)
    return products.reshape(len(sums), -1) / n - np.outer(rest, rest)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``(key, n, deviation, whitened, explained, identity_error)`` per sound vector of ``df``.

    Entries become whole numbers ``floor(64 * entry) + 1000000``. ``whitened`` holds the vector's
    coordinates along the leading eigenvectors of the covariance over all ``n`` sound vectors, each
    divided by its standard deviation; ``explained`` is each component's share of the whole variance. ``deviation``
    is the exact squared distance of ``n`` times the vector from the sum of all, null beyond 38 digits. ``identity_error`` is how far the
    covariance of ``whitened``, measured over all rows, is from the identity.

    Left out are vectors that are null, empty, hold null or non-finite entries or entries too
    large to be exact, or have another length than most (the longer one if there are as many).
    Repeated rows count each. Directions without variance give no component, so equal vectors give empty lists.
    An empty table gives no rows. Other columns are ignored. The driver holds one matrix of the vectors' length squared.
    """
    spark = df.sparkSession
    fixed = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * SCALE) + SHIFT)
    whole = F.transform(F.col(vector).cast("array<double>"), lambda c: c * SCALE + SHIFT)
    sound = F.forall(whole, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    rows = stored(df.where(sound).select(F.col(key).alias("key"), fixed.alias("x")), "whitening")
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = lengths or (0, 0)
    rows = rows.where(F.size("x") == width)
    kind = rows.schema["key"].dataType.simpleString()
    shape = f"key {kind}, deviation decimal(38,0), whitened array<double>"
    if not n:
        return spark.createDataFrame([], f"{shape}, n long, explained array<double>, identity_error double").select(
            F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error"
        )
    sums = summed(rows, lambda x: x.sum(axis=0), np.int64)
    spread = covariance(rows, n, sums)
    values, vectors = leading_components(spread, components)
    explained = values / np.trace(spread) if len(values) else values
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    projection = spark.sparkContext.broadcast(vectors / np.sqrt(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _matrix(batch, np.int64) - centre
            wide = off if np.abs(off).max(initial=0) < 1 << 26 else off.astype(object)
            squares, crossed = (wide * wide).sum(axis=1), (wide * rest).sum(axis=1)
            far = n * n * squares.astype(object) - 2 * n * crossed.astype(object) + int((rest.astype(object) ** 2).sum())
            white = (off - rest / n) @ projection.value
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1])
            columns = [
                batch.column("key"),
                pa.array([int(f) if f < 10**38 else None for f in far], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "deviation", "whitened"])

    white = rows.mapInArrow(run, shape)
    error = _identity_error(white, n, len(values))
    return white.select(
        F.col("key").alias(key),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _identity_error(white: DataFrame, n: int, k: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity."""
    if not k:
        return 0.0
    rows = white.select(F.col("whitened").alias("x"))
    mean = summed(rows, lambda x: x.sum(axis=0), np.float64) / n
    found = summed(rows, lambda x: (x - mean).T @ (x - mean), np.float64).reshape(k, k) / n
    return float(np.abs(found - np.eye(k)).max())


def whitened_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    white = whiten(read_table(spark, tables_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
