"""Published model versions: the registry table, versioned bundles and their resolution.

A bundle is everything needed to score: the family, the fitted parameters (linear
coefficients, or a forest), the scaler statistics, the category
vocabulary and the model's input schema. Bundles live under
``<store>/<model_name>/<attempt>/``. Publishing writes the bundle first, then takes the next free
version number, and adds its row to the ``<store>/_published`` log last. Readers resolve versions
through the log, so they never see a half-written bundle, and runs that publish at once never share a number.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rarecatch.schema import CATEGORIES, FEATURE_NAMES, MODEL_INPUT_SCHEMA, NUMERIC_FEATURES
from rarecatch.sources.versions import append_entry, new_stamp, read_log

READY = "READY"

# Newest usable (READY) version of each model name.
RESOLVE_LATEST_VERSION_SQL = """
SELECT model_name, version, run_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rn
  FROM model_registry WHERE status = 'READY')
WHERE rn = 1
"""


@dataclass
class ModelBundle:
    """A scorable model with its preprocessing statistics."""

    family: str
    model_name: str
    version: int | None
    run_id: str
    params: str
    feature_names: list[str]
    scaler_mean: list[float]
    scaler_scale: list[float]
    weights: list[float] | None = None
    intercept: float | None = None
    vocabulary: list[str] = field(default_factory=lambda: list(CATEGORIES))
    input_schema: str = MODEL_INPUT_SCHEMA.json()
    forest: object | None = None

    @property
    def scaler(self) -> dict[str, tuple[float, float]]:
        """Per numeric input: (mean, scale), in stored order."""
        return {
            n: (m, s) for n, m, s in zip(NUMERIC_FEATURES, self.scaler_mean, self.scaler_scale)
        }

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.feature_names, self.weights or []))


def resolve_latest_versions(registry: DataFrame) -> DataFrame:
    """Per model name, its numerically highest READY version; names without one give no row."""
    best = F.max(F.struct("version", "run_id", "created_at")).alias("best")
    return (
        registry.where(F.col("status") == READY)
        .groupBy("model_name")
        .agg(best)
        .select("model_name", "best.version", "best.run_id", "best.created_at")
    )


def _bundle_from_row(row: Row) -> ModelBundle:
    return ModelBundle(
        family=row["family"],
        model_name=row["model_name"],
        version=row["version"],
        run_id=row["run_id"],
        params=row["params"],
        feature_names=list(row["feature_names"]),
        scaler_mean=list(row["scaler_mean"]),
        scaler_scale=list(row["scaler_scale"]),
        weights=list(row["weights"]) if row["weights"] is not None else None,
        intercept=row["intercept"],
    )


def registry_bundle(registry: DataFrame, model_name: str, version: int) -> ModelBundle:
    """The registry row of (model_name, version) as a bundle; it must exist."""
    rows = registry.where(
        (F.col("model_name") == model_name) & (F.col("version") == version)
    ).take(2)
    if len(rows) != 1:
        raise LookupError(f"{model_name} version {version}: {len(rows)} registry rows")
    return _bundle_from_row(rows[0])


def latest_registry_bundle(registry: DataFrame, model_name: str) -> ModelBundle | None:
    """The newest READY version of ``model_name``, or None when it has none."""
    latest = resolve_latest_versions(registry.where(F.col("model_name") == model_name)).take(1)
    if not latest:
        return None
    return registry_bundle(registry, model_name, latest[0]["version"])


def next_version(spark: SparkSession, registry: DataFrame | None, store: str | None, model_name: str) -> int:
    """1 + the highest version of ``model_name`` known anywhere, whatever its status."""
    highest = 0
    if registry is not None:
        v = registry.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        highest = max(highest, v or 0)
    if store is not None:
        log = published_log(spark, store)
        if log is not None:
            v = log.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
            highest = max(highest, v or 0)
    return highest + 1


_META_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
        T.StructField("scaler_scale", T.ArrayType(T.DoubleType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("vocabulary", T.ArrayType(T.StringType())),
        T.StructField("input_schema", T.StringType()),
        # How the forest is stored: "trees", or null for an MLlib model.
        T.StructField("forest_format", T.StringType()),
    ]
)


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)


def published_log(spark: SparkSession, store: str) -> DataFrame | None:
    """The publication log of ``store``, or None before the first publish."""
    return read_log(spark, f"{store}/_published", _LOG_SCHEMA)


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if there is one, also when several try at the same moment."""
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    target = files.makeQualified(target)
    files.mkdirs(target.getParent())
    if files.getUri().getScheme() == "file":  # whose Hadoop driver looks first and creates later
        return jvm.java.io.File(target.toUri().getPath()).createNewFile()
    try:
        files.create(target, False).close()
    except Py4JJavaError as err:
        if files.exists(target):
            return False
        raise err
    return True


def new_run_id() -> str:
    return uuid.uuid4().hex


def params_json(params: dict) -> str:
    """Settings as JSON text with sorted keys."""
    return json.dumps(params, sort_keys=True)
