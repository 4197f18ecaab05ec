"""Scoring with published models: serving features, verdicts, request checks, conforming.

Linear models score as one projection: the coefficients and scaler statistics are
literals in the expression, so scoring is a narrow, code-generated stage with no shuffle
and no Python on the executors. Forests are walked by NumPy, MLlib's own by its ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.functions.encoding import (
    category_flags,
    gender_scoring_code,
    standardised,
)
from rarecatch.functions.rules import first_broken, request_rules, request_with_defaults
from rarecatch.operators.forests import Forest
from rarecatch.schema import (
    CATEGORIES,
    CATEGORY_COLUMNS,
    FEATURE_NAMES,
    FRAUD_LABEL,
    MODEL_INPUT_SCHEMA,
    NOT_FRAUD_LABEL,
    NUMERIC_FEATURES,
)
from rarecatch.session import read_table, work_dir
from rarecatch.sources.registry import (
    ModelBundle,
    latest_registry_bundle,
    load_bundle,
    publish_bundle,
    registry_bundle,
    resolve_latest_versions,
    save_bundle,
)

SCORING_MODEL = "card_fraud_detector"
FIXED_VERSION = 10


def _sql_numeric(name: str, pos: int, src: str = "e") -> str:
    x = f"CASE WHEN CAST({src}.{name} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {src}.{name} END"
    return f"(({x}) - m.scaler_mean[{pos}]) / m.scaler_scale[{pos}]"


def _sql_features(src: str = "e") -> str:
    parts = [f"{_sql_numeric(n, i + 1, src)} AS {n}" for i, n in enumerate(NUMERIC_FEATURES)]
    parts.append(f"CAST(CASE WHEN {src}.gender = 'F' THEN 1 ELSE 0 END AS BIGINT) AS gender")
    parts += [
        f"CAST(CASE WHEN {src}.category = '{c}' THEN 1 ELSE 0 END AS BIGINT) AS category_{c}"
        for c in CATEGORIES
    ]
    return ",\n       ".join(parts)


def _sql_margin() -> str:
    terms = " + ".join(f"m.weights[{i + 1}] * f.{n}" for i, n in enumerate(FEATURE_NAMES))
    return f"m.intercept + {terms}"


def _sql_scored(model_filter: str) -> str:
    return f"""
WITH m AS (SELECT * FROM model_registry WHERE {model_filter}),
f AS (SELECT e.row_index, e.trans_num, m.version AS model_version,
       e.category AS raw_category, e.amt AS raw_amt, e.is_fraud AS actual,
       {_sql_features()}
      FROM card_txns_eval e, m)
SELECT f.*, CAST(CASE WHEN {" OR ".join(f"f.{n} IS NULL" for n in NUMERIC_FEATURES)} THEN NULL
                      WHEN ({_sql_margin()}) > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM f, m
"""


_V10 = f"model_name = '{SCORING_MODEL}' AND version = {FIXED_VERSION}"
_LATEST = (
    f"model_name = '{SCORING_MODEL}' AND version = (SELECT max(version) FROM model_registry "
    f"WHERE model_name = '{SCORING_MODEL}' AND status = 'READY')"
)

# Held-out rows standardised with the stored scaler of a fixed published version.
SCALER_TRANSFORM_SQL = (
    "SELECT row_index, trans_num, "
    + ", ".join(NUMERIC_FEATURES)
    + f" FROM ({_sql_scored(_V10)})"
)

# The 22 serving inputs of each held-out row.
SERVING_FEATURES_SQL = (
    "SELECT row_index, trans_num, " + ", ".join(FEATURE_NAMES) + f" FROM ({_sql_scored(_V10)})"
)

# Verdicts of a fixed published logistic model.
BATCH_PREDICT_SQL = f"SELECT row_index, trans_num, predicted FROM ({_sql_scored(_V10)})"

# Verdicts of the newest READY version, tagged with it.
SCORE_LATEST_MODEL_SQL = (
    f"SELECT row_index, trans_num, model_version, predicted FROM ({_sql_scored(_LATEST)})"
)

_REQUEST_CTE = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM score_requests)
  WHERE rn = 1),
d AS (
  SELECT request_id, received_at,
         coalesce(amt, 75.0) AS amt, coalesce(gender, 'M') AS gender,
         coalesce(zip, 12345) AS zip, coalesce(lat, 39.95) AS lat, coalesce(long, -75.16) AS long,
         coalesce(city_pop, 50000) AS city_pop, coalesce(merch_lat, 39.96) AS merch_lat,
         coalesce(merch_long, -75.14) AS merch_long, coalesce(category, 'entertainment') AS category
  FROM r),
v AS (
  SELECT d.*, CASE
      WHEN amt < 0 THEN 'amt_negative'
      WHEN zip < 0 THEN 'zip_negative'
      WHEN city_pop < 0 THEN 'city_pop_negative'
      WHEN gender NOT IN ('M', 'F') THEN 'gender_invalid'
      WHEN category NOT IN ('entertainment', 'food_dining', 'gas_transport', 'grocery_net',
           'grocery_pos', 'health_fitness', 'home', 'kids_pets', 'misc_net', 'misc_pos',
           'personal_care', 'shopping_net', 'shopping_pos', 'travel') THEN 'category_invalid'
    END AS reason
  FROM d)
"""

# Requests after defaults, with their first broken rule.
REQUEST_VALIDATE_SQL = (
    _REQUEST_CTE
    + """SELECT request_id, received_at, amt, gender, zip, lat, long, city_pop, merch_lat,
       merch_long, category, reason IS NULL AS is_valid, reason FROM v"""
)

# Verdicts for scoring requests with the newest READY version.
SCORE_REQUESTS_SQL = (
    _REQUEST_CTE
    + f""", m AS (SELECT * FROM model_registry WHERE {_LATEST}),
f AS (SELECT v.request_id, v.reason, m.version AS model_version,
       {_sql_features("v")}
      FROM v, m)
SELECT request_id, model_version,
       CAST(CASE WHEN reason IS NOT NULL THEN NULL WHEN ({_sql_margin()}) > 0 THEN 1 ELSE 0 END
            AS INTEGER) AS predicted,
       CASE WHEN reason IS NOT NULL THEN NULL WHEN ({_sql_margin()}) > 0 THEN 'Fraud'
            ELSE 'Not Fraud' END AS verdict,
       reason
FROM f, m
"""
)

# Scored held-out rows returned by the evaluation report.
BATCH_INFERENCE_REPORT_SQL = (
    "SELECT row_index, trans_num, raw_category AS category, raw_amt AS amt, actual, predicted, "
    "CASE WHEN predicted = 1 THEN 'Fraud' ELSE 'Not Fraud' END AS predicted_label, model_version "
    f"FROM ({_sql_scored(_LATEST)})"
)

# Partial numeric requests brought to the typed 22-column model schema.
SCHEMA_CONFORM_SQL = (
    "SELECT request_id, received_at, CAST(amt AS DOUBLE) AS amt, CAST(0 AS BIGINT) AS gender, "
    + "CAST(zip AS DOUBLE) AS zip, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long, "
    + "CAST(city_pop AS DOUBLE) AS city_pop, CAST(merch_lat AS DOUBLE) AS merch_lat, "
    + "CAST(merch_long AS DOUBLE) AS merch_long, "
    + ", ".join(f"CAST(0 AS BIGINT) AS {c}" for c in CATEGORY_COLUMNS)
    + " FROM score_requests"
)

def serving_features(
    df: DataFrame, bundle: ModelBundle, keep: list[str] | None = None, prefix: str = ""
) -> DataFrame:
    """``keep`` columns, then the 22 model inputs: scoring gender code, exact flags, scaled numerics.

    ``prefix`` is put before each model input's name, so that inputs built with two
    bundles can sit side by side.
    """
    keep = keep or []
    scaled = {n: standardised(n, m, s) for n, (m, s) in bundle.scaler.items()}
    cols: list[Column] = [F.col(k) for k in keep]
    cols += [scaled["amt"].alias(f"{prefix}amt"), gender_scoring_code().alias(f"{prefix}gender")]
    cols += [scaled[n].alias(f"{prefix}{n}") for n in NUMERIC_FEATURES if n != "amt"]
    flags = category_flags(CATEGORIES, known=bundle.vocabulary)
    cols += [c.alias(f"{prefix}category_{v}") for c, v in zip(flags, CATEGORIES)]
    return df.select(*cols)


def linear_margin(bundle: ModelBundle, prefix: str = "") -> Column:
    """intercept + sum of weight times feature, in the bundle's feature order."""

    def coef(v: float | None) -> Column:
        # A missing stored coefficient leaves the margin unknown (null), never zero.
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    margin = coef(bundle.intercept)
    for name, weight in zip(bundle.feature_names, bundle.weights):
        margin = margin + coef(weight) * F.col(f"{prefix}{name}")
    return margin


def features_complete(prefix: str = "") -> Column:
    """True when none of the seven numeric inputs is null (NaN inputs are null by now)."""
    complete = F.lit(True)
    for n in NUMERIC_FEATURES:
        complete = complete & F.col(f"{prefix}{n}").isNotNull()
    return complete


def hard_verdict(margin: Column, prefix: str = "") -> Column:
    """1 when the margin is strictly positive, else 0; null when a numeric input is missing."""
    missing = ~features_complete(prefix)
    return F.when(missing, F.lit(None)).when(margin > 0, 1).otherwise(0).cast("int")


def predict(features: DataFrame, bundle: ModelBundle, prefix: str = "", out: str = "predicted") -> DataFrame:
    """Add the verdict column ``out`` to a frame holding the 22 (prefixed) model inputs."""
    if bundle.weights is not None:
        return features.withColumn(out, hard_verdict(linear_margin(bundle, prefix), prefix))
    complete = features_complete(prefix)
    if isinstance(bundle.forest, Forest):
        verdict = bundle.forest.verdict([F.col(f"{prefix}{n}") for n in bundle.feature_names])
        return features.withColumn(out, F.when(complete, verdict))
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(
        inputCols=[f"{prefix}{n}" for n in bundle.feature_names],
        outputCol="_features",
        handleInvalid="keep",
    ).transform(features)
    forest = bundle.forest.copy()
    forest.setFeaturesCol("_features").setPredictionCol("_prediction")
    forest.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    scored = forest.transform(assembled)
    return scored.withColumn(out, F.when(complete, F.col("_prediction").cast("int"))).drop(
        "_features", "_prediction", "_probability", "_raw"
    )


def score_transactions(df: DataFrame, bundle: ModelBundle, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted`` for each input row."""
    return predict(serving_features(df, bundle, keep), bundle).select(*keep, "predicted")


def scaler_transform(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """row_index, trans_num and the seven numerics standardised with the bundle's scaler."""
    return df.select(
        "row_index",
        "trans_num",
        *[standardised(n, m, s).alias(n) for n, (m, s) in bundle.scaler.items()],
    )


def request_validate(requests: DataFrame) -> DataFrame:
    """Requests once per request_id, defaults applied, with is_valid and the first broken rule."""
    return check_requests(requests.dropDuplicates(["request_id"]))


def check_requests(requests: DataFrame) -> DataFrame:
    """Defaults applied, then is_valid and the first broken rule, row by row."""
    filled = requests.select("request_id", "received_at", *request_with_defaults())
    return filled.withColumn("reason", first_broken(request_rules())).withColumn(
        "is_valid", F.col("reason").isNull()
    ).select(
        "request_id",
        "received_at",
        *filled.columns[2:],
        "is_valid",
        "reason",
    )


def score_validated_requests(checked: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Verdicts for checked requests; invalid ones get null verdicts and keep their reason."""
    features = serving_features(checked, bundle, keep=["request_id", "reason"])
    scored = predict(features, bundle)
    valid = F.col("reason").isNull()
    predicted = F.when(valid, F.col("predicted"))
    return scored.select(
        "request_id",
        F.lit(bundle.version).cast("long").alias("model_version"),
        predicted.alias("predicted"),
        F.when(predicted == 1, FRAUD_LABEL).when(predicted == 0, NOT_FRAUD_LABEL).alias("verdict"),
        "reason",
    )


_SCORED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def schema_conform(df: DataFrame, schema: T.StructType = MODEL_INPUT_SCHEMA) -> DataFrame:
    """Bring ``df`` to the model's typed columns; extra columns come first and stay.

    Absent model columns are added as 0. Integer model columns are cast (doubles are
    truncated toward zero) and their nulls become 0; double columns keep their nulls.
    """
    present = set(df.columns)
    model_names = [f.name for f in schema.fields]
    extras = [F.col(c) for c in df.columns if c not in model_names]
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(F.coalesce(F.col(f.name).cast(f.dataType), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*extras, *cols)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def _eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns_eval")


def _fixed(spark: SparkSession, tables_dir: str) -> ModelBundle:
    return registry_bundle(_registry(spark, tables_dir), SCORING_MODEL, FIXED_VERSION)


def resolve_latest_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_latest_versions(_registry(spark, tables_dir))


def scaler_transform_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaler_transform(_eval(spark, tables_dir), _fixed(spark, tables_dir))


def serving_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_features(_eval(spark, tables_dir), _fixed(spark, tables_dir), ["row_index", "trans_num"])


def batch_predict_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_transactions(_eval(spark, tables_dir), _fixed(spark, tables_dir), ["row_index", "trans_num"])


def score_latest_model(df: DataFrame, registry: DataFrame, model_name: str = SCORING_MODEL) -> DataFrame | None:
    """Score ``df`` with the newest READY version, tagged with it; None when there is none."""
    bundle = latest_registry_bundle(registry, model_name)
    if bundle is None:
        return None
    keep = ["row_index", "trans_num"]
    return score_transactions(df, bundle, keep).select(
        *keep, F.lit(bundle.version).cast("long").alias("model_version"), "predicted"
    )


def score_latest_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = score_latest_model(_eval(spark, tables_dir), _registry(spark, tables_dir))
    if scored is None:
        schema = "row_index bigint, trans_num string, model_version bigint, predicted int"
        return spark.createDataFrame([], schema)
    return scored


def request_validate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every request; invalid ones are also written to a quarantine table."""
    checked = request_validate(read_table(spark, tables_dir, "score_requests"))
    out = work_dir(spark, "request_validate")
    checked.write.mode("errorifexists").partitionBy("is_valid").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def score_requests(requests: DataFrame, registry: DataFrame, model_name: str = SCORING_MODEL) -> DataFrame | None:
    """Verdicts for unlabelled requests with the newest READY model; None when there is none."""
    bundle = latest_registry_bundle(registry, model_name)
    if bundle is None:
        return None
    return score_validated_requests(request_validate(requests), bundle)


def score_requests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = score_requests(read_table(spark, tables_dir, "score_requests"), _registry(spark, tables_dir))
    return scored if scored is not None else spark.createDataFrame([], _SCORED_REQUEST_SCHEMA)


def schema_conform_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    partial = read_table(spark, tables_dir, "score_requests").drop("gender", "category")
    return schema_conform(partial)


def model_bundle_roundtrip(df: DataFrame, bundle: ModelBundle, path: str) -> DataFrame:
    """Save ``bundle``, reload it in a separate session and score ``df`` with both copies.

    Both verdicts are computed in the same narrow stage over the same rows, so they are
    paired row by row without a join.
    """
    spark = df.sparkSession
    save_bundle(spark, bundle, path)
    reloaded = load_bundle(spark.newSession(), path)
    keep = ["row_index", "trans_num"]
    first = serving_features(df, bundle, df.columns, prefix="b_")
    first = predict(first, bundle, prefix="b_", out="predicted_before")
    second = serving_features(first, reloaded, keep + ["predicted_before"], prefix="a_")
    second = predict(second, reloaded, prefix="a_", out="predicted_after")
    return second.select(*keep, "predicted_before", "predicted_after")


def model_bundle_roundtrip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle = _fixed(spark, tables_dir)
    return model_bundle_roundtrip(_eval(spark, tables_dir), bundle, work_dir(spark, "bundle"))


def publish_model_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a copy of the fixed logistic model as the next version in a fresh store."""
    registry = _registry(spark, tables_dir)
    bundle = _fixed(spark, tables_dir)
    store = work_dir(spark, "model_store")
    return publish_bundle(spark, bundle, store, registry)
