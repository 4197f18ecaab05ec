"""Watch deployed models: drift by month, verdicts that no longer reproduce, missing verdicts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.functions.encoding import category_flags, finite, gender_scoring_code
from rarecatch.operators.scoring import SCORING_MODEL, score_transactions
from rarecatch.operators.verdicts import first_rows, latest_verdicts
from rarecatch.schema import FEATURE_NAMES, NUMERIC_FEATURES
from rarecatch.session import cut_lineage, read_table, work_dir
from rarecatch.sources.registry import ModelBundle, latest_registry_bundle

MODEL_INPUTS = [*NUMERIC_FEATURES, "gender", "category"]

# Flagged share and recall per deployed version and month of the payment.
MODEL_DRIFT_BY_VERSION_SQL = """
WITH a AS (
  SELECT trans_num, model_version, arg_max(predicted, (scored_at, predicted)) AS predicted
  FROM served_predictions WHERE predicted IS NOT NULL GROUP BY trans_num, model_version),
p AS (
  SELECT trans_num, arg_min(is_fraud, row_index) AS is_fraud,
         strftime(arg_min(trans_date_trans_time, row_index), '%Y-%m') AS month
  FROM card_txns_eval GROUP BY trans_num)
SELECT model_version, month, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE predicted = 1) AS n_flagged,
       count(*) FILTER (WHERE predicted = 1) / count(*) AS flagged_share,
       coalesce(count(*) FILTER (WHERE predicted = 1 AND is_fraud = 1)
                / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 0.0) AS recall
FROM a JOIN p ON a.trans_num = p.trans_num GROUP BY model_version, month
"""

# Monthly mean and spread of each numeric request field against the model's scaler.
REQUEST_DRIFT_BY_MONTH_SQL = f"""
WITH m AS (SELECT * FROM model_registry WHERE model_name = '{SCORING_MODEL}' AND status = 'READY'
           ORDER BY version DESC LIMIT 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM score_requests)
      WHERE rn = 1),
v AS ({" UNION ALL ".join(
    f"SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month, '{n}' AS feature, {i} AS pos, "
    f"CASE WHEN isnan(CAST({n} AS DOUBLE)) THEN NULL ELSE CAST({n} AS DOUBLE) END AS x FROM r"
    for i, n in enumerate(NUMERIC_FEATURES, 1)
)})
SELECT month, feature, m.version AS model_version, count(*) AS n, count(*) - count(x) AS n_missing,
       (avg(x) - any_value(m.scaler_mean[pos])) / any_value(m.scaler_scale[pos]) AS mean_shift,
       stddev_pop(x) / any_value(m.scaler_scale[pos]) AS spread_ratio
FROM v, m GROUP BY month, feature, m.version
"""


def model_drift_by_version(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Per model version and month of the payment: flagged share and recall of its latest answers."""
    answers = (
        served.where(F.col("predicted").isNotNull())
        .groupBy("trans_num", "model_version")
        .agg(F.max(F.struct("scored_at", "predicted")).alias("last"))
        .select("trans_num", "model_version", "last.predicted")
    )
    payments = first_rows(txns, ["is_fraud", "trans_date_trans_time"])
    fraud, flagged = F.col("is_fraud") == 1, F.col("predicted") == 1
    counts = (
        answers.join(payments, "trans_num")
        .groupBy("model_version", F.date_format("trans_date_trans_time", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(fraud).alias("n_fraud"),
            F.count_if(flagged).alias("n_flagged"),
            F.count_if(fraud & flagged).alias("_caught"),
        )
    )
    return counts.withColumns(
        {
            "flagged_share": F.col("n_flagged") / F.col("n"),
            "recall": F.coalesce(F.try_divide("_caught", "n_fraud"), F.lit(0.0)),
        }
    ).drop("_caught")


def request_drift_by_month(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Per month and numeric field: how far live requests lie from the data behind ``bundle``.

    Requests count once per ``request_id`` and as sent. ``mean_shift`` and ``spread_ratio`` are in
    units of the model's scaler, null when every value is missing.
    """
    fields = F.array(*[F.struct(F.lit(n).alias("feature"), finite(n).alias("x"), F.lit(float(m)).alias("mean"), F.lit(float(s)).alias("scale")) for n, (m, s) in bundle.scaler.items()])
    # The column is an instant, and months are those of UTC whatever the session's zone.
    month = F.date_format(F.timestamp_add("SECOND", F.unix_timestamp("received_at"), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM")
    values = requests.dropDuplicates(["request_id"]).select(month.alias("month"), F.inline(fields))
    return values.groupBy("month", "feature").agg(
        F.lit(bundle.version).cast("long").alias("model_version"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("x").isNull()).alias("n_missing"),
        ((F.avg("x") - F.first("mean")) / F.first("scale")).alias("mean_shift"),
        (F.stddev_pop("x") / F.first("scale")).alias("spread_ratio"),
    )


def stored_margin(part: Callable[[str], Column] = F.col) -> Column:
    """Linear margin of a payment, null when a value or coefficient is missing.

    ``part`` gives the model's parts by their registry names; by default they are columns.
    """
    inputs = {n: (finite(n) - part("scaler_mean")[i]) / part("scaler_scale")[i] for i, n in enumerate(NUMERIC_FEATURES)}
    inputs["gender"] = gender_scoring_code()
    inputs |= dict(zip(FEATURE_NAMES[8:], category_flags()))
    margin = part("intercept")
    for i, name in enumerate(FEATURE_NAMES):
        margin = margin + part("weights")[i] * inputs[name]
    return margin


def recomputed_verdicts(served: DataFrame, txns: DataFrame, registry: DataFrame, model_name: str = SCORING_MODEL) -> DataFrame:
    """Each distinct answer beside ``recomputed``, the verdict of the stored version it names."""
    answers = served.where(F.col("predicted").isNotNull()).distinct()
    versions = registry.where(F.col("model_name") == model_name).select(
        F.col("version").alias("model_version"), "intercept", "weights", "scaler_mean", "scaler_scale"
    )
    known = answers.join(first_rows(txns, MODEL_INPUTS), "trans_num", "left").join(versions, "model_version", "left")
    margin = stored_margin()
    return known.select(
        "trans_num", "model_version", "scored_at", F.col("predicted").alias("served"),
        F.when(margin > 0, 1).when(margin.isNotNull(), 0).alias("recomputed"),
    )


def serving_parity_audit(served: DataFrame, txns: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Answers whose recomputed verdict differs; counts per version are written to ``<out>/counts``."""
    checked = cut_lineage(recomputed_verdicts(served, txns, registry))
    differs = F.col("served") != F.col("recomputed")
    checked.groupBy("model_version").agg(
        F.count_if(~differs).alias("agreeing"),
        F.count_if(differs).alias("differing"),
        F.count_if(F.col("recomputed").isNull()).alias("not_recomputable"),
    ).write.mode("errorifexists").parquet(f"{out}/counts")
    return checked.where(differs)


def score_backlog(txns: DataFrame, served: DataFrame, bundle: ModelBundle | None) -> DataFrame:
    """A current verdict for every payment: the served one, else one by ``bundle`` (None: null)."""
    verdicts = latest_verdicts(served).select("trans_num", "model_version", "predicted")
    payments = first_rows(txns, MODEL_INPUTS)
    kept = payments.select("trans_num").join(verdicts, "trans_num").select(
        "trans_num", F.lit("served").alias("origin"), "model_version", "predicted"
    )
    missed = payments.join(verdicts, "trans_num", "left_anti")
    if bundle is None:
        missed = missed.withColumn("predicted", F.lit(None).cast("int"))
    elif None in (bundle.intercept, *bundle.weights):
        missed = missed.withColumn("predicted", F.lit(None).cast("int"))
    else:
        missed = score_transactions(missed, bundle, ["trans_num"])
    version = F.lit(bundle.version if bundle else None).cast("long")
    return kept.unionByName(
        missed.select("trans_num", F.lit("backlog").alias("origin"), version.alias("model_version"), "predicted")
    )


def append_backlog(verdicts: DataFrame, log: str) -> None:
    """Append new non-null backlog verdicts to the log at ``log``; payments already there are skipped."""
    spark = verdicts.sparkSession
    new = verdicts.where((F.col("origin") == "backlog") & F.col("predicted").isNotNull()).drop("origin")
    # An empty append creates the log, so that the first run reads it like any other.
    new.limit(0).write.mode("append").parquet(log)
    logged = spark.read.schema(new.schema).parquet(log).select("trans_num")
    fresh = cut_lineage(new.join(logged, "trans_num", "left_anti"))
    if not fresh.isEmpty():
        fresh.withColumn("scored_at", F.current_timestamp()).write.mode("append").parquet(log)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def model_drift_by_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_drift_by_version(*_tables(spark, tables_dir, "card_txns_eval", "served_predictions"))


def request_drift_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, registry = _tables(spark, tables_dir, "score_requests", "model_registry")
    bundle = latest_registry_bundle(registry, SCORING_MODEL)
    if bundle is None:
        schema = "month string, feature string, model_version long, n long, n_missing long, mean_shift double, spread_ratio double"
        return spark.createDataFrame([], schema)
    return request_drift_by_month(requests, bundle)


def serving_parity_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir, "served_predictions", "card_txns_eval", "model_registry")
    return serving_parity_audit(*tables, work_dir(spark, "serving_parity"))


def score_backlog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, served, registry = _tables(spark, tables_dir, "card_txns_eval", "served_predictions", "model_registry")
    verdicts = cut_lineage(score_backlog(txns, served, latest_registry_bundle(registry, SCORING_MODEL)))
    append_backlog(verdicts, f"{work_dir(spark, 'backlog')}/verdict_log")
    return verdicts


def _linear_sql(src: str) -> str:
    def clean(n: str) -> str:
        return f"CASE WHEN isnan(CAST({src}.{n} AS DOUBLE)) THEN NULL ELSE CAST({src}.{n} AS DOUBLE) END"

    terms = {n: f"(({clean(n)}) - m.scaler_mean[{i}]) / m.scaler_scale[{i}]" for i, n in enumerate(NUMERIC_FEATURES, 1)}
    terms["gender"] = f"CASE WHEN {src}.gender = 'F' THEN 1 ELSE 0 END"
    terms |= {n: f"CASE WHEN {src}.category = '{n[9:]}' THEN 1 ELSE 0 END" for n in FEATURE_NAMES[8:]}
    return "m.intercept + " + " + ".join(f"m.weights[{i}] * ({terms[n]})" for i, n in enumerate(FEATURE_NAMES, 1))


_FIRST_CTE = """e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_index) AS rn
                          FROM card_txns_eval) WHERE rn = 1)"""

# Served answers that the stored version they name does not reproduce.
SERVING_PARITY_AUDIT_SQL = f"""
WITH {_FIRST_CTE},
a AS (SELECT DISTINCT * FROM served_predictions WHERE predicted IS NOT NULL),
c AS (SELECT a.*, {_linear_sql("e")} AS margin FROM a JOIN e ON a.trans_num = e.trans_num
      JOIN model_registry m ON m.model_name = '{SCORING_MODEL}' AND m.version = a.model_version)
SELECT trans_num, model_version, scored_at, predicted AS served, CAST(margin > 0 AS INTEGER) AS recomputed
FROM c WHERE margin IS NOT NULL AND predicted <> CAST(margin > 0 AS INTEGER)
"""

# The served verdict of each held-out payment, or one by the newest usable version.
SCORE_BACKLOG_SQL = f"""
WITH {_FIRST_CTE},
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_num
        ORDER BY scored_at DESC, model_version DESC, predicted DESC) AS rn
      FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1),
m AS (SELECT * FROM model_registry WHERE model_name = '{SCORING_MODEL}' AND status = 'READY'
      ORDER BY version DESC LIMIT 1)
SELECT e.trans_num, CASE WHEN s.trans_num IS NULL THEN 'backlog' ELSE 'served' END AS origin,
       CASE WHEN s.trans_num IS NULL THEN m.version ELSE s.model_version END AS model_version,
       CASE WHEN s.trans_num IS NULL THEN CAST(({_linear_sql("e")}) > 0 AS INTEGER) ELSE s.predicted END AS predicted
FROM e LEFT JOIN s ON e.trans_num = s.trans_num LEFT JOIN m ON true
"""
