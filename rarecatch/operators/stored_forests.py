"""Score with random forests that are stored as a table of nodes, and compare published versions.

A forest is a model, so its nodes are read to the driver like any other fitted model and sent to
the tasks, which walk all rows of a batch down each tree at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.functions.encoding import category_flags, finite, gender_scoring_code
from rarecatch.functions.metrics import confusion_counts, with_rates
from rarecatch.operators.monitoring import MODEL_INPUTS, stored_margin
from rarecatch.operators.verdicts import first_rows
from rarecatch.schema import CATEGORIES, FEATURE_NAMES, LABEL, NUMERIC_FEATURES
from rarecatch.session import read_table
from rarecatch.sources.registry import READY, ModelBundle, latest_registry_bundle, registry_bundle

FOREST_MODEL = "card_fraud_detector_rf"

_NUMERIC_SQL = ", ".join(
    f"(CASE WHEN isnan(CAST(t.{n} AS DOUBLE)) THEN NULL ELSE CAST(t.{n} AS DOUBLE) END - m.scaler_mean[{i}]) / m.scaler_scale[{i}] AS {n}"
    for i, n in enumerate(NUMERIC_FEATURES, 1)
)
_FLAGS_SQL = ", ".join(f"CASE WHEN t.category = '{c}' THEN 1.0 ELSE 0.0 END AS category_{c}" for c in CATEGORIES)

# Held-out rows walked down every stored tree of the newest usable forest.
FOREST_BUNDLE_SCORING_SQL = f"""
WITH RECURSIVE m AS (SELECT * FROM model_registry WHERE model_name = '{FOREST_MODEL}' AND status = 'READY'
                     ORDER BY version DESC LIMIT 1),
nodes AS (SELECT f.* FROM forest_nodes f JOIN m ON f.run_id = m.run_id),
t AS (SELECT *, row_number() OVER () AS rid FROM card_txns_eval),
x AS (SELECT rid, {_NUMERIC_SQL}, CASE WHEN t.gender = 'F' THEN 1.0 ELSE 0.0 END AS gender, {_FLAGS_SQL} FROM t, m),
v AS (UNPIVOT x ON {", ".join(FEATURE_NAMES)} INTO NAME feature VALUE value),
ok AS (SELECT rid FROM v GROUP BY rid HAVING count(*) = {len(FEATURE_NAMES)}),
walk AS (
  SELECT ok.rid, n.tree, n.node, n.feature, n.threshold, n.left_node, n.right_node, n.fraud_share
  FROM ok, nodes n WHERE n.node = 0
  UNION ALL
  SELECT w.rid, n.tree, n.node, n.feature, n.threshold, n.left_node, n.right_node, n.fraud_share
  FROM walk w JOIN v ON v.rid = w.rid AND v.feature = w.feature
  JOIN nodes n ON n.tree = w.tree AND n.node = CASE WHEN v.value <= w.threshold THEN w.left_node ELSE w.right_node END
  WHERE w.left_node <> -1),
p AS (SELECT rid, CAST(avg(fraud_share) > 0.5 AS INTEGER) AS predicted FROM walk WHERE left_node = -1 GROUP BY rid)
SELECT t.row_index, t.trans_num, m.version AS model_version, p.predicted
FROM t JOIN m ON EXISTS (SELECT 1 FROM nodes) LEFT JOIN p ON p.rid = t.rid
"""


def read_trees(nodes: DataFrame, run_id: str) -> list[dict[str, np.ndarray]]:
    """The trees of one run: per tree, arrays indexed by node number. Empty when none is stored."""
    position = F.array_position(F.array(*[F.lit(n) for n in FEATURE_NAMES]), F.col("feature")) - 1
    table = nodes.where(F.col("run_id") == run_id).select(
        "tree", "node", position.cast("int").alias("feature"), "threshold", "left_node", "right_node", "fraud_share"
    ).toPandas()
    trees = []
    for _, tree in table.groupby("tree", sort=True):
        size = int(tree["node"].max()) + 1
        arrays = {}
        for name in ("feature", "threshold", "left_node", "right_node", "fraud_share"):
            arrays[name] = np.zeros(size, dtype=tree[name].dtype)
            arrays[name][tree["node"]] = tree[name]
        trees.append(arrays)
    return trees


def fraud_share(x: np.ndarray, trees: list[dict[str, np.ndarray]]) -> np.ndarray:
    """Mean over the trees of the fraud share at the leaf that each row of ``x`` reaches."""
    total = np.zeros(len(x))
    for tree in trees:
        node = np.zeros(len(x), dtype=int)
        walking = np.arange(len(x))
        while len(walking := walking[tree["left_node"][node[walking]] >= 0]):
            at = node[walking]
            left = x[walking, tree["feature"][at]] <= tree["threshold"][at]
            node[walking] = np.where(left, tree["left_node"][at], tree["right_node"][at])
        total += tree["fraud_share"][node]
    return total / len(trees)


def forest_verdict(bundle: ModelBundle, trees: list[dict[str, np.ndarray]]) -> Column:
    """1 when the forest's mean fraud share is above a half, else 0; null when a numeric is missing."""
    inputs = {n: (finite(n) - F.lit(m)) / F.lit(s) for n, (m, s) in bundle.scaler.items()}
    complete = F.lit(True)
    for n in NUMERIC_FEATURES:
        complete = complete & inputs[n].isNotNull()
    inputs["gender"] = gender_scoring_code()
    inputs |= dict(zip(FEATURE_NAMES[8:], category_flags()))

    @F.pandas_udf("int")
    def vote(rows: pd.DataFrame) -> pd.Series:
        return pd.Series((fraud_share(rows.to_numpy(dtype=float), trees) > 0.5).astype("int32"))

    return F.when(complete, vote(F.struct(*[inputs[n].cast("double").alias(n) for n in FEATURE_NAMES])))


def forest_bundle_scoring(txns: DataFrame, registry: DataFrame, nodes: DataFrame, model_name: str = FOREST_MODEL) -> DataFrame:
    """Verdicts by the newest READY forest; no rows when there is none or its trees are missing."""
    bundle = latest_registry_bundle(registry, model_name)
    trees = read_trees(nodes, bundle.run_id) if bundle else []
    if not trees:
        none = F.lit(None)
        return txns.where(F.lit(False)).select(
            "row_index", "trans_num", none.cast("long").alias("model_version"), none.cast("int").alias("predicted")
        )
    version = F.lit(bundle.version).cast("long").alias("model_version")
    return txns.select("row_index", "trans_num", version, forest_verdict(bundle, trees).alias("predicted"))


def backtest_model_versions(txns: DataFrame, registry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Metrics of every READY version over the same payments, all scored in one pass.

    A payment is a ``trans_num``'s first row, left out when a numeric is missing. Versions with a
    missing coefficient or without trees cannot score and give no row.
    """
    verdicts = []
    for row in registry.where(F.col("status") == READY).select("model_name", "version").collect():
        bundle = registry_bundle(registry, row["model_name"], row["version"])
        if bundle.family == "random_forest":
            trees = read_trees(nodes, bundle.run_id)
            predicted = forest_verdict(bundle, trees) if trees else None
        elif bundle.weights is None or None in (bundle.intercept, *bundle.weights):
            predicted = None
        else:
            predicted = F.when(stored_margin(lambda part, b=bundle: F.lit(getattr(b, part))) > 0, 1).otherwise(0)
        if predicted is not None:
            names = F.lit(bundle.model_name).alias("model_name"), F.lit(bundle.version).cast("long").alias("version")
            verdicts.append(F.struct(*names, F.lit(bundle.family).alias("family"), predicted.alias("predicted")))
    payments = first_rows(txns, [*MODEL_INPUTS, LABEL])
    for n in NUMERIC_FEATURES:
        payments = payments.where(finite(n).isNotNull())
    if not verdicts:
        kind = "array<struct<model_name:string,version:bigint,family:string,predicted:int>>"
        scored = payments.select(F.col(LABEL).alias("actual"), F.inline(F.array().cast(kind)))
    else:
        scored = payments.select(F.col(LABEL).alias("actual"), F.array(*verdicts).alias("v")).select("actual", F.inline("v"))
    return with_rates(scored.groupBy("model_name", "version", "family").agg(*confusion_counts()))


def _tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in ("card_txns_eval", "model_registry", "forest_nodes")]


def forest_bundle_scoring_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest_bundle_scoring(*_tables(spark, tables_dir))


def backtest_model_versions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest_model_versions(*_tables(spark, tables_dir))
