"""Tune and compare any binary classifiers on the prepared data, through MLlib's estimator interface."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.functions.metrics import confusion_counts
from rarecatch.operators.boosting import BoostedTrees
from rarecatch.operators.training import LogisticFit, assemble, fit_logistic_many, placed
from rarecatch.plans.preparation import Prepared, prepare_dataset
from rarecatch.plans.selection import FOLDS, with_folds
from rarecatch.session import cut_lineage, read_table, work_dir
from rarecatch.sources.registry import params_json

RESULT = (
    "model_name string, setting string, position int, mean_recall double, is_best boolean, "
    "val_recall double, champion boolean"
)


@dataclass(frozen=True)
class Candidate:
    """A classifier with the settings to try.

    ``estimator`` is any binary classifier with MLlib's interface: it reads ``features`` and ``label`` (and
    ``weight`` if told to) and its model adds ``prediction``. ``settings`` are dicts of parameter values; ``parameters``
    gives the estimator's own name for those that are called otherwise.
    """

    name: str
    estimator: Estimator
    settings: Sequence[dict]
    parameters: dict[str, str] = field(default_factory=dict)

    def fit(self, rows: DataFrame, settings: Sequence[dict]) -> list[Model]:
        """A model for each of ``settings``, fitted together where the estimator can."""
        values = [{self.estimator.getParam(self.parameters.get(k, k)): v for k, v in s.items()} for s in settings]
        models = dict(self.estimator.fitMultiple(rows, values))
        return [models[i] for i in range(len(settings))]


class _NewtonModel(Model):
    """Predicts 1 where the margin is above 0."""

    def __init__(self, theta: np.ndarray | None = None):
        super().__init__()
        self.theta = theta

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(w)) for w in self.theta[:-1]])
        products = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(float(self.theta[-1])), lambda total, x: total + x)
        return dataset.withColumn("prediction", (margin > 0).cast("double"))


class PenalisedLogistic(Estimator):
    """Logistic regression with inverse penalty ``C``, its intercept penalised too, as an MLlib estimator."""

    C = Param(Params._dummy(), "C", "inverse of the penalty", TypeConverters.toFloat)

    def __init__(self, C: float = 1.0):
        super().__init__()
        self._setDefault(C=1.0)
        self._set(C=C)

    def _fit(self, dataset: DataFrame) -> _NewtonModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, _NewtonModel]]:
        """All penalties share the passes over the rows."""
        width = len(dataset.select("features").first()[0])
        values = vector_to_array("features")
        names = [f"x{i}" for i in range(width)]
        rows = dataset.select("label", *[values[i].alias(n) for i, n in enumerate(names)])
        every = F.lit(True)
        fits = [LogisticFit(i, self.copy(m).getOrDefault("C"), every) for i, m in enumerate(paramMaps)]
        return iter([(i, _NewtonModel(theta)) for i, theta in fit_logistic_many(rows, fits, names, "label").items()])


def usual_candidates() -> list[Candidate]:
    """A linear model, a single tree and boosted trees."""
    depth = {"max_depth": "maxDepth"}
    return [
        Candidate("LogisticRegression", PenalisedLogistic(), [{"C": 0.01}, {"C": 1.0}]),
        Candidate("DecisionTree", DecisionTreeClassifier(weightCol="weight", seed=42), [{"max_depth": 5}, {"max_depth": 10}], depth),
        Candidate("GradientBoostedTrees", BoostedTrees(weightCol="weight", maxIter=20, seed=42), [{"max_depth": 3}, {"max_depth": 5}], depth),
    ]


def recall_of(model: Model, rows: DataFrame) -> float:
    """The share of ``rows`` with label 1 that ``model`` predicts as 1; 0 if there are none."""
    frauds = rows.where(F.col("label") == 1)
    pairs = model.transform(frauds).select(F.col("label").cast("int").alias("actual"), F.col("prediction").cast("int").alias("predicted"))
    row = pairs.agg(*confusion_counts()).first()
    return row["tp"] / (row["tp"] + row["fn"]) if row["tp"] else 0.0


def tune_candidates(prepared: Prepared, spark: SparkSession, candidates: Sequence[Candidate], threads: int = 4) -> DataFrame:
    """One row per candidate and setting: its recall over three folds, and which settings and candidate are best.

    Every setting is fitted to two folds and judged on the third, three times. Each candidate's setting with the highest
    mean recall (the earliest of equals) is refitted to the whole train split and judged on the validation split; the
    candidate that does best there is the champion, unless it finds no fraud at all. Fits run side by side, and an estimator
    gets all settings of a fold at once.
    """
    folded = cut_lineage(with_folds(prepared.rows(spark, ("train",))))
    train = cut_lineage(assemble(placed(folded)).select("features", "label", "weight", "fold"))
    val = cut_lineage(assemble(prepared.rows(spark, ("val",))).select("features", "label"))
    fits = [(c, f) for c in range(len(candidates)) for f in range(FOLDS)]

    def fold_recalls(fit: tuple[int, int]) -> list[float]:
        c, f = fit
        models = candidates[c].fit(train.where(F.col("fold") != f), candidates[c].settings)
        return [recall_of(m, train.where(F.col("fold") == f)) for m in models]

    def held_recall(c: int) -> float:
        return recall_of(candidates[c].fit(train, [candidates[c].settings[best[c]]])[0], val)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        recalls = dict(zip(fits, pool.map(fold_recalls, fits)))
        means = [[float(np.mean([recalls[c, f][s] for f in range(FOLDS)])) for s in range(len(k.settings))] for c, k in enumerate(candidates)]
        best = [int(np.argmax(m)) for m in means]
        held = list(pool.map(held_recall, range(len(candidates))))
    champion = int(np.argmax(held)) if held and max(held) > 0 else None
    rows = [
        (k.name, params_json(setting), c, means[c][s], s == best[c], held[c] if s == best[c] else None, s == best[c] and c == champion)
        for c, k in enumerate(candidates)
        for s, setting in enumerate(k.settings)
    ]
    return spark.createDataFrame(rows, RESULT)


def tune_candidates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune a linear model, a single tree and boosted trees on the transaction history."""
    prepared = prepare_dataset(read_table(spark, tables_dir, "card_txns"), work_dir(spark, "tune_candidates"))
    return tune_candidates(prepared, spark, usual_candidates())
