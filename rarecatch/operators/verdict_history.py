"""Every payment's verdicts with the time each was valid, kept across batches of the scoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.sources.merged import MergedTable

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("trans_num", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("predicted", T.IntegerType()),
    ]
)

# A period starts with a payment's first answer and with each that differs from the one before.
VERDICT_HISTORY_SQL = """
WITH answers AS (
  SELECT trans_num, scored_at, model_version, predicted
  FROM served_predictions WHERE predicted IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trans_num, scored_at ORDER BY model_version DESC, predicted DESC) = 1),
starts AS (
  SELECT * FROM answers
  WINDOW w AS (PARTITION BY trans_num ORDER BY scored_at)
  QUALIFY lag(model_version) OVER w IS DISTINCT FROM model_version OR lag(predicted) OVER w IS DISTINCT FROM predicted)
SELECT trans_num, scored_at AS valid_from, lead(scored_at) OVER (PARTITION BY trans_num ORDER BY scored_at) AS valid_to,
       model_version, predicted
FROM starts
"""


def counting_answers(log: DataFrame) -> DataFrame:
    """One successful answer per payment and moment: the highest model version's, then the highest verdict."""
    best = F.max(F.struct("model_version", "predicted")).alias("best")
    found = log.where("predicted IS NOT NULL").groupBy("trans_num", "scored_at").agg(best)
    return found.select("trans_num", "scored_at", "best.*")


def answers(folder: str) -> MergedTable:
    """The answers behind a history; ``add`` takes batches of the scoring log, in any order and repeatedly."""
    return MergedTable(folder, ANSWER_SCHEMA, counting_answers)


def verdict_periods(counted: DataFrame) -> DataFrame:
    """``(trans_num, valid_from, valid_to, model_version, predicted)`` from the answers that count.

    A payment has exactly one verdict at any moment from its first answer on; the last period is open.
    """
    payment = Window.partitionBy("trans_num").orderBy("scored_at")
    verdict = F.struct("model_version", "predicted")
    starts = counted.withColumn("before", F.lag(verdict).over(payment)).where(~F.col("before").eqNullSafe(verdict))
    return starts.select(
        "trans_num",
        F.col("scored_at").alias("valid_from"),
        F.lead("scored_at").over(payment).alias("valid_to"),
        "model_version",
        "predicted",
    )
