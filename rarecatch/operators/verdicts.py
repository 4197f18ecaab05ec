"""The scoring service's log, merged into one current verdict per payment.

Every report on served verdicts starts here. The merge is one hash aggregate keyed by
``trans_num`` whose buffer is a single struct per key, so it combines map-side and a
payment scored many times (or a hot key) never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.functions.encoding import verdict_label
from rarecatch.session import read_table
from rarecatch.sources.partials import read_partials, write_partial
from rarecatch.sources.versions import live_versions, log_rows, write_version

# Current verdict per payment: latest successful answer, ties to the higher model version.
LATEST_VERDICTS_SQL = """
WITH answers AS (
  SELECT trans_num, model_version, predicted, scored_at,
         row_number() OVER (PARTITION BY trans_num
                            ORDER BY scored_at DESC, model_version DESC, predicted DESC) AS rn,
         count(*) OVER (PARTITION BY trans_num) AS n_answers
  FROM served_predictions
  WHERE predicted IS NOT NULL)
SELECT trans_num, model_version, predicted, scored_at, n_answers
FROM answers WHERE rn = 1
"""

# Served answers for payments missing from the held-out table.
ORPHAN_PREDICTIONS_SQL = """
SELECT s.trans_num, s.model_version, s.predicted, s.scored_at
FROM served_predictions s
WHERE NOT EXISTS (SELECT 1 FROM card_txns_eval e WHERE e.trans_num = s.trans_num)
"""

# Held-out payments without any successful answer, described by their first row.
UNSCORED_PAYMENTS_SQL = """
WITH first_rows AS (
  SELECT trans_num, trans_date_trans_time, cc_num, amt, is_fraud,
         row_number() OVER (PARTITION BY trans_num ORDER BY row_index) AS rn
  FROM card_txns_eval)
SELECT trans_num, trans_date_trans_time, cc_num, amt, is_fraud
FROM first_rows f
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM served_predictions s
                  WHERE s.trans_num = f.trans_num AND s.predicted IS NOT NULL)
"""

_VERDICT_CTE = """
WITH verdicts AS (
  SELECT trans_num, model_version, predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num
                                 ORDER BY scored_at DESC, model_version DESC, predicted DESC) AS rn
    FROM served_predictions WHERE predicted IS NOT NULL) WHERE rn = 1)
"""

# Raw held-out rows beside their actual label and served verdict.
ATTACH_PREDICTIONS_SQL = (
    _VERDICT_CTE
    + """
SELECT e.row_index, e.trans_num, e.trans_date_trans_time, e.cc_num, e.category, e.amt, e.gender,
       e.is_fraud AS actual, v.predicted, v.model_version,
       CASE WHEN v.predicted = 1 THEN 'Fraud' ELSE 'Not Fraud' END AS predicted_label
FROM card_txns_eval e LEFT JOIN verdicts v ON e.trans_num = v.trans_num
"""
)

# Held-out rows whose current verdict is fraud.
FLAGGED_TRANSACTIONS_SQL = (
    _VERDICT_CTE
    + """
SELECT e.row_index, e.trans_num, e.trans_date_trans_time, e.cc_num, e.merchant, e.category, e.amt,
       e.is_fraud AS actual, v.model_version
FROM card_txns_eval e JOIN verdicts v ON e.trans_num = v.trans_num
WHERE v.predicted = 1
"""
)


def latest_verdicts(served: DataFrame) -> DataFrame:
    """One row per payment with a successful answer: the latest one and the answer count."""
    best = F.max(F.struct("scored_at", "model_version", "predicted")).alias("best")
    return (
        served.where(F.col("predicted").isNotNull())
        .groupBy("trans_num")
        .agg(best, F.count(F.lit(1)).alias("n_answers"))
        .select(
            "trans_num",
            F.col("best.model_version").alias("model_version"),
            F.col("best.predicted").alias("predicted"),
            F.col("best.scored_at").alias("scored_at"),
            "n_answers",
        )
    )


VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("trans_num", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("n_answers", T.LongType()),
    ]
)


def merge_verdicts(partials: DataFrame) -> DataFrame:
    """Combine per-batch verdicts: the latest answer wins and answer counts add up."""
    best = F.max(F.struct("scored_at", "model_version", "predicted")).alias("best")
    return partials.groupBy("trans_num").agg(best, F.sum("n_answers").alias("n_answers")).select(
        "trans_num",
        F.col("best.model_version").alias("model_version"),
        F.col("best.predicted").alias("predicted"),
        F.col("best.scored_at").alias("scored_at"),
        F.col("n_answers").cast("long").alias("n_answers"),
    )


def read_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """The current verdicts of a verdict table."""
    return merge_verdicts(read_partials(spark, table, VERDICT_SCHEMA))


def upsert_verdicts(log_batch: DataFrame, table: str) -> DataFrame:
    """Fold one batch of the scoring log into the verdict table; returns the current verdicts.

    A batch is known by its content (the number of its rows and the sum of their hashes), so applying the
    same one again, at any later time, changes nothing.
    """
    spark = log_batch.sparkSession
    content = F.sum(F.xxhash64(*log_batch.columns).cast("decimal(38,0)"))
    batch = ":".join(str(v) for v in log_batch.agg(F.count(F.lit(1)), content).first())
    if batch not in {r["tag"] for r in log_rows(spark, table)}:
        write_partial(latest_verdicts(log_batch), table, batch)
    return read_verdicts(spark, table)


def compact_verdicts(spark: SparkSession, table: str) -> int:
    """Merge the stored batches of a verdict table into one; returns how many there were.

    Readers see the old batches or the merged one, which hold the same verdicts. Run one compaction at a time.
    """
    old = tuple(live_versions(spark, table))
    if len(old) > 1:
        merged = read_verdicts(spark, table)
        write_version(spark, table, merged.write.mode("errorifexists").parquet, tag=f"merged {old[-1]}", replaces=old)
    return len(old)


def scored_rows(txns: DataFrame, served: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Held-out rows (repeats kept) with ``actual``, ``predicted`` and ``model_version``.

    The verdict table has one row per payment, so this join never multiplies rows. Its
    size grows with the log, so the join strategy is left to adaptive execution, which
    broadcasts it only when its measured size is under the configured threshold.
    """
    verdicts = latest_verdicts(served).select("trans_num", "predicted", "model_version")
    how = "left" if keep_unscored else "inner"
    return txns.join(verdicts, "trans_num", how).withColumn("actual", F.col("is_fraud"))


def attach_predictions(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Raw, unscaled held-out rows beside their label and served verdict."""
    return scored_rows(txns, served, keep_unscored=True).select(
        "row_index",
        "trans_num",
        "trans_date_trans_time",
        "cc_num",
        "category",
        "amt",
        "gender",
        "actual",
        "predicted",
        "model_version",
        verdict_label().alias("predicted_label"),
    )


def flagged_transactions(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Held-out rows whose current verdict is fraud, for review."""
    return (
        scored_rows(txns, served)
        .where(F.col("predicted") == 1)
        .select(
            "row_index",
            "trans_num",
            "trans_date_trans_time",
            "cc_num",
            "merchant",
            "category",
            "amt",
            "actual",
            "model_version",
        )
    )


def first_rows(txns: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``trans_num``, ``columns`` from its row with the lowest ``row_index``."""
    pick = F.min(F.struct("row_index", *columns)).alias("first")
    return txns.groupBy("trans_num").agg(pick).select(
        "trans_num", *[F.col(f"first.{c}").alias(c) for c in columns]
    )


def unscored_payments(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Held-out payments that never received a successful verdict."""
    answered = served.where(F.col("predicted").isNotNull()).select("trans_num")
    firsts = first_rows(txns, ["trans_date_trans_time", "cc_num", "amt", "is_fraud"])
    return firsts.join(answered, "trans_num", "left_anti")


def orphan_predictions(txns: DataFrame, served: DataFrame) -> DataFrame:
    """Served answers (repeats kept) for payments missing from the held-out table."""
    known = txns.select("trans_num")
    return served.join(known, "trans_num", "left_anti").select(
        "trans_num", "model_version", "predicted", "scored_at"
    )


def _eval_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "card_txns_eval"), read_table(
        spark, tables_dir, "served_predictions"
    )


def latest_verdict_per_payment_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole scoring log into a fresh verdict table and return its verdicts."""
    from rarecatch.session import work_dir

    log = read_table(spark, tables_dir, "served_predictions")
    return upsert_verdicts(log, work_dir(spark, "verdicts"))


def attach_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_predictions(*_eval_tables(spark, tables_dir))


def flagged_transactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_transactions(*_eval_tables(spark, tables_dir))


def unscored_payments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unscored_payments(*_eval_tables(spark, tables_dir))


def orphan_predictions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_predictions(*_eval_tables(spark, tables_dir))
