"""Streaming jobs over folders of Parquet files that keep receiving new files.

Every job reads with an explicit schema and keeps its progress in a checkpoint
folder, so it can be stopped and restarted at any point: file sinks commit each
micro-batch exactly once, and table outputs written per batch id replace their own
earlier attempt. ``available_now=True`` processes what is there and stops, which is
how scheduled runs and tests drive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rarecatch.operators.scoring import check_requests, score_transactions, score_validated_requests
from rarecatch.operators.verdicts import first_rows
from rarecatch.schema import RAW_TXN_SCHEMA, REQUEST_SCHEMA, SERVED_SCHEMA
from rarecatch.session import stored
from rarecatch.sources.partials import merge_partials, read_partials, write_partial
from rarecatch.sources.registry import ModelBundle
from rarecatch.sources.versions import current_path, write_version

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so deduplication state can grow past memory.

    Set it before a query's first run; a checkpoint keeps the provider it started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: Stored batches of answers are merged into one when there are this many.
MERGE_ANSWERS_AT = 100


def read_answers(spark: SparkSession, sink: str, skip: str | None = None) -> DataFrame:
    """Every stored answer, one per request id; ``skip`` names a batch to leave out."""
    return read_partials(spark, sink, ANSWER_SCHEMA, skip)


def unanswered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The first received row of each request id that has no answer yet.

    Only answers within the range of the ids asked for are read, so that where ids rise with time,
    files of older answers are skipped by their statistics. A null id is an id like any other.
    """
    others = [c for c in requests.columns if c != "request_id"]
    first = requests.groupBy("request_id").agg(F.min(F.struct(*others)).alias("first")).select("request_id", "first.*")
    low, high = requests.agg(F.min("request_id"), F.max("request_id")).first()
    known = answers.where(F.col("request_id").between(low, high) | F.col("request_id").isNull())
    known = known.select(F.col("request_id").alias("known_id"))
    return first.join(known, F.col("request_id").eqNullSafe(F.col("known_id")), "left_anti").select(*requests.columns)


def answer_requests(requests: DataFrame, batch: str, bundle: ModelBundle, sink: str, quarantine: str) -> None:
    """Score one batch of requests and store the answers under the batch's name.

    Requests that another batch has answered are left out. The same batch stored again
    replaces its earlier attempt, also one that stopped halfway.
    """
    spark = requests.sparkSession
    merge_partials(spark, sink, ANSWER_SCHEMA, skip=batch, least=MERGE_ANSWERS_AT)
    checked = check_requests(unanswered(requests, read_answers(spark, sink, skip=batch))).persist()
    write_partial(checked.where(F.col("reason").isNotNull()), quarantine, batch)
    write_partial(score_validated_requests(checked, bundle).select(*ANSWER_SCHEMA.fieldNames()), sink, batch)
    checked.unpersist()


def read_invalid_requests(spark: SparkSession, quarantine: str) -> DataFrame:
    """Requests that broke a rule, with the first rule they broke."""
    schema = check_requests(spark.createDataFrame([], REQUEST_SCHEMA)).schema
    return read_partials(spark, quarantine, schema)


def score_request_stream(
    spark: SparkSession,
    source: str,
    bundle: ModelBundle,
    sink: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Score requests as they arrive; retries of a request id give no second row, however late they come.

    The stream keeps no state of its own: whether an id has been answered is looked up in the stored
    answers. ``read_answers`` reads these (invalid requests included, with null verdict and a
    reason), ``read_invalid_requests`` the invalid ones. One stream at a time writes to a sink.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        answer_requests(batch, f"{checkpoint} {batch_id}", bundle, sink, quarantine)

    requests = _source(spark, source, REQUEST_SCHEMA, max_files)
    return _start(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish), available_now)


def score_transaction_stream(
    spark: SparkSession,
    source: str,
    bundle: ModelBundle,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Score transactions as they arrive (repeats kept), tagged with the model version."""
    txns = _source(spark, source, RAW_TXN_SCHEMA, max_files)
    keep = ["row_index", "trans_num"]
    scored = score_transactions(txns, bundle, keep).select(
        *keep, F.lit(bundle.version).cast("long").alias("model_version"), "predicted"
    )
    return _start(
        scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink),
        available_now,
    )


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def served_metrics_stream(
    spark: SparkSession,
    source: str,
    txns: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running confusion counts per model version of served answers joined to labels.

    Identical retried rows count once (deduplication state in the checkpoint); the
    aggregate's full result replaces ``table`` after each micro-batch.
    """
    served = _source(spark, source, SERVED_SCHEMA, max_files)
    # Stored before the stream starts, so that no micro-batch aggregates the payments again.
    actuals = stored(first_rows(txns, ["is_fraud"]).withColumnRenamed("is_fraud", "actual"), "actuals")
    answers = served.dropDuplicates().where(F.col("predicted").isNotNull())
    counts = answers.join(actuals, "trans_num").groupBy("model_version", "actual", "predicted").agg(
        F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The full counts after this micro-batch become the table's newest version.
        rows = batch.select(*[f.name for f in COUNTS_SCHEMA.fields])
        write_version(batch.sparkSession, table, lambda p: rows.write.mode("errorifexists").parquet(p), str(batch_id))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(writer, available_now)


def read_served_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The counts after the newest completed micro-batch."""
    path = current_path(spark, table)
    if path is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


FLAGGED_SCHEMA = T.StructType(
    [
        T.StructField("trans_num", T.StringType()),
        T.StructField("first_flagged_at", T.TimestampType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("cc_num", T.LongType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    ]
)


def _earliest_flag(df: DataFrame) -> DataFrame:
    first = F.min(F.struct("first_flagged_at", (-F.col("model_version")).alias("_neg"))).alias("_f")
    details = [c for c in FLAGGED_SCHEMA.fieldNames() if c not in ("trans_num", "first_flagged_at", "model_version")]
    return df.groupBy("trans_num").agg(first, *[F.first(c).alias(c) for c in details]).select(
        "trans_num",
        F.col("_f.first_flagged_at").alias("first_flagged_at"),
        (-F.col("_f._neg")).alias("model_version"),
        *details,
    )


def flagged_payments_stream(
    spark: SparkSession,
    source: str,
    txns: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Each held-out payment once, from the first time the service flags it as fraud.

    A micro-batch stores, per payment it flags, its earliest flag; the table's reader
    keeps the earliest over all batches. Batches are written under their id, so a
    replayed batch replaces itself and a restart never adds a payment twice.
    """
    served = _source(spark, source, SERVED_SCHEMA, max_files)
    details = first_rows(txns, ["cc_num", "merchant", "category", "amt", "trans_date_trans_time"])
    details = stored(details, "payment_details")  # once, not in every micro-batch
    flags = served.where(F.col("predicted") == 1).select(
        "trans_num", F.col("scored_at").alias("first_flagged_at"), "model_version"
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        enriched = batch.join(details, "trans_num")
        write_partial(_earliest_flag(enriched).select(*FLAGGED_SCHEMA.fieldNames()), table, batch_id)

    writer = flags.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(writer, available_now)


def read_flagged_payments(spark: SparkSession, table: str) -> DataFrame:
    """One row per flagged payment: its earliest flag over every stored batch."""
    return _earliest_flag(read_partials(spark, table, FLAGGED_SCHEMA)).select(*FLAGGED_SCHEMA.fieldNames())
