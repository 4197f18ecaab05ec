"""Pack token ids into training sequences by power-of-two pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.llm.common import crc32
from rarecatch.llm.tokens import encoder, tokenizer_path
from rarecatch.session import read_table, work_dir

MAX_LENGTH = 1024
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
PACKED = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def piece_lengths(doc_tokens: np.ndarray, max_length: int = MAX_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all documents' pieces in order, and the document number of each.

    A document gives as many pieces of ``max_length`` (a power of two) as fit, and then one for
    each binary digit of what is left, longest first.
    """
    sizes = 1 << np.arange(max_length.bit_length() - 1, -1, -1)
    counts = (doc_tokens[:, None] // sizes) & 1
    counts[:, 0] = doc_tokens // max_length
    lengths = np.repeat(np.tile(sizes, len(doc_tokens)), counts.ravel())
    return lengths, np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))


def pack(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    max_length: int = MAX_LENGTH,
    remember: bool = True,
) -> DataFrame:
    """One row per piece: the document's key, where the piece starts in it, and its ids.

    Each piece is a sequence of its own whose length is a power of two, so no sequence crosses
    documents and none needs padding; a batch is drawn from sequences of one length.
    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. Every text ends with
    ``end_id``, so null and empty texts give one piece of one id. Repeated rows are packed each;
    an empty table gives no sequences. Nothing is shuffled: a task numbers its own sequences,
    with its partition in the upper bits. Python workers remember encoded words for their next tasks; without
    ``remember`` they forget them, which takes longer but leaves the memory to other work on the same executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, ids, bounds in encode(batch.column(1), end_id):
                sizes = np.diff(bounds)
                lengths, doc = piece_lengths(sizes, max_length)
                ends = np.cumsum(lengths)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), data])
                columns = [
                    batch.column(0).slice(first, len(sizes)).take(pa.array(doc)),
                    *map(pa.array, (ends - lengths - bounds[doc], lengths)),
                    tokens,
                    *map(pa.array, (sizes[doc], sequence + np.arange(len(lengths)), np.zeros(len(lengths), np.int64))),
                ]
                sequence += len(lengths)
                yield pa.RecordBatch.from_arrays(columns, ["key", *[c.split()[0] for c in PACKED.split(", ")]])
        if not remember:
            del encode
            encoder.cache_clear()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key long, {PACKED}").withColumnRenamed("key", key)


def write_sequences(packed: DataFrame, path: str) -> None:
    """Write the sequences to a new folder ``path``, one ``bucket=LENGTH`` subfolder per length."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def pack_by_length(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", remember: bool = True) -> DataFrame:
    """The sequences of ``pack``, stored in one bucket per length and read back.

    A filter on ``bucket`` reads the sequences of one length alone, to draw batches without padding from.
    """
    packed = pack(docs, tokenizer, key, text, remember=remember)
    path = work_dir(docs.sparkSession, "sequences")
    write_sequences(packed, path)
    return docs.sparkSession.read.schema(packed.schema.add("bucket", "long")).parquet(path)


def packed_digest(packed: DataFrame) -> DataFrame:
    """The sequences with a checksum in place of their ids."""
    columns = [crc32(F.col(c)).alias("ids_crc32") if c == "tokens" else F.col(c) for c in packed.columns]
    return packed.select(*columns)


def packed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into power-of-two sequences of at most 1,024 ids."""
    return packed_digest(pack_by_length(read_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER)))
