"""Token ids in compressed files: one shared dictionary, one frame per document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rarecatch.llm.common import crc32
from rarecatch.llm.tokens import encoder, tokenizer_path
from rarecatch.session import read_table, work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on so many documents, drawn by a hash of the key, ...
SAMPLE_DOCS = 600
#: ... leaving out texts of more bytes than this. Every document is written, whatever its size.
SAMPLE_TEXT_BYTES = 1 << 16
BLOCK = (
    "part int, block int, start long, n_tokens long, first_key long, last_key long, dictionary string, "
    "keys array<long>, sizes array<long>, ends array<long>, frames binary"
)


def _frames(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_ID, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A Zstandard dictionary trained on the serialized ids of a bounded sample of ``docs``.

    ``docs`` holds ``(key, text)``. Where there is too little to learn from, the dictionary is empty
    and the frames do without it.
    """

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, bounds in encoder(tokenizer).encode(batch.column(0), end_id):
                data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], ["ids"])

    drawn = docs.select("key").orderBy(F.xxhash64("key"), "key").limit(sample_docs).distinct()
    sample = docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).join(F.broadcast(drawn), "key").limit(sample_docs)
    data = [bytes(r["ids"]) for r in sample.select("text").mapInArrow(ids_of, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text and write its ids to a new folder ``path``, in ascending key order.

    ``path/dictionary`` holds the shared dictionary and its SHA-256. ``path/blocks`` holds rows of
    about a million ids: the hash of the dictionary, the documents' keys, sizes and the ends of
    their frames, and the frames. A frame is one document's ids as little-endian unsigned 32-bit
    integers, compressed by itself, so that a short document is read without its neighbours.
    Spark's own writer stores the blocks, so any file system and any lost task is fine.
    Null texts are empty; rows with equal keys are ordered by text; rows without a key come first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    dictionary = train_dictionary(rows, tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1, dict_data=_frames(dictionary)).compress
        part, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, ids, bounds in encoder(tokenizer).encode(batch.column(1), end_id):
                raw, at = memoryview(ids.astype("<u4").tobytes()), (bounds * 4).tolist()
                frames = [compress(raw[a:b]) for a, b in zip(at, at[1:])]
                keys = batch.column(0).slice(first, len(frames)).to_pylist()
                row = [part, block, start, len(ids), keys[0], keys[-1], digest, keys, np.diff(bounds).tolist()]
                row += [np.cumsum([len(f) for f in frames]).tolist(), b"".join(frames)]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
                block, start = block + 1, start + len(ids)

    names = [c.split()[0] for c in BLOCK.split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int32()] * 2 + [pa.int64()] * 4 + [pa.string(), longs, longs, longs, pa.binary()]
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    # The frames are compressed already.
    ordered.mapInArrow(run, BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, keys: tuple[int, int] | None = None) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of the documents written to ``path``.

    ``start`` counts the ids of all documents before this one. With ``keys`` (first and last), only
    blocks that can hold them are read, and only their own frames are decompressed.
    """
    known = {r["sha256"]: bytes(r["data"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    parts = parts.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    if keys:
        blocks = blocks.where((F.col("first_key") <= keys[1]) & (F.col("last_key") >= keys[0]))
    low, high = keys or (None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=_frames(d)).decompress for h, d in known.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, digest, own, sizes, ends, frames = (c[row] for c in batch.columns)
                sizes, ends = (x.values.to_numpy() for x in (sizes, ends))
                own, data, read = own.values, memoryview(frames.as_buffer()), readers[digest.as_py()]
                chosen = range(len(sizes))
                if low is not None:
                    chosen = [i for i in chosen if (k := own[i].as_py()) is not None and low <= k <= high]
                begins = np.concatenate([[0], ends[:-1]])
                ids = [read(data[begins[i] : ends[i]]) for i in chosen]
                starts = start.as_py() + np.cumsum(sizes) - sizes
                picked = pa.array(chosen, pa.int64())
                columns = [pa.repeat(part, len(ids)), own.take(picked), pa.array(starts).take(picked)]
                columns += [pa.array(sizes).take(picked), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "key", "start", "n_tokens", "ids"])

    stored = blocks.select("part", "start", "dictionary", "keys", "sizes", "ends", "frames")
    found = stored.mapInArrow(run, "part int, key long, start long, n_tokens long, ids binary")
    start = (F.col("start") + F.col("before")).alias("start")
    return found.join(F.broadcast(parts), "part").select("key", start, "n_tokens", "ids")


def token_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to files, and give place, size and checksum as read back."""
    path = work_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(TOKENIZER))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", crc32(F.col("ids")).alias("ids_crc32")
    )
