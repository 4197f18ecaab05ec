"""Remove passages that also occur earlier in the corpus, by merged Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rarecatch.llm.common import stored
from rarecatch.llm.suffixes import repeated_intervals, symbols
from rarecatch.session import read_table

LENGTH = 100
#: Bytes of text looked at together when anchors are chosen.
SLICE = 1 << 20
#: Bytes of one shard, whose suffixes are sorted, and of one task's shards, which are merged.
SHARD, MERGED = 1 << 16, 1 << 19
#: An anchor with more different pieces is too large for one task; its windows are compared by hash.
MOST_PIECES = 1 << 14
MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(anchor, begins)`` of every window of ``length`` bytes of ``data``.

    A window's anchor is the least hash of the short strings inside it, so equal windows have equal
    anchors. ``begins`` marks windows whose anchor stands at another place than that of the window before.
    """
    gram = 8 * min(max(length // 24, 1), 4)
    n = len(data) - gram + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    grams = np.zeros(n, np.uint64)
    for i in range(gram // 8):
        grams += words[8 * i : 8 * i + n] * np.uint64(MIX[i])
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(MIX[3])
    grams ^= grams >> np.uint64(29)
    least, seen, inside = grams, 1, length - gram + 1
    while seen < inside:
        step = min(seen, inside - seen)
        least, seen = np.minimum(least[: len(least) - step], least[step:]), seen + step
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    return least.view(np.int64), begins


def _pieces(length: int):
    """Cut texts into pieces, each the windows of one anchor: where it is, and hashes of anchor and bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            for at in range(0, len(data) - length + 1, SLICE):
                some = np.ascontiguousarray(data[at : at + SLICE + length - 1])
                anchor, begins = anchors(some, length)
                near = bounds[np.searchsorted(bounds, at, "right") - 1 : np.searchsorted(bounds, at + len(anchor)) + 1] - at
                stops = np.concatenate([near, near - length + 1])
                begins[stops[(stops >= 0) & (stops < len(begins))]] = True
                first = np.flatnonzero(begins)
                last = np.append(first[1:], len(begins))
                doc = np.searchsorted(bounds, at + first, "right") - 1
                whole = at + first + length <= bounds[doc + 1]
                first, last, doc = first[whole], last[whole], doc[whole]
                view, digest = memoryview(some), xxhash.xxh3_64_intdigest
                hashes = [digest(view[a:b]) for a, b in zip(first.tolist(), (last + length - 1).tolist())]
                columns = [
                    pa.array(anchor[first]),
                    pa.array(np.array(hashes, np.uint64).view(np.int64)),
                    batch.column("doc").take(pa.array(doc)),
                    batch.column("tie").take(pa.array(doc)),
                    pa.array((at + first - bounds[doc]).astype(np.int32)),
                    pa.array((last - first).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "doc", "tie", "start", "windows"])

    return run


def later_windows(pieces: list[np.ndarray], length: int) -> np.ndarray:
    """Places, in the joined pieces with a gap of one after each, of windows that also start further left."""
    lengths = np.array([len(p) for p in pieces])
    text = symbols(np.concatenate(pieces), lengths)
    ends = np.cumsum(lengths + 1)
    cuts = ends[np.flatnonzero(np.diff(ends // SHARD, append=ends[-1] // SHARD + 1))]
    suffixes, interval = repeated_intervals(np.split(text, cuts[:-1]), length)
    least = np.full(interval.max(initial=0) + 1, len(text))
    np.minimum.at(least, interval, suffixes)
    return np.sort(suffixes[suffixes > least[interval]])


def _merge(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc", "tie", "start")])
        pieces = [np.frombuffer(p, np.uint8) for p in table["bytes"].to_pylist()]
        later = later_windows(pieces, length)
        begin = later[np.diff(later, prepend=-2) > 1]
        last = later[np.diff(later, append=len(later) and later[-1] + 2) > 1]
        starts = np.cumsum([0, *[len(p) + 1 for p in pieces]])
        piece = np.searchsorted(starts, begin, "right") - 1
        shift = table["start"].to_numpy()[piece] - starts[piece]
        found = table.select(["doc", "tie"]).take(pa.array(piece))
        for name, place in (("begin", begin + shift), ("end", last + shift + length)):
            found = found.append_column(name, pa.array(place.astype(np.int32)))
        return found

    return run


def _windows(length: int):
    """Every window of a piece with its place and a 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tie, start, data in zip(*(batch.column(c).to_pylist() for c in ("doc", "tie", "start", "bytes"))):
                n = len(data) - length + 1
                hashes = [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(n)]
                columns = [pa.array(hashes), pa.array([doc] * n), pa.array([tie] * n), pa.array(range(start, start + n), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc", "tie", "begin"])

    return run


def _not_first(rows: DataFrame, by: list[str], place: str) -> tuple[DataFrame, DataFrame]:
    """``(firsts, others)``: the first row of each group by document and ``place``, and all the other rows."""
    at = F.struct("doc", "tie", place)
    firsts = rows.groupBy(*by).agg(F.min(at).alias("first"))
    return firsts, rows.join(firsts, by).where(at != F.col("first"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, tie, spans)``: the maximal spans ``(begin, end)`` of bytes in ``length``-byte strings that start earlier.

    ``texts`` holds ``(doc, tie, text)``; documents are ordered by ``doc`` and ``tie``. Each text is cut into
    pieces, one per anchor, and pieces whose anchor occurs once are done with. Equal pieces are collapsed: all but the
    first are repeated whole. Where an anchor has several different pieces, these are the strings whose transforms are
    merged, all pieces of an anchor in one task. Tasks are of bounded size, whatever the corpus.
    """
    cut = texts.mapInArrow(_pieces(length), "anchor long, piece long, doc long, tie long, start int, windows int")
    twice = stored(cut.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats_anchors")
    shared = stored(cut.join(twice, "anchor", "left_semi"), "repeats_shared")
    firsts = stored(
        shared.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "tie", "start")).alias("first"), F.max("windows").alias("windows")),
        "repeats_firsts",
    )
    at = F.struct("doc", "tie", "start")
    copies = shared.join(firsts.select("anchor", "piece", "first"), ["anchor", "piece"]).where(at != F.col("first"))
    spans = copies.select("doc", "tie", F.col("start").alias("begin"), F.expr(f"start + windows + {length - 1}").alias("end"))

    variants = firsts.groupBy("anchor").count().where("count > 1")
    places = firsts.join(variants, "anchor").select("anchor", "count", "windows", "first.*")
    data = F.col("text").cast("binary")
    pieces = stored(
        places.join(texts, ["doc", "tie"]).select(
            "anchor", "count", "doc", "tie", "start", F.substring(data, F.col("start") + 1, F.col("windows") + length - 1).alias("bytes")
        ),
        "repeats_pieces",
    )
    size = pieces.where(F.col("count") <= MOST_PIECES).agg(F.sum(F.length("bytes") + 1)).first()[0] or 0
    task = F.pmod(F.xxhash64("anchor"), F.lit(size // MERGED + 1)).alias("task")
    grouped = pieces.where(F.col("count") <= MOST_PIECES).select(task, "doc", "tie", "start", "bytes").groupBy("task")
    merged = grouped.applyInArrow(_merge(length), "doc long, tie long, begin int, end int")
    crowded = pieces.where(F.col("count") > MOST_PIECES).mapInArrow(_windows(length), "window binary, doc long, tie long, begin int")
    _, later = _not_first(crowded, ["window"], "begin")
    spans = spans.unionByName(merged).unionByName(later.select("doc", "tie", "begin", (F.col("begin") + length).alias("end")))

    document = W.partitionBy("doc", "tie").orderBy("begin", "end")
    reached = F.max("end").over(document.rowsBetween(W.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    runs = apart.withColumn("run", F.sum("apart").over(document)).groupBy("doc", "tie", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return runs.groupBy("doc", "tie").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist()):
            data, at, parts = text.as_buffer(), 0, []
            for span in spans:
                parts.append(data[at : span["begin"]])
                at = span["end"]
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.binary()), batch.column("spans")], ["key", "n_bytes", "kept", "spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(key, n_bytes, kept, spans)`` per row: the text's UTF-8 bytes without those that are repeated.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a row with a smaller
    key, or further left in the same text. Matches never cross rows, overlap as they like, and are judged on the
    input. ``spans`` lists what was removed as ``(begin, end)``, end exclusive. ``kept`` is binary, since a cut may split a character.

    A null text is empty, a null key comes first. Rows that share a key are ordered by a hash of their texts; if
    key and text are equal, they count as one row and all get its answer. Other columns are ignored. An empty table gives no rows.
    """
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    several = not docs.groupBy(number.alias("doc")).count().where("count > 1").isEmpty()
    tie = F.xxhash64(words) if several else F.lit(0).cast("long")
    texts = docs.select(F.col(key).alias("key"), number.alias("doc"), tie.alias("tie"), words.alias("text"))
    spans = stored(repeated_spans(texts.drop("key"), length), "repeats_spans")
    none = F.array().cast("array<struct<begin:int,end:int>>")
    found = texts.join(spans, ["doc", "tie"], "left").select(
        "key", F.octet_length("text").cast("long").alias("n_bytes"), "text", F.coalesce("spans", none).alias("spans")
    )
    kind = texts.schema["key"].dataType.simpleString()
    cut = found.mapInArrow(_cut, f"key {kind}, n_bytes long, kept binary, spans array<struct<begin:int,end:int>>")
    return cut.withColumnRenamed("key", key)


def unrepeated_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes seen earlier are gone."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
