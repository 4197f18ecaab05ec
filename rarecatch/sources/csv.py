"""Transaction CSV: parsing landed files under the fixed raw schema, and CSV export.

Parsing runs on Spark's own CSV tokenizer (``from_csv``) over the lines of each file,
so quoting follows the usual rules (double quotes enclose fields; a doubled quote
inside is one quote). Each source keeps its own header, so columns are matched by
name. Cells are typed with guarded ``try_cast``: a cell that fails its type sends its
row to quarantine instead of stopping the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecatch.schema import RAW_TXN_SCHEMA
from rarecatch.session import cut_lineage, read_table, work_dir
from rarecatch.sources.landing import archive_members, current_objects, is_archive
from rarecatch.sources.versions import current_path, write_version

NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "None")

_INTEGER = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

CSV_OPTIONS = {"quote": '"', "escape": '"'}

#: Sources larger than this are parsed in slices by several tasks.
SLICE_BYTES = 32 * 1024 * 1024

PARSED_SCHEMA = T.StructType([T.StructField("source", T.StringType()), *RAW_TXN_SCHEMA.fields])

REJECTED_SOURCE_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("missing", T.ArrayType(T.StringType()))]
)


def _typed(cell: Column, dtype: T.DataType) -> Column:
    """``cell`` as ``dtype``; null when it does not match the type's text form."""
    if isinstance(dtype, T.StringType):
        return cell
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        pattern = _INTEGER
    elif isinstance(dtype, T.DoubleType):
        pattern = _DOUBLE
    elif isinstance(dtype, T.TimestampNTZType):
        pattern = _TIMESTAMP
    elif isinstance(dtype, T.DateType):
        pattern = _DATE
    else:
        raise TypeError(f"no text rule for {dtype}")
    return F.when(cell.rlike(pattern), cell.try_cast(dtype))


def csv_sources(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sources, rejections)``: path, name and content of every CSV, plain or in an archive, and what could not be read."""
    plain = files.where(~is_archive() & F.lower("path").endswith(".csv")).select(
        "path", F.col("path").alias("source"), "content"
    )
    members, rejected = archive_members(files)
    inner = members.where(F.lower("member").endswith(".csv")).select(
        F.col("archive").alias("path"), F.concat("archive", F.lit("!"), "member").alias("source"), "content"
    )
    return plain.unionByName(inner), rejected


def landed_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``(source, content)`` of every CSV in the raw zone, named as when read from the landed files."""
    objects = current_objects(spark, raw_dir).where(F.lower("object_name").endswith(".csv"))
    return objects.select(F.concat_ws("!", "source_path", "member").alias("source"), "content")


def line_slices(sources: DataFrame, slice_bytes: int) -> DataFrame:
    """Every source's lines cut into runs of about ``slice_bytes``, with the place of the first line of each.

    ``sources`` has the columns ``_lines``, an array, and ``_bytes``, the size of the whole.
    """
    pieces = F.greatest(F.ceil(F.col("_bytes") / slice_bytes), F.lit(1)).cast("int")
    per_piece = F.ceil(F.size("_lines") / pieces).cast("int")
    cut = lambda i: F.struct((i * per_piece).alias("first"), F.slice("_lines", i * per_piece + 1, per_piece).alias("lines"))
    others = [c for c in sources.columns if c not in ("_lines", "_bytes")]
    return sources.select(*others, F.explode(F.transform(F.sequence(F.lit(0), pieces - 1), cut)).alias("_slice"))


def parse_transactions(
    sources: DataFrame, width: int | None = None, slice_bytes: int = SLICE_BYTES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, bad_rows, rejected_sources) parsed from (source, content) pairs.

    ``width`` is the most fields a line may have; by default one more than the widest header. A source
    whose header lacks any output column is rejected whole; its first, blank header name
    is the row index. If any source is larger than ``slice_bytes``, all are cut at line ends into
    slices of about that size, which are spread over the tasks; otherwise no content is moved.
    """
    # Bytes are taken as UTF-8 text as they are; no re-encoding happens.
    text = F.col("content").cast("string")
    split = sources.select(
        "source",
        F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "").alias("_header"),
        F.split(text, "\n").alias("_lines"),
        F.length("content").cast("long").alias("_bytes"),
    )
    widest, largest, total = split.agg(F.max(F.size(F.split("_header", ","))), F.max("_bytes"), F.sum("_bytes")).first()
    width = width or (widest or 1) + 1
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    # Parsing sits inside a generator so that it runs once per row: projections that
    # reference the parsed struct many times are not allowed to repeat the parse.
    headed = split.select(
        "source", F.explode(F.array(F.from_csv("_header", schema, CSV_OPTIONS))).alias("_h"), "_lines", "_bytes"
    )
    header = F.transform(F.array(*[F.col(f"_h._c{i}") for i in range(width)]), lambda x: F.coalesce(x, F.lit("")))
    named = headed.select("source", header.alias("_names"), "_lines", "_bytes")
    wanted = [f.name for f in RAW_TXN_SCHEMA.fields if f.name != "row_index"]
    missing = F.filter(F.array(*[F.lit(n) for n in wanted]), lambda n: ~F.array_contains("_names", n))
    missing = F.when(F.col("_names")[0] == "", missing).otherwise(
        F.concat(F.array(F.lit("row_index")), missing)
    )
    named = named.withColumn("_missing", missing)
    # Judged by the header alone, so that a source without data lines is reported too.
    rejected = named.where(F.size("_missing") > 0).select("source", F.col("_missing").alias("missing"))
    slices = line_slices(named.where(F.size("_missing") == 0).drop("_missing"), slice_bytes)
    if (largest or 0) > slice_bytes:
        slices = slices.repartition(math.ceil(total / slice_bytes))
    accepted = (
        slices.select("source", "_names", "_slice.first", F.posexplode("_slice.lines").alias("_at", "_line"))
        .select("source", "_names", (F.col("first") + F.col("_at")).alias("_pos"), "_line")
        .withColumn("_line", F.regexp_replace("_line", "\r$", ""))
        .where((F.col("_pos") > 0) & (F.col("_line") != ""))
    )

    cells = F.explode(F.array(F.from_csv("_line", schema, CSV_OPTIONS)))
    parsed = accepted.select("source", "_pos", "_names", "_line", cells.alias("_v"))
    values = F.array(*[F.col(f"_v._c{i}") for i in range(width)])
    parsed = parsed.withColumn("_vals", values)
    out, bad = [], []
    for f in RAW_TXN_SCHEMA.fields:
        pos = F.lit(1) if f.name == "row_index" else F.array_position("_names", f.name)
        raw = F.element_at("_vals", pos.cast("int"))
        cell = F.when(~raw.isin(*NULL_TOKENS), raw)
        typed = _typed(cell, f.dataType)
        out.append(typed.alias(f.name))
        bad.append(F.when(cell.isNotNull() & typed.isNull(), F.lit(f.name)))
    # A cell beyond the header's last name means that the line's cells may be shifted.
    last = F.size(F.split(F.regexp_replace(F.array_join("_names", ","), ",+$", ""), ","))
    beyond = F.exists(F.slice("_vals", last + 1, width), lambda x: F.coalesce(x, F.lit("")) != "")
    bad.append(F.when(beyond, F.lit("extra cells")))
    typed_rows = parsed.select(
        "source", "_pos", "_line", *out, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("_bad")
    )
    # Parsed once: accepted rows, bad rows and rejections all read the stored result.
    typed_rows = cut_lineage(typed_rows)
    rejected = cut_lineage(rejected)
    rows = typed_rows.where(F.size("_bad") == 0).select(*[f.name for f in PARSED_SCHEMA.fields])
    bad_rows = typed_rows.where(F.size("_bad") > 0).select(
        "source", F.col("_pos").alias("line_number"), F.col("_bad").alias("bad_columns"), F.col("_line").alias("line")
    )
    return rows, bad_rows, rejected


def read_raw_transactions(files: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Typed transactions of every landed CSV; bad rows and rejected sources are quarantined."""
    return read_sources(csv_sources(files)[0], quarantine_dir)


def read_sources(sources: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Typed transactions of ``(source, content)`` pairs; bad rows and rejected sources are quarantined."""
    rows, bad, rejected = parse_transactions(sources)
    if quarantine_dir is not None:
        bad.write.mode("append").parquet(f"{quarantine_dir}/bad_rows")
        rejected.write.mode("append").parquet(f"{quarantine_dir}/rejected_sources")
    return rows


def write_csv(df: DataFrame, folder: str) -> str:
    """Make ``df`` the current content of ``folder`` as UTF-8 CSV: header, doubled quotes.

    The rows go to a new version folder; earlier versions are kept but no longer read.
    Returns the version's path.
    """

    def write(path: str) -> None:
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )

    return write_version(df.sparkSession, folder, write)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the current CSV version of ``folder`` with an explicit schema."""
    path = current_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no CSV written to {folder}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_raw_transactions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landed_files")
    return read_raw_transactions(files, work_dir(spark, "parse_quarantine"))


def export_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write card_txns as CSV twice into one folder, then read it back."""
    txns = read_table(spark, tables_dir, "card_txns")
    path = work_dir(spark, "export_csv")
    write_csv(txns, path)
    write_csv(txns, path)
    return read_csv(spark, path, RAW_TXN_SCHEMA)
