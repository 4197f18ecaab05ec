"""Landing, archive expansion, CSV parsing and CSV export, checked against plain Python."""

from __future__ import annotations

import csv as pycsv
import io
import math
import warnings
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rarecatch.schema import RAW_TXN_SCHEMA
from rarecatch.sources import csv, landing


def _files(tables):
    return duckdb.sql(f"SELECT path, content FROM '{tables}/landed_files.parquet'").fetchall()


def _expected_members(tables):
    out = {}
    for path, content in _files(tables):
        if not path.lower().endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            items = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        for name, data in items:
            if name.startswith("/") or ".." in name.split("/"):
                continue
            out[(path, name)] = data
    return out


def test_archive_members_match_zipfile(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        got = landing.archive_extract_from_tables(spark, tables).collect()
        assert {(r.archive, r.member): bytes(r.content) for r in got} == _expected_members(tables)
        assert all(r.size == len(r.content) for r in got)


def test_rejections_have_reasons(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    _, rejected = landing.archive_members(files)
    reasons = {(r.source_path, r.member): r.reason for r in rejected.collect()}
    assert any(m is None and "unreadable" in why for (_, m), why in reasons.items())
    assert any(m is not None and m.startswith("../") for (_, m) in reasons)


def test_landing_twice_changes_nothing(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    landing.land_raw_files(files, f"{scratch}/raw", f"{scratch}/q")
    first = sorted((r.object_name, r.source_path, r.size, bytes(r.content)) for r in landing.read_raw_zone(spark, f"{scratch}/raw").collect())
    landing.land_raw_files(files, f"{scratch}/raw", f"{scratch}/q")
    second = sorted((r.object_name, r.source_path, r.size, bytes(r.content)) for r in landing.read_raw_zone(spark, f"{scratch}/raw").collect())
    assert first == second
    names = [o[0] for o in first]
    assert len(names) == len(set(names))
    plain = {p: c for p, c in _files(sf001) if not p.lower().endswith(".zip")}
    for name, src, size, content in first:
        if name in plain:
            assert content == plain[name] and size == len(content)


def test_incremental_landing_resumes(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    whole = f"{scratch}/whole"
    landing.land_raw_files(files, whole, f"{scratch}/wq")
    want = sorted((r.object_name, bytes(r.content)) for r in landing.read_raw_zone(spark, whole).collect())
    times = sorted(r[0] for r in files.select("modification_time").collect())
    cut = times[len(times) // 2]
    inc = f"{scratch}/inc"
    args = (f"{inc}/raw", f"{inc}/q", f"{inc}/manifest")
    landing.land_new_files(files.where(F.col("modification_time") <= cut), *args)
    # A stopped run: objects of a later file written, its manifest entry not.
    later = files.where(F.col("modification_time") > cut).limit(1)
    landing.write_objects(later, f"{inc}/raw")
    landing.land_new_files(files, *args)
    assert landing.land_new_files(files, *args) == 0
    got = sorted((r.object_name, bytes(r.content)) for r in landing.read_raw_zone(spark, f"{inc}/raw").collect())
    assert got == want
    manifest = landing.read_manifest(spark, f"{inc}/manifest").collect()
    assert len(manifest) == len({r.path for r in manifest}) == files.count()


def _py_parse(tables):
    """Reference parse with Python's csv module, following the same rules."""
    sources = []
    for path, content in _files(tables):
        if path.lower().endswith(".zip"):
            continue
        if path.lower().endswith(".csv"):
            sources.append((path, content))
    for (archive, member), data in _expected_members(tables).items():
        if member.lower().endswith(".csv"):
            sources.append((f"{archive}!{member}", data))
    nulls = {"", "NA", "N/A", "NaN", "nan", "null", "None"}
    rows = []
    for source, content in sources:
        lines = [l[:-1] if l.endswith("\r") else l for l in content.decode("utf-8").split("\n")]
        header = next(pycsv.reader([lines[0]]))
        need = [f.name for f in RAW_TXN_SCHEMA.fields if f.name != "row_index"]
        if header[0] != "" or any(n not in header for n in need):
            continue
        for line in lines[1:]:
            if not line:
                continue
            cells = next(pycsv.reader([line]))
            row = {"source": source}
            for f in RAW_TXN_SCHEMA.fields:
                i = 0 if f.name == "row_index" else header.index(f.name)
                v = cells[i] if i < len(cells) else None
                row[f.name] = None if v in nulls else v
            rows.append(row)
    return rows


def test_parse_matches_python_csv(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        want = _py_parse(tables)
        got = csv.read_raw_transactions_from_tables(spark, tables).collect()
        assert len(got) == len(want)
        key = lambda r: (r["source"], int(r["row_index"]))
        got_by = {key(r.asDict()): r for r in got}
        for w in want:
            g = got_by[key(w)]
            assert g["merchant"] == w["merchant"] and g["trans_num"] == w["trans_num"]
            assert (g["zip"], g["is_fraud"]) == (None if w["zip"] is None else int(w["zip"]), int(w["is_fraud"]))
            if w["amt"] is None:
                assert g["amt"] is None
            else:
                assert math.isclose(g["amt"], float(w["amt"]))


def test_parse_edge_cases(spark):
    text = (
        ',trans_date_trans_time,cc_num,merchant,category,amt,first,last,gender,street,city,state,zip,lat,long,'
        'city_pop,job,dob,trans_num,unix_time,merch_lat,merch_long,is_fraud\r\n'
        '7,2025-01-01 00:00:01,1,"x, ""y""",home,NA,a,b,F,s,c,st,01234,1.5,2.5,10,j,1990-01-02,t1,5,1.0,2.0,0\r\n'
        '8,2025-01-01 00:00:02,1,m,home,abc,a,b,F,s,c,st,1,1.5,2.5,10,j,1990-01-02,t2,5,1.0,2.0,0\n'
    ).encode()
    # made-up file content for the test
    src = spark.createDataFrame([("a.csv", bytearray(text))], "source string, content binary")
    rows, bad, rejected = csv.parse_transactions(src)
    r = rows.first()
    assert (r.row_index, r.merchant, r.amt, r.zip) == (7, 'x, "y"', None, 1234)
    assert [b.bad_columns for b in bad.collect()] == [["amt"]]
    assert rejected.count() == 0


def test_export_round_trip(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        back = csv.export_csv_from_tables(spark, tables)
        src = spark.read.parquet(f"{tables}/card_txns.parquet")
        norm = [
            F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if t == "double"
            else F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string"
            else F.col(c)
            for c, t in src.dtypes
        ]
        a, b = src.select(*norm), back.select(*norm)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _damaged_archives(method):
    """Archives broken on purpose: flipped bytes, a cut end, and an encryption flag."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as z:
        z.writestr("a.csv", "some,text\n" * 500)
        size = z.getinfo("a.csv").compress_size
    good = buffer.getvalue()
    start = 30 + len("a.csv")
    flipped = [good[:i] + bytes([good[i] ^ 0xFF]) + good[i + 1 :] for i in range(start, start + size)]
    locked = bytearray(good)
    for mark, offset in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        locked[locked.index(mark) + offset] |= 1
    return [*flipped, good[:-30], bytes(locked), b""]


@pytest.mark.parametrize("method,unused", [(zipfile.ZIP_DEFLATED, 1), (zipfile.ZIP_BZIP2, 1), (zipfile.ZIP_LZMA, 8)])
def test_no_damaged_archive_stops_the_job(spark, method, unused):
    broken = _damaged_archives(method)
    files = spark.createDataFrame([(f"{i}.zip", bytearray(b)) for i, b in enumerate(broken)], "path string, content binary")
    members, rejected = landing.archive_members(files)
    # Some bytes hold no data or bits without use; archives damaged there still read whole.
    whole = {r.archive for r in members.collect() if bytes(r.content) == b"some,text\n" * 500}
    assert members.count() == len(whole) <= unused
    assert {r.source_path for r in rejected.collect()} | whole == {f"{i}.zip" for i in range(len(broken))}


def test_members_that_share_a_name(spark, scratch):
    # an archive made up for the test
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as z:
        warnings.simplefilter("ignore")
        for text in ("first", "second", "last"):
            z.writestr("a.csv", text)
    rows = [("x.zip", bytearray(buffer.getvalue())), ("x/a.csv", bytearray(b"plain"))]
    files = spark.createDataFrame(rows, "path string, content binary")
    assert [bytes(r.content) for r in landing.archive_members(files)[0].collect()] == [b"last"]
    for _ in range(2):
        landing.land_raw_files(files, f"{scratch}/raw", f"{scratch}/q")
        assert [(r.object_name, bytes(r.content)) for r in landing.read_raw_zone(spark, f"{scratch}/raw").collect()] == [("x/a.csv", b"plain")]


def test_landing_moves_no_contents(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    assert "Exchange" not in landing.raw_objects(files)._jdf.queryExecution().toString()
    for _ in range(2):
        landing.land_raw_files(files, f"{scratch}/raw", f"{scratch}/q")
    rejected = landing.quarantine(f"{scratch}/q").read(spark)
    assert rejected.count() == rejected.distinct().count() == landing.archive_members(files)[1].distinct().count()


def test_bad_header_without_rows_and_lines_with_extra_cells(spark):
    names = ["" if f.name == "row_index" else f.name for f in RAW_TXN_SCHEMA.fields]
    header = ",".join(sorted(names, key=bool))
    cells = ",".join("" for _ in names)
    rows = [
        ("no_rows.csv", ",amt,is_fraud\n"),
        ("good.csv", f"{header}\n{cells}\n{cells},shifted\n{cells},,\n"),
        ("wide.csv", f"{header},note\n{cells},fine\n"),
    ]
    files = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in rows], "source string, content binary")
    parsed, bad, rejected = csv.parse_transactions(files)
    assert [r.source for r in rejected.collect()] == ["no_rows.csv"]
    assert [(r.source, r.line_number, r.bad_columns) for r in bad.collect()] == [("good.csv", 2, ["extra cells"])]
    assert sorted(r.source for r in parsed.collect()) == ["good.csv", "good.csv", "wide.csv"]


def test_one_large_file_is_parsed_by_several_tasks(spark):
    names = ["" if f.name == "row_index" else f.name for f in RAW_TXN_SCHEMA.fields]
    header = ",".join(sorted(names, key=bool))
    blank = "," * (len(names) - 1)
    # a file made up for the test, with empty lines, both line ends and a shifted line
    lines = [f"{i}{blank}{',shifted' if i == 700 else ''}" + ("\r" if i % 3 else "") + ("\n" if i % 50 == 0 else "") for i in range(1000)]
    text = "\n".join([header, *lines, ""])
    files = [("large.csv", bytearray(text.encode())), ("small.csv", bytearray(f"{header}\n5{blank}".encode())), ("none.csv", bytearray())]
    sources = spark.createDataFrame(files, "source string, content binary").coalesce(1)
    whole, cut = (csv.parse_transactions(sources, slice_bytes=size) for size in (1 << 20, 2000))
    for a, b in zip(whole, cut):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert whole[0].count() == 1000
    tasks = [t[0].where("source = 'large.csv'").select(F.spark_partition_id()).distinct().count() for t in (whole, cut)]
    assert tasks[0] == 1 and tasks[1] > 5
