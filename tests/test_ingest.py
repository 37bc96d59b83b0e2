"""Archive ingestion checked against a brute-force unzip-and-parse of the same archives."""

from __future__ import annotations

import csv
import io
import posixpath
import tempfile
import zipfile
from pathlib import Path

import duckdb
import pytest

from tests.conftest import assert_same_rows, spark_rows
from velolake.operators import cleaning
from velolake.plans import ingest
from velolake.sources.archives import LineCounter, landing_location, tree_location
from velolake.sources.tables import TRIP_COLUMNS


def _archives(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT path, content FROM '{folder}/trip_archives.parquet'").fetchall()


def _members(folder):
    for path, content in _archives(folder):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir():
                    yield path, info.filename, zf.read(info)


def _is_csv(name):
    return name.endswith(".csv") and "__MACOSX" not in name


def _parsed(folder):
    rows = []
    for path, name, data in _members(folder):
        if not _is_csv(name):
            continue
        lines = [ln for ln in data.decode("utf-8").split("\n")]
        header = next(csv.reader([lines[0].rstrip("\r")]))
        body = [ln.rstrip("\r") for ln in lines[1:] if ln.rstrip("\r") != ""]
        for fields in csv.reader(body):
            rec = dict(zip(header, fields))
            rows.append(
                tuple([f"{path}/{name}"] + [(rec.get(c) or None) for c in TRIP_COLUMNS])
            )
    return rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    import os

    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def test_tree_extract_writes_every_member(spark, folder):
    out = tempfile.mkdtemp(prefix="tree-")
    got = spark_rows(ingest.archive_tree_extract(spark, folder, out_dir=out))
    expected = [(tree_location(p, n), len(d)) for p, n, d in _members(folder)]
    assert_same_rows(got, expected)
    for p, n, d in _members(folder):
        assert (Path(out) / "files" / tree_location(p, n)).read_bytes() == d


def test_landing_manifest(spark, folder):
    out = tempfile.mkdtemp(prefix="landing-")
    got = spark_rows(ingest.archive_landing(spark, folder, out_dir=out))
    expected = []
    for p, n, d in _members(folder):
        if _is_csv(n):
            lines = d.split(b"\n")[1:]
            data_rows = sum(1 for ln in lines if ln not in (b"", b"\r"))
            expected.append((landing_location(p, n), p, n, len(d), data_rows))
    assert_same_rows(got, expected)
    for key, *_ in expected:
        assert (Path(out) / "files" / key).exists()
        assert posixpath.basename(key).endswith(".csv")


def test_header_listing(spark, folder):
    got = spark_rows(ingest.csv_header_listing(spark, folder))
    expected = []
    for p, n, d in _members(folder):
        if _is_csv(n):
            header = d.split(b"\n", 1)[0].decode().rstrip("\r").split(",")
            expected += [(f"{p}/{n}", i + 1, c) for i, c in enumerate(header)]
    assert_same_rows(got, expected)


def test_union_by_name_matches_python_csv(spark, folder):
    got = spark_rows(ingest.csv_union_by_name(spark, folder))
    assert_same_rows(got, _parsed(folder))


def test_archive_ingest_equals_cleaning_the_parsed_rows(spark, folder):
    got = spark_rows(ingest.archive_trip_ingest(spark, folder))
    schema = ", ".join(f"{c} string" for c in ["source_file"] + TRIP_COLUMNS)
    raw = spark.createDataFrame(_parsed(folder), schema)
    from pyspark.sql import functions as F

    raw = raw.withColumn(
        "source_month",
        F.regexp_extract(F.substring_index(F.substring_index("source_file", ".zip/", 1), "/", -1), r"(\d{6})", 1),
    )
    expected = spark_rows(cleaning.clean_trips(raw))
    assert_same_rows(got, expected)


def test_ids_keep_their_text(spark, folder):
    ids = {r[0] for r in ingest.csv_union_by_name(spark, folder).select("start_station_id").collect()}
    assert any(i and i.endswith("0") and "." in i for i in ids)


@pytest.mark.parametrize(
    "data",
    [b"", b"a\n", b"a\n\nb", b"a\r\n\r\nb\r\n", b"\n\n\n", b"x\r", b"a\nb\n\n"],
)
def test_line_counter(data):
    for step in (1, 2, 5, 64):
        c = LineCounter()
        for i in range(0, len(data), step):
            c.feed(data[i : i + step])
        expected = sum(1 for ln in data.split(b"\n") if ln not in (b"", b"\r"))
        assert c.close() == expected
