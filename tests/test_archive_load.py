"""Unusual archive members, and the monthly load that starts from archives.  All archives are made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from tests.conftest import spark_rows
from velolake.plans import ingest, loads

HEADER = "ride_id,started_at,ended_at,start_station_id,member_casual"


def archive(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in members.items():
            file.writestr(name, text)
    return out.getvalue()


def landed(spark, folder, archives):
    """A data folder whose trip_archives table holds ``archives`` (path to members, or to raw bytes)."""
    rows = [(path, None, 0, m if isinstance(m, bytes) else archive(m)) for path, m in archives.items()]
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{folder}/trip_archives.parquet")
    return str(folder)


def test_no_member_and_no_column_gets_lost(spark, tmp_path):
    long_name = "ä" * 70 + ".csv"
    folder = landed(spark, tmp_path, {"in/202605 a+b%20.zip": {
        "my trips.csv": "ride_id,member_casual\nR1,member\n",
        'odd_names_2F.csv': '"note, free",ride_id,"member_casual"\n"a, b",R2,casual\n',
        "empty.csv": "",
        "only a header.csv": "ride_id\n",
        "twice.csv": "ride_id,x,ride_id\nR3,1,no\n\nR4,2,no\n",
        "nothing known.csv": "a,b\n1,2\n",
        f"deep/{long_name}": "member_casual,ride_id\r\nmember,R5\r\n",
    }})
    rows = ingest.csv_union_by_name(spark, folder, str(tmp_path / "out put")).select("source_file", "ride_id", "member_casual").collect()
    start = "in/202605 a+b%20.zip/"
    assert sorted(map(tuple, rows), key=str) == sorted([
        (f"{start}my trips.csv", "R1", "member"), (f"{start}odd_names_2F.csv", "R2", "casual"), (f"{start}twice.csv", "R3", None),
        (f"{start}twice.csv", "R4", None), (f"{start}nothing known.csv", None, None), (f"{start}deep/{long_name}", "R5", "member"),
    ], key=str)
    listed = {}
    for r in ingest.csv_header_listing(spark, folder).orderBy("position").collect():
        listed.setdefault(r.source_file.removeprefix(start), []).append(r.column_name)
    assert listed["odd_names_2F.csv"] == ['"note, free"', "ride_id", '"member_casual"'] and "empty.csv" not in listed


def lines(*rides):
    return "\n".join([HEADER, *[f"{r},{start},{end},{station},member" for r, start, end, station in rides]]) + "\n"


def test_load_reports_archives_that_it_leaves_out(spark, tmp_path, caplog):
    may = ("2026-05-03 08:00:00", "2026-05-03 08:09:00", "S1")
    folder = landed(spark, tmp_path / "in", {
        "a/202605-x.zip": {"t.csv": lines(("R1", *may), ("R2", *may), ("R2", *may), ("R3", may[1], may[0], "S1")), "__MACOSX/._t.csv": "junk"},
        "b/202605-x.zip": {"t.csv": lines(("R4", *may))},
        "b/202606-broken.zip": b"PK, but no archive",
        "b/undated.zip": {"t.csv": lines(("R9", *may))},
    })
    lake = str(tmp_path / "lake")
    first = spark_rows(ingest.archive_monthly_load(spark, folder, lake_dir=lake))
    # Both members called t.csv count, although one landed file replaces the other.
    assert first == [("202605", 2, 5, 3, 3, 3, 1, first[0][-1]), ("202606", 0, 0, 0, 0, 3, 1, first[1][-1])]
    assert {r.archive_path for r in spark.read.parquet(f"{lake}/archive_problems").collect()} == {"b/202606-broken.zip", "b/undated.zip"}
    assert "b/202606-broken.zip" in caplog.text and "b/undated.zip" in caplog.text
    again = spark_rows(ingest.archive_monthly_load(spark, folder, ["202605"], lake))
    assert again == [(*first[0][:4], 0, *first[0][5:])]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_load_equals_the_one_from_landed_rows(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    raw = ingest.raw_trips_from_archives(spark, ingest.extract(ingest.read_trip_archives(spark, folder), str(tmp_path / "a"), "tree"))
    raw.write.parquet(str(tmp_path / "trip_records.parquet"))
    lake = loads.Lake(spark, str(tmp_path / "lake"))
    rows = spark.read.parquet(str(tmp_path / "trip_records.parquet"))
    wanted = [tuple(loads.run_month(lake, rows, month).values()) for month in loads.DEFAULT_MONTHS]
    found = spark_rows(ingest.archive_monthly_load(spark, folder))
    assert [(r[0], *r[3:]) for r in found] == wanted and sum(r[2] for r in found) == rows.count()
