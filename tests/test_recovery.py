"""Reruns, aborted writes and unusual input.  The rows and files are made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from velolake.functions.status import decode_status, event_time
from velolake.plans import loads, refresh
from velolake.plans.ingest import read_members_by_header
from velolake.sources.archives import unpack_archives


def fact(spark, rows):
    """Fact rows from (ride_id, trip_month); all other columns are null."""
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(rows, "ride_id string, trip_month string")
    empty = spark.createDataFrame([], loads.FACT_SCHEMA)
    return empty.unionByName(frame, allowMissingColumns=True).select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


def test_fully_replaced_month_is_emptied(spark, tmp_path):
    lake = loads.Lake(spark, str(tmp_path))
    loads.fact_incremental_load(lake, fact(spark, [("A", "202605"), ("B", "202605"), ("C", "202606")]))
    loads.fact_incremental_load(lake, fact(spark, [("C", "202607"), ("A", "202607")]))
    found = lake.fact().select("ride_id", "trip_month").collect()
    assert sorted(map(tuple, found)) == [("A", "202607"), ("B", "202605"), ("C", "202607")]


def test_region_missing_from_a_corrected_month_goes(spark, tmp_path):
    lake = loads.Lake(spark, str(tmp_path))
    rows = spark.createDataFrame([("A", "jc", "202605"), ("B", "nyc", "202605"), ("C", "jc", "202606")], "ride_id string, region string, source_month string")
    for month in ("202605", "202606"):
        loads.write_silver(lake, rows.where(f"source_month = '{month}'"), month)
    loads.write_silver(lake, rows.where("ride_id = 'B'"), "202605")
    assert sorted(r.ride_id for r in lake.silver().select("ride_id").collect()) == ["B", "C"]


def test_aborted_bridge_version_is_skipped(spark, small_dir, tmp_path):
    root = str(tmp_path)
    whole = refresh.station_reference_refresh(spark, small_dir, root).count()
    (tmp_path / "station_reference" / "version=000099").mkdir()
    assert whole > 0 and refresh.station_reference_refresh(spark, small_dir, root).count() == whole


def test_only_whole_json_objects_decode(spark):
    texts = ['{"station_id":"a","last_reported":99999999999999999}', '{"station_id":"b"} x', "{'station_id':'c'}", '{"station_id":"d"', None]
    frame = spark.createDataFrame([(t,) for t in texts], "v string").select(decode_status("v").alias("m")).select("m.*")
    rows = frame.select("station_id", event_time("last_reported").alias("at")).collect()
    assert [tuple(r) for r in rows] == [("a", None)] + [(None, None)] * 4


def archive(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in members.items():
            file.writestr(name, text)
    return out.getvalue()


def test_quoted_header_with_byte_order_mark(spark, tmp_path):
    content = archive(**{"t.csv": '﻿"ride_id","member_casual"\r\nR1,member\r\n'})
    frame = spark.createDataFrame([("/landing/202605-x.zip", content)], "path string, content binary")
    manifest = unpack_archives(frame, str(tmp_path)).cache()
    assert manifest.first().target_path.startswith(str(tmp_path))
    assert [(r.ride_id, r.member_casual) for r in read_members_by_header(spark, manifest).collect()] == [("R1", "member")]


@pytest.mark.parametrize(("path", "member", "layout"), [("202605.zip", "../out.csv", "tree"), ("trips.zip", "t.csv", "landing")])
def test_refused_members(spark, tmp_path, path, member, layout):
    frame = spark.createDataFrame([(path, archive(**{member: "ride_id\n"}))], "path string, content binary")
    with pytest.raises(Exception, match="leave the target folder|no month"):
        unpack_archives(frame, str(tmp_path), layout).collect()
