"""Stored availability: compaction between micro-batches, retention, and panels without the topic."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows
from velolake.operators import availability as av
from velolake.plans import live, live_sql, refresh, retention, stream, trips
from velolake.streaming import availability_stream as st
from velolake.streaming.compaction import EditionedTable

AT = dt.datetime(2026, 9, 1, 8)


def emitted(spark, *rows):
    """Window averages as a micro-batch emits them, from (station, minutes past eight, average); made up for the test."""
    found = [(s, AT + dt.timedelta(minutes=m), AT + dt.timedelta(minutes=m + 5), a) for s, m, a in rows]
    return spark.createDataFrame(found, "station_id string, window_start timestamp, window_end timestamp, avg_bikes_available double")


def averages(frame):
    return {(r.station_id, (r.window_start - AT).seconds // 60): r.avg_bikes_available for r in frame.collect()}


def test_compaction_keeps_rows_and_later_batches_win(spark, tmp_path):
    table = EditionedTable(spark, str(tmp_path))
    assert averages(table.read()) == {}
    st.KeyedWindowSink(table.current())(emitted(spark, ("a", 0, 1.0), ("b", 0, 2.0)), 0)
    st.KeyedWindowSink(table.current())(emitted(spark, ("a", 0, 3.0)), 1)
    table.compact()
    table.compact()
    assert averages(table.read()) == {("a", 0): 3.0, ("b", 0): 2.0}
    assert spark.read.parquet(table.current()).count() == 2
    # Batch 1 is replayed after a failure, then a new one follows.
    st.KeyedWindowSink(table.current())(emitted(spark, ("a", 0, 3.0)), 1)
    st.KeyedWindowSink(table.current())(emitted(spark, ("b", 0, 5.0), ("b", 5, 0.0)), 2)
    wanted = {("a", 0): 3.0, ("b", 0): 5.0, ("b", 5): 0.0}
    assert averages(table.read()) == wanted
    table.compact()
    table.empty_before()
    assert averages(table.read()) == wanted
    stored = [spark.read.schema(st.KEYED_TABLE_SCHEMA).parquet(table.folder(n)).count() for n in table.editions()]
    assert stored == [0, 0, 0, 3]


def test_readers_keep_their_edition_until_a_compaction_is_complete(spark, tmp_path):
    table = EditionedTable(spark, str(tmp_path))
    st.KeyedWindowSink(table.current())(emitted(spark, ("a", 0, 1.0)), 0)
    # What a compaction leaves that stops before its end: files, but no mark of completion.
    emitted(spark, ("a", 0, 99.0), ("x", 0, 99.0)).write.parquet(f"{table.folder(1)}/batch_id=-1")
    assert table.current() == table.folder(0) and averages(table.read()) == {("a", 0): 1.0}
    begun = table.read()
    table.compact()
    assert averages(table.read()) == averages(begun) == {("a", 0): 1.0}


@pytest.mark.parametrize("compact_every", [1, 20])
def test_compacted_stream_equals_the_plain_one(spark, small_dir, compact_every):
    """On the first and last hours of the topic, whose late records reach back over compactions."""
    messages = spark.read.parquet(f"{small_dir}/status_messages.parquet")
    hours = "date_trunc('hour', kafka_timestamp)"
    some = messages.where(f"{hours} IN (SELECT * FROM VALUES ('2026-09-01 00:00:00'), ('2026-09-01 01:00:00'), ('2026-09-01 02:00:00'), ('2026-09-02 05:00:00'))")
    folder = tempfile.mkdtemp(prefix="hours-")
    some.write.parquet(f"{folder}/status_messages.parquet")
    root = tempfile.mkdtemp(prefix="compacted-")
    found = spark_rows(stream.live_table_compaction(spark, folder, compact_every, root))
    assert sum(name.isdigit() for name in os.listdir(f"{root}/checkpoint/commits")) == 4
    assert found and found != [] and len({r[:2] for r in found}) == len(found)
    assert_same_rows(found, spark_rows(live.accepted_windows(spark, folder)))


def test_many_state_partitions_share_tasks_and_files(spark, small_dir, tmp_path):
    messages = spark.read.parquet(f"{small_dir}/status_messages.parquet").where("kafka_timestamp < '2026-09-01 03:00:00'")
    messages.write.parquet(f"{tmp_path}/status_messages.parquet")
    replay = stream.HourlyReplay(spark, f"{tmp_path}/replay")
    hours = replay.stage_hours(messages)
    cores = spark.sparkContext.defaultParallelism
    replay.state_partitions = 4 * cores
    replay.run_hours(hours, replay.table)
    batches = list((tmp_path / "replay/station_rolling_availability").glob("batch_id=*"))
    assert len(batches) == len(hours) > 1
    assert max(len(list(batch.glob("*.parquet"))) for batch in batches) <= cores
    assert_same_rows(spark_rows(replay.table_now()), spark_rows(live.accepted_windows(spark, str(tmp_path))))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_retention_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(retention.station_rollup_retention(spark, folder)), duck_rows(duck_for(folder), live_sql.STATION_ROLLUP_RETENTION))


def test_retention_survives_a_stop_at_each_step(spark, tmp_path):
    rows = emitted(spark, *[(s, 60 * h, float(h % 3)) for s in "ab" for h in range(0, 100, 7)], ("a", 5, None))
    history = retention.AvailabilityHistory(spark, str(tmp_path))
    history.store(rows)
    assert {r.grain for r in history.read().collect()} == {"window"}
    history.roll_up(1)
    wanted = spark_rows(history.read())
    assert {r[1] for r in wanted} == {"window", "day"} and sum(r[3] for r in wanted) == rows.count()
    # Stopped after one of the days was dropped.
    retention.replace_partition(rows.limit(0), history.window_path, {"day": "2026-09-02"})
    assert_same_rows(spark_rows(history.read()), wanted)
    for _ in range(2):
        history.retain(1)
        assert_same_rows(spark_rows(history.read()), wanted)
        assert history.table(history.window_path, retention.WINDOW_SCHEMA).count() == sum(r[1] == "window" for r in wanted)
    history.retain(0)
    assert {r[1] for r in spark_rows(history.read())} == {"day"}


def test_panels_from_stored_tables_equal_the_live_ones(spark, sf_dir):
    windows, bridge = live.windows(spark, sf_dir), refresh.station_reference_refresh(spark, sf_dir)
    found = {}
    for row in stream.dashboard_from_tables(windows, bridge, trips.stations(spark, sf_dir)).orderBy("panel", "rank").collect():
        found.setdefault(row.panel, []).append(row)
    assert [r.value for r in found["empty_count"]] == [r.cnt for r in live.empty_stations_now(spark, sf_dir).collect()]
    for panel, query in (("lowest", live.lowest_availability), ("highest", live.highest_availability)):
        rows = [(r.rank, r.display_name, r.station_id, r.value, r.window_start) for r in found[panel]]
        assert rows == [tuple(r) for r in query(spark, sf_dir).orderBy("rank").collect()] and rows
    shortage = [(r.rank, r.display_name, r.value, r.hours_empty) for r in found["shortage"]]
    assert shortage == [tuple(r) for r in live.chronic_shortage(spark, sf_dir).orderBy("rank").collect()] and shortage
    assert {r.window_start for r in found["shortage"]} == {None}


def test_stored_dashboard_outlives_the_topic(spark, small_dir):
    root = tempfile.mkdtemp(prefix="dashboard-")
    found = stream.stored_live_dashboard(spark, small_dir, root)
    assert spark.read.parquet(f"{root}/live/topic").count() == 0
    hours = spark.read.parquet(f"{small_dir}/status_messages.parquet").select(F.date_trunc("hour", "kafka_timestamp")).distinct().count()
    assert sum(name.isdigit() for name in os.listdir(f"{root}/live/checkpoint/commits")) == hours
    late = live.accepted_windows(spark, small_dir)
    empty = av.empty_stations_now(late, av.latest_window(late)).first().cnt
    rows = found.collect()
    assert [r.value for r in rows if r.panel == "empty_count"] == [empty] and any(r.panel == "shortage" for r in rows)


def test_bridge_is_stored_while_the_stream_runs(spark, small_dir, monkeypatch):
    stored, run, store = threading.Event(), stream.HourlyReplay.run, refresh.station_reference_refresh

    def run_after_bridge(replay, messages):
        assert stored.wait(60)
        run(replay, messages.where("kafka_timestamp < '2026-09-01 02:00:00'"))

    def store_bridge(*args):
        bridge = store(*args)
        stored.set()
        return bridge

    monkeypatch.setattr(stream.HourlyReplay, "run", run_after_bridge)
    monkeypatch.setattr(refresh, "station_reference_refresh", store_bridge)
    assert {r.panel for r in stream.stored_live_dashboard(spark, small_dir).collect()} >= {"empty_count", "lowest", "highest"}


def test_of_documents_with_one_time_the_greatest_listing_stays(spark):
    """Two different documents of the same second, in either order; made up for the test."""
    from velolake.operators.bridge import upsert_refresh
    from velolake.sources.tables import STATION_FEED_SCHEMA

    def document(at, short, name):
        station = dict(station_id="G1", short_name=short, name=name, lat=None, lon=None, capacity=None, region_id=None)
        return spark.createDataFrame([(at, 60, "2.3", {"stations": [station]})], STATION_FEED_SCHEMA)

    same = [document(100, "S1", "Zoo"), document(100, "S2", None), document(100, None, "Zoo")]
    for order in (same, same[::-1]):
        table = None
        for doc in order:
            table, _ = upsert_refresh(table, doc)
        assert [(r.short_name, r.station_name) for r in table.collect()] == [("S2", None)]
    assert upsert_refresh(table, document(200, None, None))[0].first().short_name is None
