"""End-to-end jobs: the streaming replay, the bridge refresh, publishing, the JDBC panel."""

from __future__ import annotations

import datetime as dt
import functools
import json
import os
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from velolake.operators import availability as av
from velolake.plans import live, refresh, stream
from velolake.sources import feeds
from velolake.sources.tables import STATUS_MESSAGE_SCHEMA
from velolake.streaming import availability_stream as st

BASE = 1788220800  # 2026-09-01 00:00:00 UTC, a multiple of 300 seconds


def _records(spark, hour, pairs, station="1903998756008763590"):
    """Broker records for one station appended in one UTC hour (made up for the test)."""
    t0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    rows = []
    for i, (offset, bikes) in enumerate(pairs):
        value = {
            "station_id": station,
            "num_bikes_available": bikes,
            "num_docks_available": 1,
            "is_renting": 1,
            "last_reported": None if offset is None else BASE + offset,
            "fetched_at": BASE,
        }
        rows.append(("station_status", 0, hour * 100 + i, t0 + dt.timedelta(seconds=i), station, json.dumps(value)))
    return spark.createDataFrame(rows, STATUS_MESSAGE_SCHEMA)


STEPS = [
    [(0, 2), (10, 4), (None, 9)],
    [(20, 6), (1800, 1)],
    [(1810, 3)],
    [(30, 100), (1205, 7)],
]
EXPECTED = {0: 4.0, 1800: 2.0, 1200: 7.0}


def test_late_data_steps_through_the_stream(spark):
    replay = stream.HourlyReplay(spark, tempfile.mkdtemp(prefix="late-"))
    for hour, pairs in enumerate(STEPS):
        replay.append_hour(_records(spark, hour, pairs), dt.datetime(2026, 9, 1, hour))
        replay.catch_up()
    got = {
        int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()) - BASE: r["avg_bikes_available"]
        for r in replay.table_now().collect()
    }
    assert got == EXPECTED
    ids = {r["station_id"] for r in replay.table_now().collect()}
    assert ids == {"1903998756008763590"}


def test_running_stream_takes_one_batch_an_hour(spark):
    replay = stream.HourlyReplay(spark, tempfile.mkdtemp(prefix="hourly-"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.streaming.noDataMicroBatches.enabled")}
    replay.run(functools.reduce(DataFrame.unionByName, [_records(spark, hour, pairs) for hour, pairs in enumerate(STEPS)]))
    assert {r.window_start.timestamp() - BASE: r.avg_bikes_available for r in replay.table_now().collect()} == EXPECTED
    assert sorted(name for name in os.listdir(f"{replay.checkpoint}/commits") if name.isdigit()) == ["0", "1", "2", "3"]
    # Few records need one state partition only, and the session keeps its own settings.
    assert [name for name in os.listdir(f"{replay.checkpoint}/state/0") if name.isdigit()] == ["0"]
    assert before == {key: spark.conf.get(key) for key in before}


def test_late_data_batch_replay_agrees(spark):
    msgs = None
    for hour, pairs in enumerate(STEPS):
        part = _records(spark, hour, pairs)
        msgs = part if msgs is None else msgs.unionByName(part)
    tagged = feeds.with_batch_hour(feeds.decode_messages(msgs, keep_broker_columns=True))
    accepted = av.classify_records(av.with_batch_watermarks(tagged)).where(F.col("status") == "accepted")
    got = {
        int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()) - BASE: r["avg_bikes_available"]
        for r in av.window_averages(accepted).collect()
    }
    assert got == EXPECTED


def test_stream_restart_and_replay_change_nothing(spark):
    replay = stream.HourlyReplay(spark, tempfile.mkdtemp(prefix="restart-"))
    replay.append_hour(_records(spark, 0, STEPS[0]), None)
    replay.catch_up()
    before = sorted(tuple(r) for r in replay.table_now().collect())
    replay.catch_up()  # a restart with nothing new
    assert sorted(tuple(r) for r in replay.table_now().collect()) == before
    # A micro-batch replayed after a failure rewrites only its own partition.
    sink = st.KeyedWindowSink(replay.table)
    emitted = spark.createDataFrame(
        [("1903998756008763590", dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 1, 0, 5), 3.0)],
        "station_id string, window_start timestamp, window_end timestamp, avg_bikes_available double",
    )
    sink(emitted, 0)
    sink(emitted, 0)
    rows = spark.read.schema(st.KEYED_TABLE_SCHEMA).parquet(replay.table).where("batch_id = 0").count()
    assert rows == 1


def test_full_stream_replay_equals_batch_replay(spark, small_dir):
    got = spark_rows(stream.live_availability_stream(spark, small_dir))
    assert_same_rows(got, spark_rows(live.accepted_windows(spark, small_dir)))


def test_reference_refresh_equals_latest_listing(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        got = spark_rows(refresh.station_reference_refresh(spark, folder))
        assert_same_rows(got, spark_rows(live.bridge(spark, folder)))


def test_published_messages_round_trip(spark, sf_dir):
    out = refresh.status_snapshot_publish(spark, sf_dir)
    flat = live.status_flatten(spark, sf_dir)
    assert_same_rows(spark_rows(out.drop("msg_key", "msg_value")), spark_rows(flat))
    for r in out.collect():
        assert r["msg_key"] == r["station_id"]
        assert list(json.loads(r["msg_value"]).keys()) == [
            "station_id", "num_bikes_available", "num_docks_available", "is_renting", "last_reported", "fetched_at",
        ]


def test_reference_refresh_resumes_without_rewriting(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="bridge-")
    first = sorted(tuple(r) for r in refresh.station_reference_refresh(spark, sf_dir, out_dir=out).collect())
    again = sorted(tuple(r) for r in refresh.station_reference_refresh(spark, sf_dir, out_dir=out).collect())
    assert first == again
    log = spark.read.parquet(f"{out}/refresh_log")
    assert log.count() == log.select("doc").distinct().count()


def test_compacted_table_reads_the_same(spark):
    import datetime as dt2

    replay = stream.HourlyReplay(spark, tempfile.mkdtemp(prefix="compact-"))
    for hour, pairs in enumerate(STEPS[:2]):
        replay.append_hour(_records(spark, hour, pairs), dt2.datetime(2026, 9, 1, hour))
        replay.catch_up()
    compacted = st.compact_keyed_table(spark, replay.table, replay.root + "/compacted")
    assert sorted(tuple(r) for r in compacted.collect()) == sorted(tuple(r) for r in replay.table_now().collect())


def test_refresh_of_a_document_listing_a_station_twice(spark):
    import pytest

    from velolake.operators import bridge as br
    from velolake.sources.tables import STATION_FEED_SCHEMA

    def doc(updated, stations):
        # Station documents made up for the test.
        return spark.createDataFrame(
            [(updated, 60, "2.3", {"stations": [dict(station_id=s, short_name=n, name=n, lat=None, lon=None,
                                                     capacity=None, region_id=None) for s, n in stations]})],
            STATION_FEED_SCHEMA,
        )

    root = tempfile.mkdtemp(prefix="strict-")
    table, entry = refresh.refresh(spark, root, 1, None, doc(100, [("G1", "S1")]))
    kept, entry = refresh.refresh(spark, root, 2, table, doc(200, [("G1", "S8"), ("G1", "S9")]))
    assert entry[-1].startswith("failed") and kept is table
    with pytest.raises(br.DuplicateStationError):
        refresh.refresh(spark, root, 3, table, doc(200, [("G1", "S8"), ("G1", "S9")]), strict=True)


def test_stream_and_batch_agree_on_inner_station_ids(spark, tmp_path):
    at = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    # Made-up messages; only the last one names its station in the outer object.
    values = [
        '{"x": {"station_id": "z"}, "station_id": 5, "num_bikes_available": 1, "last_reported": 1788220800}',
        '{"x": {"station_id": 5}, "station_id": "z", "num_bikes_available": 3, "last_reported": 1788220800}',
    ]
    rows = [("station_status", 0, i, at, "k", value) for i, value in enumerate(values)]
    replay = stream.HourlyReplay(spark, str(tmp_path))
    spark.createDataFrame(rows, STATUS_MESSAGE_SCHEMA).coalesce(1).write.parquet(replay.topic)
    replay.catch_up()
    assert [(r["station_id"], r["avg_bikes_available"]) for r in replay.table_now().collect()] == [("z", 3.0)]
