"""Small hand-built cases for the rules that are easy to get subtly wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velolake.functions.times import minute_boundaries, new_york_label, parse_wallclock
from velolake.operators import availability as av
from velolake.operators import bridge as br
from velolake.operators import cleaning, marts
from velolake.sources import feeds
from velolake.sources.tables import RAW_TRIP_SCHEMA, STATION_FEED_SCHEMA, STATUS_MESSAGE_SCHEMA

T = dt.datetime


def raw(spark, rows):
    """Raw trip rows from (ride_id, started_at, ended_at, start_id, file) tuples."""
    full = [
        (r[0], "classic_bike", r[1], r[2], "Name", r[3], "End", "E1", 40.7, -74.0, 40.7, -74.0, "member",
         r[4] if len(r) > 4 else "bronze/2026/05/202605-trips.csv", "202605")
        for r in rows
    ]
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def test_invalid_times_are_dropped(spark):
    df = raw(
        spark,
        [
            ("R1", None, "2026-05-01 10:15:00", "S1"),
            ("R2", "2026-05-01 10:00:00", "2026-05-01 10:15:00", "S1"),
            ("R3", "2026-05-01 10:00:00", None, "S1"),
            ("R4", "2026-05-01 11:00:00", "2026-05-01 10:00:00", "S1"),
            ("R5", "N/A", "2026-05-01 10:00:00", "S1"),
            ("R6", "2026-05-01 10:00:00", "2026-05-01 10:00:00", "S1"),
        ],
    )
    assert [r["ride_id"] for r in cleaning.clean_trips(df).collect()] == ["R2"]
    reasons = {r["ride_id"]: r["reason"] for r in cleaning.invalid_trip_rows(df).collect()}
    assert reasons == {
        "R1": "missing_start",
        "R3": "missing_end",
        "R4": "end_not_after_start",
        "R5": "missing_start",
        "R6": "end_not_after_start",
    }


def test_earliest_valid_copy_is_kept(spark):
    df = raw(
        spark,
        [
            ("R1", "2026-05-01 10:15:00", "2026-05-01 10:30:00", "S1"),
            ("R1", "2026-05-01 10:00:00", "2026-05-01 10:20:00", "S2"),
            # The earlier copy of R2 is invalid, so the later valid one stays.
            ("R2", "2026-05-01 09:00:00", "2026-05-01 08:00:00", "S1"),
            ("R2", "2026-05-01 10:00:00", "2026-05-01 10:05:00", "S3"),
        ],
    )
    kept = {r["ride_id"]: (r["started_at"], r["start_station_id"]) for r in cleaning.clean_trips(df).collect()}
    assert kept == {"R1": (T(2026, 5, 1, 10, 0), "S2"), "R2": (T(2026, 5, 1, 10, 0), "S3")}


def test_ids_stay_text_and_region_reads_the_file_name(spark):
    df = raw(
        spark,
        [
            ("R1", "2026-05-01 10:00:00", "2026-05-01 10:05:00", "5329.10", "bronze/2026/05/JC-202605-trips.csv"),
            ("R2", "2026-05-01 10:00:00", "2026-05-01 10:05:00", "SYS038", "bronze/JC/2026/05/202605-trips.csv"),
            ("R3", "2026-05-01 10:00:00", "2026-05-01 10:05:00", "5329.03", "bronze/2026/05/202605-trips.csv"),
        ],
    )
    got = {r["ride_id"]: (r["start_station_id"], r["region"]) for r in cleaning.clean_trips(df).collect()}
    assert got == {"R1": ("5329.10", "jc"), "R2": ("SYS038", "nyc"), "R3": ("5329.03", "nyc")}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_minute_boundaries_ignore_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [
                ("2026-05-01 10:00:59", "2026-05-01 10:01:01", 1),
                ("2026-05-01 10:00:01", "2026-05-01 10:00:59", 0),
                ("2026-03-08 02:30:30", "2026-03-08 03:10:00", 40),
                ("2026-11-01 01:30:00", "2026-11-01 01:10:00", -20),
            ],
            "a string, b string, expected int",
        )
        out = df.select(
            minute_boundaries(parse_wallclock("a"), parse_wallclock("b")).alias("m"), "expected"
        ).collect()
        assert [r["m"] for r in out] == [r["expected"] for r in out]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_wallclock_parse_accepts_only_the_stated_shapes(spark):
    df = spark.createDataFrame(
        [("2026-05-01 10:00:00",), ("2026-05-01 10:00:00.250",), ("2026-05-01",), ("2026-05-01T10:00:00",),
         ("N/A",), ("2026-02-30 10:00:00",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [T(2026, 5, 1, 10), T(2026, 5, 1, 10, 0, 0, 250000), None, None, None, None, None]


def test_calendar_weekdays(spark):
    cal = marts.dim_date(spark)
    rows = {
        r["date_key"]: (r["day_of_week"], r["is_weekend"])
        for r in cal.where(F.col("date_key").isin(dt.date(2026, 9, 14), dt.date(2026, 9, 19), dt.date(2026, 9, 20)))
        .collect()
    }
    assert rows == {
        dt.date(2026, 9, 14): (1, False),
        dt.date(2026, 9, 19): (6, True),
        dt.date(2026, 9, 20): (0, True),
    }
    assert cal.count() == 2191


def test_station_attributes_are_chosen_independently(spark):
    sightings = spark.createDataFrame(
        [
            ("S1", "Old name", 40.1, -74.1, T(2026, 5, 1, 9)),
            ("S1", None, 40.2, -74.2, T(2026, 5, 1, 10)),
            ("S2", "A", None, None, T(2026, 5, 1, 9)),
            ("S2", "B", None, None, T(2026, 5, 1, 9)),
        ],
        "station_id string, station_name string, lat double, lng double, event_time timestamp_ntz",
    )
    got = {r["station_id"]: tuple(r)[1:] for r in marts.dim_station(sightings).collect()}
    assert got == {"S1": ("Old name", 40.2, -74.2), "S2": ("B", None, None)}


def _windows(spark, rows):
    return spark.createDataFrame(
        rows, "station_id string, window_start timestamp, window_end timestamp, avg_bikes_available double"
    )


def test_lowest_list_puts_null_averages_last_and_rounds_half_up(spark):
    w0, w1 = T(2026, 9, 1, 15, 20), T(2026, 9, 1, 15, 25)
    windows = _windows(
        spark,
        [("G1", w0, w1, None), ("G2", w0, w1, 0.0), ("G3", w0, w1, 3.0), ("G4", w0, w1, 2.5), ("G5", w0, w1, 0.4)],
    )
    bridge = spark.createDataFrame(
        [(g, f"S{g[1]}", f"Feed {g}", w0) for g in ["G1", "G2", "G3", "G4", "G5"]],
        "gbfs_station_id string, short_name string, station_name string, last_refreshed timestamp",
    )
    stations = spark.createDataFrame([("S2", "Trip name 2", 0.0, 0.0)], "station_id string, station_name string, lat double, lng double")
    pinned = av.latest_window(windows)
    low = av.lowest_availability(windows, pinned, bridge, stations).collect()
    assert [(r["station_id"], r["avg_bikes_available"]) for r in low] == [
        ("S2", 0.0), ("S5", 0.0), ("S3", 3.0), ("S4", 3.0), ("S1", None)
    ]
    assert low[0]["display_name"] == "Trip name 2" and low[1]["display_name"] == "Feed G5"
    assert av.empty_stations_now(windows, pinned).collect()[0]["cnt"] == 1


def test_hours_empty_round_half_to_even(spark):
    ws = [T(2026, 9, 1, 0, 5 * i) for i in range(3)]
    windows = _windows(spark, [("G1", w, w + dt.timedelta(minutes=5), 0.0) for w in ws])
    bridge = spark.createDataFrame(
        [("G1", "S1", "Feed", ws[0])], "gbfs_station_id string, short_name string, station_name string, last_refreshed timestamp"
    )
    stations = spark.createDataFrame([], "station_id string, station_name string, lat double, lng double")
    row = av.chronic_shortage(windows, bridge, stations).collect()[0]
    assert (row["empty_windows"], row["hours_empty"]) == (3, 0.2)


def test_new_york_labels(spark):
    df = spark.createDataFrame(
        [(T(2026, 7, 1, 15, 20, tzinfo=dt.timezone.utc),), (T(2026, 1, 1, 15, 20, tzinfo=dt.timezone.utc),),
         (T(2026, 1, 1, 5, 0, tzinfo=dt.timezone.utc),), (T(2026, 7, 1, 16, 0, tzinfo=dt.timezone.utc),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(new_york_label("t")).collect()]
    assert got == [
        "2026-07-01 11:20:00 AM EDT",
        "2026-01-01 10:20:00 AM EST",
        "2026-01-01 12:00:00 AM EST",
        "2026-07-01 12:00:00 PM EDT",
    ]


def test_bad_messages_decode_to_nulls(spark):
    ts = T(2026, 9, 1, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame(
        [
            ("station_status", 0, 1, ts, "k", '{"station_id": "1903998756008763590", "num_bikes_available": 3'),
            ("station_status", 0, 2, ts, "k", '{"station_id": "1903998756008763590", "num_bikes_available": 3, '
             '"num_docks_available": 2, "is_renting": true, "last_reported": 1788220800, "fetched_at": 1788220810}'),
        ],
        STATUS_MESSAGE_SCHEMA,
    )
    rows = {r["kafka_offset"]: r for r in feeds.decode_messages(msgs).collect()}
    assert all(rows[1][c] is None for c in ["station_id", "num_bikes_available", "last_reported", "event_time"])
    assert rows[2]["is_renting"] is None and rows[2]["num_docks_available"] == 2
    assert rows[2]["station_id"] == "1903998756008763590"
    windows = av.window_averages(av.usable_events(feeds.decode_messages(msgs))).collect()
    assert len(windows) == 1 and windows[0]["avg_bikes_available"] == 3.0


def _doc(spark, updated, stations):
    return spark.createDataFrame(
        [(updated, 60, "2.3", {"stations": [dict(station_id=s, short_name=sn, name=n, lat=None, lon=None,
                                                 capacity=None, region_id=None) for s, sn, n in stations]})],
        STATION_FEED_SCHEMA,
    )


def test_bridge_upsert_keeps_omitted_stations(spark):
    first = _doc(spark, 100, [("G1", "S1", "One"), ("G2", "S2", "Two")])
    second = _doc(spark, 200, [("G1", None, "One renamed")])
    table, _ = br.upsert_refresh(None, first)
    table, listed = br.upsert_refresh(table, second)
    got = {r["gbfs_station_id"]: (r["short_name"], r["station_name"], r["last_refreshed"]) for r in table.collect()}
    assert got == {
        "G1": (None, "One renamed", T(1970, 1, 1, 0, 3, 20)),
        "G2": ("S2", "Two", T(1970, 1, 1, 0, 1, 40)),
    }
    assert br.duplicate_listings(listed).count() == 0
    both = first.unionByName(second)
    assert sorted(tuple(r) for r in br.current_bridge(both).collect()) == sorted(tuple(r) for r in table.collect())


def test_document_listing_a_station_twice_changes_nothing(spark):
    good = _doc(spark, 100, [("G1", "S1", "One")])
    bad = _doc(spark, 200, [("G1", "S9", "Nine"), ("G1", "S8", "Eight")])
    got = br.current_bridge(good.unionByName(bad)).collect()
    assert [(r["gbfs_station_id"], r["short_name"]) for r in got] == [("G1", "S1")]


def test_views_answer_sql(spark, small_dir):
    from velolake.plans import catalog

    names = catalog.register_views(spark, small_dir)
    assert "fact_trips" in names and "station_reference" in names
    n = spark.sql(
        "SELECT count(*) FROM fact_trips f JOIN dim_date d ON f.start_date_key = d.date_key"
    ).first()[0]
    assert n == spark.table("fact_trips").where("start_date_key BETWEEN DATE'2025-01-01' AND DATE'2030-12-31'").count()
    listing = {r["column_name"]: r["column_type"] for r in catalog.describe(spark.table("dim_station")).collect()}
    assert listing == {"station_id": "string", "station_name": "string", "lat": "double", "lng": "double"}


def test_scale_settings():
    from velolake.session import scale_settings

    big = scale_settings(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
    mid = scale_settings(10 * 1024**4, cores=800)
    assert mid["spark.sql.shuffle.partitions"] == str(10 * 1024)
    small = scale_settings(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_live_panels_accept_a_stored_dimension(spark, small_dir):
    from velolake.plans import live, trips

    stored = trips.stations(spark, small_dir)
    a = sorted(tuple(r) for r in live.lowest_availability(spark, small_dir, stations=stored).collect())
    b = sorted(tuple(r) for r in live.lowest_availability(spark, small_dir).collect())
    assert a == b


def test_trip_panels_accept_a_stored_fact_table(spark, small_dir):
    import tempfile

    from velolake.plans import loads, trips

    lake = loads.Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    loads.fact_trips_full_refresh(spark, small_dir, lake_dir=lake.root).collect()
    stored = lake.read_fact()
    for panel in (trips.rider_split, trips.trips_by_day, trips.top_routes, trips.hourly_pivot):
        a = sorted(tuple(r) for r in panel(spark, small_dir, fact_table=stored).collect())
        b = sorted(tuple(r) for r in panel(spark, small_dir).collect())
        assert a == b, panel.__name__


def test_command_line_writes_a_new_folder(spark, small_dir):
    import tempfile

    from velolake.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-") + "/rider_split"
    assert main(["query", "rider_split", "--data-dir", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 2
    with pytest.raises(Exception):
        main(["query", "rider_split", "--data-dir", small_dir, "--output", out])


def test_live_panels_on_no_windows(spark, small_dir):
    from velolake.plans import live

    empty = spark.createDataFrame(
        [], "station_id string, window_start timestamp, window_end timestamp, avg_bikes_available double"
    )
    stations = spark.createDataFrame([], "station_id string, station_name string, lat double, lng double")
    pinned = av.latest_window(empty)
    assert [tuple(r) for r in av.empty_stations_now(empty, pinned).collect()] == [(0,)]
    snap = av.dashboard_from_mapped(av.latest_mapped(empty, pinned, live.bridge(spark, small_dir), stations)).collect()
    assert [(r["panel"], r["value"], r["window_label"]) for r in snap] == [("empty_count", 0.0, None)]


def test_minute_boundaries_match_python_on_random_pairs(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(300):
        a = base + dt.timedelta(seconds=rng.randrange(0, 7 * 365 * 86400), microseconds=rng.randrange(0, 10**6, 1000))
        b = a + dt.timedelta(seconds=rng.randrange(-3600, 3 * 86400), microseconds=rng.randrange(0, 10**6, 1000))
        expected = int(
            (b.replace(second=0, microsecond=0) - a.replace(second=0, microsecond=0)).total_seconds() // 60
        )
        rows.append((a.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], b.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], expected))
    df = spark.createDataFrame(rows, "a string, b string, expected long")
    bad = df.where(minute_boundaries(parse_wallclock("a"), parse_wallclock("b")) != F.col("expected")).count()
    assert bad == 0


def test_numeric_station_id_is_a_wrong_type(spark):
    ts = T(2026, 9, 1, tzinfo=dt.timezone.utc)
    # Records made up for the test: one station ID sent as a number, one as text.
    msgs = spark.createDataFrame(
        [
            ("station_status", 0, 1, ts, "k", '{"station_id": 12, "num_bikes_available": 3, "last_reported": 1788220800}'),
            ("station_status", 0, 2, ts, "k", '{"station_id":"12", "num_bikes_available": 3, "last_reported": 1788220800}'),
        ],
        STATUS_MESSAGE_SCHEMA,
    )
    rows = {r["kafka_offset"]: r["station_id"] for r in feeds.decode_messages(msgs).collect()}
    assert rows == {1: None, 2: "12"}


def test_station_id_of_an_inner_object_does_not_count(spark):
    ts = T(2026, 9, 1, tzinfo=dt.timezone.utc)
    # Made-up values, each with the station ID that it should give.
    cases = [
        ('{"x": {"station_id": "z"}, "station_id": 5}', None),
        ('{"x": {"station_id": 5}, "station_id": "z"}', "z"),
        ('{"x": {"station_id": "z"}}', None),
        ('{"x": {"station_id": "z"}, "station_id": null}', None),
        ('{"x": {"station_id": "z"}, "station_id": true}', None),
        (' {"station_id": "a{b"}', "a{b"),
        ('{"station_id": "1900000000000000001", "x": {}}', "1900000000000000001"),
    ]
    rows = [("station_status", 0, i, ts, "k", value) for i, (value, _) in enumerate(cases)]
    decoded = feeds.decode_messages(spark.createDataFrame(rows, STATUS_MESSAGE_SCHEMA)).collect()
    assert {r["kafka_offset"]: r["station_id"] for r in decoded} == {i: station for i, (_, station) in enumerate(cases)}
