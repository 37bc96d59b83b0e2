"""Live-side queries against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows
from velolake.plans import live, live_sql

CASES = [
    ("status_message_decode", live_sql.STATUS_MESSAGE_DECODE),
    ("status_flatten", live_sql.STATUS_FLATTEN),
    ("station_feed_flatten", live_sql.STATION_FEED_FLATTEN),
    ("snapshot_availability_windows", live_sql.SNAPSHOT_AVAILABILITY_WINDOWS),
    ("availability_windows", live_sql.AVAILABILITY_WINDOWS),
    ("latest_window", live_sql.LATEST_WINDOW),
    ("empty_stations_now", live_sql.EMPTY_STATIONS_NOW),
    ("empty_stations_detail", live_sql.EMPTY_STATIONS_DETAIL),
    ("lowest_availability", live_sql.LOWEST_AVAILABILITY),
    ("highest_availability", live_sql.HIGHEST_AVAILABILITY),
    ("chronic_shortage", live_sql.CHRONIC_SHORTAGE),
    ("live_dashboard_snapshot", live_sql.LIVE_DASHBOARD_SNAPSHOT),
    ("availability_daily_rollup", live_sql.AVAILABILITY_DAILY_ROLLUP),
    ("accepted_windows", live_sql.AVAILABILITY_LATE_DATA),
    ("late_records_dropped", live_sql.LATE_RECORDS_DROPPED),
    ("station_history_scd2", live_sql.STATION_HISTORY_SCD2),
    ("id_bridge_match_rate", live_sql.ID_BRIDGE_MATCH_RATE),
    ("unmapped_live_stations", live_sql.UNMAPPED_LIVE_STATIONS),
    ("unbridged_trip_stations", live_sql.UNBRIDGED_TRIP_STATIONS),
    ("rebalancing_events", live_sql.REBALANCING_EVENTS),
    ("station_empty_streaks", live_sql.STATION_EMPTY_STREAKS),
    ("rebalancing_by_hour", live_sql.REBALANCING_BY_HOUR),
    ("shortage_without_alternative", live_sql.SHORTAGE_WITHOUT_ALTERNATIVE),
    ("organic_station_flow", live_sql.ORGANIC_STATION_FLOW),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, duck, sf_dir, name, sql):
    df = getattr(live, name)(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    df = getattr(live, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(odd_dir), sql))


def test_late_records_add_up(spark, sf_dir):
    for r in live.late_records_dropped(spark, sf_dir).collect():
        assert r["accepted"] + r["dropped_late"] + r["unusable"] == r["records"]


def test_late_data_is_windows_minus_dropped(spark, sf_dir):
    full = {(r[0], r[1]) for r in live.availability_windows(spark, sf_dir).collect()}
    late = {(r[0], r[1]) for r in live.accepted_windows(spark, sf_dir).collect()}
    assert late <= full


def test_station_id_samples(spark, sf_dir):
    rows = live.station_id_samples(spark, sf_dir).collect()
    live_ids = {r[0] for r in live.availability_windows(spark, sf_dir).select("station_id").collect()}
    for side in ("live", "batch"):
        picked = [r["station_id"] for r in rows if r["side"] == side]
        assert len(picked) == len(set(picked)) <= 10
    assert {r["station_id"] for r in rows if r["side"] == "live"} <= live_ids


def test_empty_station_clusters_cover_chronic_stations(spark, sf_dir):
    rows = live.empty_station_clusters(spark, sf_dir).collect()
    members = [s for r in rows for s in r["station_ids"]]
    assert len(members) == len(set(members))
    assert sum(r["stations"] for r in rows) == len(members)
    for r in rows:
        assert 0 < r["empty_windows"]


def test_demand_vs_availability_rows_are_keyed(spark, sf_dir):
    df = live.demand_vs_availability_hourly(spark, sf_dir)
    rows = df.collect()
    keys = [(r["station_id"], r["hour"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(0 <= r["hour"] <= 23 and r["departures"] > 0 for r in rows)


def test_demand_vs_availability_matches_pandas(spark, sf_dir):
    import math
    from zoneinfo import ZoneInfo

    from velolake.plans import trips

    fact = trips.fact(spark, sf_dir).select("start_station_id", "started_at", "start_date_key").toPandas()
    fact = fact[fact["start_station_id"].notna()]
    fact["hour"] = [t.hour for t in fact["started_at"]]
    demand = fact.groupby(["start_station_id", "hour"]).agg(departures=("started_at", "size"))
    in_use = fact.groupby("start_station_id")["start_date_key"].agg(lambda days: (max(days) - min(days)).days + 1)
    windows = live.availability_windows(spark, sf_dir).toPandas()
    bridge = live.bridge(spark, sf_dir).toPandas()
    bridge = bridge[bridge["short_name"].notna()][["gbfs_station_id", "short_name"]]
    mapped = windows.merge(bridge, left_on="station_id", right_on="gbfs_station_id")
    ny = ZoneInfo("America/New_York")
    utc = __import__("datetime").timezone.utc
    mapped["hour"] = [t.replace(tzinfo=utc).astimezone(ny).hour for t in mapped["window_start"]]
    supply = mapped.groupby(["short_name", "hour"]).agg(
        windows=("window_start", "size"),
        avg=("avg_bikes_available", "mean"),
        empty=("avg_bikes_available", lambda s: float((s == 0).sum()) / len(s)),
    )
    expected = {}
    for (sid, hour), d in demand.iterrows():
        if (sid, hour) in supply.index:
            s = supply.loc[(sid, hour)]
            expected[(sid, hour)] = (int(d["departures"]), d["departures"] / in_use[sid], int(s["windows"]), s["avg"], s["empty"])
    got = {
        (r["station_id"], r["hour"]): (r["departures"], r["avg_daily_departures"], r["windows"], r["avg_bikes_available"], r["empty_window_share"])
        for r in live.demand_vs_availability_hourly(spark, sf_dir).collect()
    }
    assert set(got) == set(expected)
    for key, values in got.items():
        for a, b in zip(values, expected[key]):
            assert (a is None and (b is None or (isinstance(b, float) and math.isnan(b)))) or abs(a - b) < 1e-9, key


def test_empty_station_clusters_match_pandas(spark, sf_dir):
    import math

    windows = live.availability_windows(spark, sf_dir).toPandas()
    per = windows.groupby("station_id").agg(
        n=("window_start", "size"), e=("avg_bikes_available", lambda s: int((s == 0).sum()))
    )
    chronic = per[(per["e"] > 0) & (per["e"] >= per["n"] * 0.2)]
    docs = spark.read.parquet(f"{sf_dir}/station_feed_docs.parquet").dropDuplicates().collect()
    latest = {}
    for d in docs:
        for s in d["data"]["stations"]:
            if s["station_id"] is None or s["lat"] is None or s["lon"] is None:
                continue
            key = (d["last_updated"], s["lat"], s["lon"])
            if s["station_id"] not in latest or key > latest[s["station_id"]]:
                latest[s["station_id"]] = key
    cells = {}
    step = 1000.0 / 111320.0
    for sid, row in chronic.iterrows():
        if sid not in latest:
            continue
        _, lat, lon = latest[sid]
        lon_step = step / max(math.cos(math.radians((math.floor(lat / step) + 0.5) * step)), math.cos(math.radians(80)))
        cell = f"{math.floor(lat / step)}:{math.floor(lon / lon_step)}"
        cells.setdefault(cell, []).append((sid, int(row["e"]), int(row["n"])))
    got = {r["cluster_id"]: r for r in live.empty_station_clusters(spark, sf_dir).collect()}
    assert set(got) == set(cells)
    for cell, members in cells.items():
        r = got[cell]
        assert r["station_ids"] == sorted(m[0] for m in members)
        assert r["empty_windows"] == sum(m[1] for m in members)
        assert abs(r["empty_share"] - sum(m[1] for m in members) / sum(m[2] for m in members)) < 1e-12
