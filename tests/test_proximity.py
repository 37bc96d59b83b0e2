"""Neighbour search on a sphere and shortages without an alternative.  All places are made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.conftest import spark_rows
from velolake.operators import proximity
from velolake.plans import live


def metres(a, b):
    """Great-circle distance from the angle between the two directions."""
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((x2 - x1) / 2) ** 2 + math.cos(x1) * math.cos(x2) * math.sin((y2 - y1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("centre", [(40.7, -74.0), (0.0, 180.0), (89.999, 10.0), (-45.0, 0.0)])
@pytest.mark.parametrize("radius", [120.0, 900.0, 30_000_000.0])
def test_near_places_match_all_pairs(spark, centre, radius):
    """Points around a city, the date line, a pole and the first meridian, so that all kinds of cell borders occur."""
    rng = random.Random(radius)
    places = set()
    while len(places) < 60:
        lat, lon = centre[0] + rng.uniform(-0.01, 0.01), centre[1] + rng.uniform(-0.01, 0.01) * (1 if centre[0] < 80 else 9000)
        places.add((max(min(lat, 90.0), -90.0), (lon + 180) % 360 - 180))
    frame = spark.createDataFrame(sorted(places), "lat double, lon double")
    found = {((r.lat, r.lon), (r.near_lat, r.near_lon)) for r in proximity.near_places(frame, radius).collect()}
    assert found == {(a, b) for a in places for b in places if a != b and metres(a, b) <= radius}


def test_who_counts_as_an_alternative(spark):
    """Two empty stations at one place, a stocked one 300 m away in the first window only, and one without a position."""
    at = [dt.datetime(2026, 9, 1, 8, 5 * i) for i in range(3)]
    rows = [("a", at[0], 0.0), ("a", at[1], 0.0), ("a", at[2], 0.0), ("b", at[0], 0.0), ("b", at[2], 0.4)]
    rows += [("c", at[0], 2.0), ("c", at[1], None), ("lost", at[0], 0.0), ("full", at[0], 9.0)]
    windows = spark.createDataFrame(rows, "station_id string, window_start timestamp, avg_bikes_available double")
    places = [("a", 40.7, -74.0), ("b", 40.7, -74.0), ("c", 40.7027, -74.0), ("full", 41.0, -74.0)]
    places = spark.createDataFrame(places, "station_id string, lat double, lon double")
    found = {r[0]: r[1:] for r in spark_rows(proximity.shortage_without_alternative(windows, places))}
    assert found == {"a": (3, 1, round(5 / 60, 6)), "b": (1, 0, 0.0), "lost": (1, None, None)}


def test_a_larger_radius_never_strands_more(spark, small_dir):
    found = [{r.station_id: r.stranded_windows for r in live.shortage_without_alternative(spark, small_dir, m).collect()} for m in (0, 400, 3000)]
    assert found[0].keys() == found[1].keys() == found[2].keys()
    assert all((found[0][s] or 0) >= (found[1][s] or 0) >= (found[2][s] or 0) for s in found[0])


def test_flows_add_up_to_the_change_in_stock(spark, small_dir):
    from velolake.operators.rebalancing import one_report_per_time

    decoded = live.decoded_messages(spark, small_dir, keep_broker_columns=True)
    stock = {}
    for r in one_report_per_time(decoded.where("event_time IS NOT NULL")).orderBy("last_reported").collect():
        stock.setdefault(r.station_id, []).append(r.bikes)
    change = dict.fromkeys((s for s, bikes in stock.items() if len(bikes) > 1), 0)
    for r in live.organic_station_flow(spark, small_dir).collect():
        change[r.station_id] += r.bikes_returned - r.bikes_taken + r.excluded_bikes
    assert change == {s: stock[s][-1] - stock[s][0] for s in change}
