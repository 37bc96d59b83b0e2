"""The demand forecast against plain means and made-up demand, and which copy of a ride is kept."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from velolake.operators import cleaning, forecast
from velolake.plans import trips

START, WEEK = dt.date(2026, 5, 1), dt.date(2026, 7, 25)


def plain_error(counts, train_from, week_start):
    """Squared error of the forecast, and that of each station's training mean for the same hour of day."""
    days = (week_start - train_from).days
    rows = forecast.station_demand_forecast(counts, train_from, week_start).collect()
    means = {}
    for r in counts.collect():
        if train_from <= r.hour_start.date() < week_start:
            means[r.station_id, r.hour_start.hour] = means.get((r.station_id, r.hour_start.hour), 0) + r.departures / days
    own = sum((r.predicted_departures - r.actual_departures) ** 2 for r in rows)
    plain = sum((means.get((r.station_id, r.hour_start.hour), 0) - r.actual_departures) ** 2 for r in rows)
    return own, plain, rows, {s for s, _ in means}


@pytest.mark.parametrize("week", [WEEK, dt.date(2026, 6, 20), dt.date(2026, 5, 4)])
def test_forecast_is_no_worse_than_the_plain_mean(spark, sf_dir, week):
    counts = forecast.departures_by_hour(trips.silver(spark, sf_dir)).cache()
    own, plain, rows, stations = plain_error(counts, START, week)
    assert own <= 1.001 * plain
    hours = {dt.datetime.combine(week, dt.time()) + dt.timedelta(hours=i) for i in range(168)}
    assert {(r.station_id, r.hour_start) for r in rows} == {(s, h) for s in stations for h in hours} and len(rows) == 168 * len(stations)
    assert all(r.predicted_departures >= 0 for r in rows)


def test_a_weekend_pattern_is_learned(spark):
    """Two made-up stations that are busy at noon on weekends and nearly idle otherwise."""
    rng, rows = random.Random(1), []
    for day in (START + dt.timedelta(i) for i in range(92)):
        for station in ("a", "b"):
            for hour in (8, 12):
                n = rng.randint(8, 12) if day.weekday() > 4 and hour == 12 else rng.randint(0, 2)
                if n:
                    rows.append((station, dt.datetime.combine(day, dt.time(hour)), n))
    own, plain, *_ = plain_error(spark.createDataFrame(rows, "station_id string, hour_start timestamp_ntz, departures long"), START, WEEK)
    assert own < 0.2 * plain


def test_later_trips_do_not_matter(spark, small_dir):
    counts = forecast.departures_by_hour(trips.silver(spark, small_dir)).cache()
    past = forecast.between(counts, dt.date(2000, 1, 1), WEEK)
    both = [
        {(r.station_id, r.hour_start): pytest.approx(r.predicted_departures) for r in forecast.station_demand_forecast(c, START, WEEK).collect()} for c in (counts, past)
    ]
    assert both[0] == both[1]
    assert forecast.station_demand_forecast(counts.limit(0), START, WEEK).count() == 0


def test_the_smallest_of_tied_copies_stays(spark):
    """Copies of one made-up ride that differ in a single column; a missing value comes last."""
    names = ["member_casual", "start_station_id", "end_station_id", "rideable_type", "source_file", "start_station_name", "end_station_name"]
    schema = "ride_id string, started_at string, ended_at string, start_lat double, start_lng double, end_lat double, end_lng double, source_month string, "
    schema += ", ".join(f"{n} string" for n in names)
    times = ("2026-05-02 08:00:00", "2026-05-02 08:10:00")
    rows, wanted = [], {}
    for i, name in enumerate(names):
        # The smaller value goes with larger or missing ones in all columns that count less.
        for value, rest in ((None, "a"), ("x", "a"), ("b", None if i % 2 else "z")):
            rows.append((f"ride-{name}", *times, 1.0, 1.0, 1.0, 1.0, "202605", *["same"] * i, value, *[rest] * (len(names) - i - 1)))
        wanted[f"ride-{name}"] = "b"
    kept = cleaning.keep_earliest_per_ride(cleaning.parse_trip_rows(spark.createDataFrame(rows, schema))).collect()
    assert {r.ride_id: r[r.ride_id.removeprefix("ride-")] for r in kept} == wanted
