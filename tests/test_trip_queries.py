"""Trip-side queries against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from velolake.plans import trips, trips_sql

CASES = [
    ("trips_clean", trips_sql.TRIPS_CLEAN),
    ("fact_trips", trips_sql.FACT_TRIPS),
    ("station_sightings", trips_sql.STATION_SIGHTINGS),
    ("dim_station", trips_sql.DIM_STATION),
    ("busiest_stations", trips_sql.BUSIEST_STATIONS),
    ("trips_by_day", trips_sql.TRIPS_BY_DAY),
    ("rider_split", trips_sql.RIDER_SPLIT),
    ("duration_histogram", trips_sql.DURATION_HISTOGRAM),
    ("hourly_pivot", trips_sql.HOURLY_PIVOT),
    ("daily_trips_by_region", trips_sql.DAILY_TRIPS_BY_REGION),
    ("silver_month_audit", trips_sql.SILVER_MONTH_AUDIT),
    ("month_leak_rows", trips_sql.MONTH_LEAK_ROWS),
    ("invalid_trip_rows", trips_sql.INVALID_TRIP_ROWS),
    ("dedup_report", trips_sql.DEDUP_REPORT),
    ("bronze_file_counts", trips_sql.BRONZE_FILE_COUNTS),
    ("station_rename_audit", trips_sql.STATION_RENAME_AUDIT),
    ("duplicate_ride_ids", trips_sql.DUPLICATE_RIDE_IDS),
    ("hourly_demand", trips_sql.HOURLY_DEMAND),
    ("hourly_demand_by_rider", trips_sql.HOURLY_DEMAND_BY_RIDER),
    ("weekday_weekend_demand", trips_sql.WEEKDAY_WEEKEND_DEMAND),
    ("rider_share_by_month", trips_sql.RIDER_SHARE_BY_MONTH),
    ("station_daily_flow", trips_sql.STATION_DAILY_FLOW),
    ("top_routes", trips_sql.TOP_ROUTES),
    ("rideable_share_by_month", trips_sql.RIDEABLE_SHARE_BY_MONTH),
    ("daily_ridership_vs_usual", trips_sql.DAILY_RIDERSHIP_VS_USUAL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, duck, sf_dir, name, sql):
    df = getattr(trips, name)(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    from tests.conftest import duck_for

    df = getattr(trips, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(odd_dir), sql))


def test_approx_quantiles_within_rank_bound(spark, duck, sf_dir):
    exact = {r[0]: r[1] for r in duck.execute(trips_sql.DAILY_DURATIONS).fetchall()}
    got = trips.approx_trip_duration_quantiles(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        xs = exact[row["start_date_key"]]
        n = len(xs)
        assert row["trips"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            r = -(-q * n // 1)  # ceil(q * n)
            ok = [j for j in range(1, n + 1) if xs[j - 1] == v and abs(j - r) <= 0.01 * n]
            assert ok or xs[int(r) - 1] == v, (row, q)


def test_approx_active_stations_within_five_percent(spark, duck, sf_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck.execute(trips_sql.EXACT_ACTIVE_STATIONS_PER_DAY).fetchall()}
    got = trips.approx_active_stations_per_day(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        trips_exact, distinct_exact = exact[row["start_date_key"]]
        assert row["trips"] == trips_exact
        assert abs(row["active_stations"] - distinct_exact) <= 0.05 * distinct_exact


def test_entry_columns(spark, small_dir):
    df = trips.busiest_stations(spark, small_dir)
    assert [f.name for f in df.schema.fields] == ["rank", "station_name", "trip_count"]
    ranks = [r["rank"] for r in df.collect()]
    assert ranks == list(range(1, len(ranks) + 1))
