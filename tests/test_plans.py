"""The physical plans keep the properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

from velolake.operators import rebalancing
from velolake.plans import live, loads, trips


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_panels_skip_names_and_coordinates(spark, small_dir):
    for panel in (trips.hourly_demand, trips.rider_split, trips.trips_by_day, trips.top_routes):
        schemas = [ln for ln in _formatted(panel(spark, small_dir)).splitlines() if ln.startswith("ReadSchema")]
        assert schemas, panel.__name__
        for ln in schemas:
            assert "station_name" not in ln and "start_lat" not in ln, panel.__name__


def test_dedup_limits_copies_before_the_shuffle(spark, small_dir):
    plan = _formatted(trips.trips_clean(spark, small_dir))
    assert "row_number(), 1, Partial" in plan


def test_no_cartesian_or_nested_loop_joins(spark, small_dir):
    for query in (
        trips.busiest_stations,
        trips.weekday_weekend_demand,
        live.lowest_availability,
        live.chronic_shortage,
        live.id_bridge_match_rate,
        live.accepted_windows,
        loads.quality_checks,
    ):
        plan = _executed(query(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, query.__name__


def test_latest_record_per_report_is_chosen_before_the_shuffle(spark, small_dir):
    reports = rebalancing.one_report_per_time(live.decoded_messages(spark, small_dir, keep_broker_columns=True))
    plan = _executed(reports)
    # The order of (time, partition, offset) has no fixed width, so each task sorts, then sends one row per report.
    assert "partial_max_by" in plan and "Window" not in plan and "Join" not in plan


def test_sample_is_limited_in_two_stages(spark, small_dir):
    silver = loads.cleaning.clean_trips(loads.read_trip_records(spark, small_dir))
    plan = _formatted(loads.stratified_sample(silver))
    assert plan.count("WindowGroupLimit") >= 2


def test_dashboard_reads_only_its_checkpointed_rows(spark, small_dir):
    plan = _executed(live.live_dashboard_snapshot(spark, small_dir))
    assert "FileScan" not in plan
