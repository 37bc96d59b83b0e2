"""The star-schema checks find planted faults; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from velolake.operators import quality

FACT = "ride_id string, start_station_id string, end_station_id string"
FAULTY = [
    ("R1", "S1", "S2"),
    ("R2", "GONE", "S1"),
    ("R3", "GONE", "LOST"),
    ("R4", None, None),
    ("R5", "S2", "S1"),
    ("R5", "S2", "S1"),
    ("R5", "S2", "S1"),
    (None, "S1", "S1"),
    (None, "S1", "S1"),
]


def failures(spark, fact, stations):
    results = quality.run_checks(spark.createDataFrame(fact, FACT), spark.createDataFrame(stations, "station_id string"))
    return results, {r["check_name"]: r["failures"] for r in results.collect()}


def test_planted_faults_are_counted(spark):
    results, found = failures(spark, FAULTY, [("S1",), ("S2",), ("S2",), (None,)])
    assert found == {
        "unique_dim_station_station_id": 1,
        "not_null_dim_station_station_id": 1,
        "unique_fact_trips_ride_id": 1,
        "not_null_fact_trips_ride_id": 2,
        "relationships_fact_trips_start_station_id": 2,
        "relationships_fact_trips_end_station_id": 1,
    }
    with pytest.raises(quality.QualityCheckError, match="relationships_fact_trips_start_station_id=2"):
        quality.assert_checks_pass(results)


def test_sound_and_empty_tables_pass(spark):
    for fact, stations in (([("R1", "S1", None)], [("S1",)]), ([], [])):
        results, found = failures(spark, fact, stations)
        assert found == dict.fromkeys(quality.CHECK_NAMES, 0)
        quality.assert_checks_pass(results)


def test_orphans_are_listed_by_side(spark):
    stations = spark.createDataFrame([("S1",), ("S2",), (None,)], "station_id string")
    found = quality.orphan_station_refs(spark.createDataFrame(FAULTY, FACT), stations).collect()
    assert sorted(map(tuple, found)) == [("R2", "start", "GONE"), ("R3", "end", "LOST"), ("R3", "start", "GONE")]
