"""Lake-writing jobs: reference SQL, reruns and partition isolation."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows
from velolake.operators import quality
from velolake.plans import loads, loads_sql

CASES = [
    ("silver_partition_overwrite", loads_sql.SILVER_PARTITION_OVERWRITE),
    ("fact_trips_full_refresh", loads_sql.FACT_TRIPS_FULL_REFRESH),
    ("fact_trips_incremental", loads_sql.FACT_TRIPS_INCREMENTAL),
    ("gold_month_audit", loads_sql.GOLD_MONTH_AUDIT),
    ("fact_trips_by_month_write", loads_sql.FACT_TRIPS_BY_MONTH_WRITE),
    ("quality_checks", loads_sql.QUALITY_CHECKS),
    ("orphan_station_refs", loads_sql.ORPHAN_STATION_REFS),
    ("ci_sample_export", loads_sql.CI_SAMPLE_EXPORT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf_dir, name, sql):
    df = getattr(loads, name)(spark, sf_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_dir, name, sql):
    df = getattr(loads, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(odd_dir), sql))


def test_strict_mode_raises_on_failed_checks(spark, sf_dir):
    results = loads.quality_checks(spark, sf_dir)
    with pytest.raises(quality.QualityCheckError):
        quality.assert_checks_pass(results)
    quality.assert_checks_pass(results.where("passed"))


def test_ci_sample_rows_come_from_silver(spark, sf_dir):
    lake_dir = tempfile.mkdtemp(prefix="ci-sample-")
    loads.ci_sample_export(spark, sf_dir, lake_dir=lake_dir).collect()
    sample = spark.read.parquet(f"{lake_dir}/ci_sample")
    assert sample.columns == loads.cleaning.SILVER_COLUMNS
    silver = loads.cleaning.clean_trips(loads.read_trip_records(spark, sf_dir))
    assert sample.exceptAll(silver).count() == 0


def test_monthly_load_rerun_adds_nothing(spark, sf_dir):
    lake_dir = tempfile.mkdtemp(prefix="monthly-")
    first = loads.monthly_trip_load(spark, sf_dir, months=["202605", "202606"], lake_dir=lake_dir).collect()
    again = loads.monthly_trip_load(spark, sf_dir, months=["202606"], lake_dir=lake_dir).collect()
    assert again[0]["fact_rows_added"] == 0
    for col in ("silver_rows", "fact_rows_total", "dim_station_rows", "failed_checks"):
        assert again[0][col] == first[1][col]


def test_month_resolved_from_interval_start(spark, sf_dir):
    assert loads.resolve_month(None, dt.date(2026, 6, 1)) == "202606"
    assert loads.resolve_month("202605", dt.date(2026, 6, 1)) == "202605"
    rows = loads.monthly_trip_load(spark, sf_dir, interval_start=dt.date(2026, 5, 1)).collect()
    assert [r["source_month"] for r in rows] == ["202605"]
    assert rows[0]["fact_rows_added"] == rows[0]["silver_rows"]


def test_june_reload_leaves_may_partitions_alone(spark, sf_dir):
    lake_dir = tempfile.mkdtemp(prefix="silver-")
    once = {
        (r[0], r[1]): r[2]
        for r in loads.silver_partition_overwrite(spark, sf_dir, loads=["202605"], lake_dir=lake_dir).collect()
    }
    twice = {
        (r[0], r[1]): r[2]
        for r in loads.silver_partition_overwrite(
            spark, sf_dir, loads=["202606", "202606"], lake_dir=lake_dir
        ).collect()
    }
    for key, n in once.items():
        assert twice[key] == n


def test_salted_sample_equals_single_stage_top_n(spark, sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    silver = loads.cleaning.clean_trips(loads.read_trip_records(spark, sf_dir))
    order = [F.col(c).asc_nulls_first() for c in loads.cleaning.SILVER_COLUMNS if c not in loads.SILVER_PARTITIONS]
    w = Window.partitionBy(*loads.SILVER_PARTITIONS).orderBy(*order)
    direct = silver.withColumn("_n", F.row_number().over(w)).where("_n <= 150").drop("_n")
    got = loads.stratified_sample(silver)
    assert got.exceptAll(direct).count() == 0 and direct.exceptAll(got).count() == 0
