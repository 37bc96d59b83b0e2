"""Batch jobs that write the lake: Silver, the fact table, the CI sample, the monthly load.

Each job writes under a fresh folder of its own below ``spark.checkpoint.dir``
(see :mod:`velolake.session`), or under ``lake_dir`` when one is given, and
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.operators import analytics, cleaning, marts, merge, quality
from velolake.operators.marts import FACT_COLUMNS
from velolake.session import new_run_dir
from velolake.sources.tables import read_trip_records

SILVER_SCHEMA = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, region string, source_month string, trip_month string"
)
SILVER_PARTITIONS = ["region", "source_month"]

FACT_SCHEMA = (
    "ride_id string, start_date_key date, end_date_key date, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, start_station_id string, end_station_id string, rideable_type string, "
    "member_casual string, region string, duration_minutes bigint, trip_month string"
)
FACT_PARTITIONS = ["trip_month"]

DIM_STATION_SCHEMA = "station_id string, station_name string, lat double, lng double"

DEFAULT_MONTHS = ("202605", "202606", "202607")
SAMPLE_ROWS_PER_STRATUM = 150


class Lake:
    """Paths of one lake: Silver, the fact table, the station dimension, check results."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_path = f"{self.root}/silver"
        self.fact_path = f"{self.root}/fact_trips"
        self.dim_station_path = f"{self.root}/dim_station"
        self.checks_path = f"{self.root}/check_results"

    def staging(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"

    def silver(self) -> DataFrame | None:
        return merge.read_or_none(self.spark, self.silver_path, SILVER_SCHEMA)

    def fact(self) -> DataFrame | None:
        return merge.read_or_none(self.spark, self.fact_path, FACT_SCHEMA)

    def read_fact(self) -> DataFrame:
        return merge.read_partitioned(self.spark, self.fact_path, FACT_SCHEMA).select(*FACT_COLUMNS)

    def read_silver(self) -> DataFrame:
        return merge.read_partitioned(self.spark, self.silver_path, SILVER_SCHEMA).select(
            *cleaning.SILVER_COLUMNS
        )

    def read_dim_station(self) -> DataFrame:
        return self.spark.read.schema(DIM_STATION_SCHEMA).parquet(self.dim_station_path)


def _lake(spark: SparkSession, label: str, lake_dir: str | None) -> Lake:
    return Lake(spark, lake_dir or new_run_dir(spark, label))


# --- Silver ------------------------------------------------------------------------------


def write_silver(lake: Lake, silver: DataFrame, source_month: str) -> None:
    """Publish the Silver rows of one monthly load, replacing all that an earlier load of the month left."""

    def files() -> set[str]:
        table = lake.silver()
        return {f for f in table.inputFiles() if f"/source_month={source_month}/" in f} if table is not None else set()

    earlier = files()
    merge.write_partitions(silver, lake.silver_path, SILVER_PARTITIONS)
    # What is still there belongs to regions that the month no longer has.
    for folder in {f.rpartition("/")[0] for f in earlier & files()}:
        values = dict(part.split("=", 1) for part in folder.split("/")[-len(SILVER_PARTITIONS) :])
        merge.replace_partition(silver.limit(0), lake.silver_path, values)


def silver_for_month(raw: DataFrame, source_month: str, columns: list[str] | None = None) -> DataFrame:
    """Silver rows of one monthly load."""
    return cleaning.clean_trips(raw.where(F.col("source_month") == F.lit(source_month)), columns)


def silver_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    loads: Sequence[str] = ("202605", "202606", "202606"),
    lake_dir: str | None = None,
) -> DataFrame:
    """Load months one after another (June twice) and count Silver rows per partition."""
    lake = _lake(spark, "silver-overwrite", lake_dir)
    raw = read_trip_records(spark, data_dir)
    for month in loads:
        write_silver(lake, silver_for_month(raw, month), month)
    return lake.read_silver().groupBy("region", "source_month").agg(F.count(F.lit(1)).alias("trip_count"))


# --- the fact table ----------------------------------------------------------------------


def fact_full_refresh(lake: Lake, silver: DataFrame) -> None:
    """Rebuild the fact table from all Silver rows, replacing it in full."""
    (
        marts.fact_trips(silver)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(lake.fact_path)
    )


def fact_incremental_load(lake: Lake, new_fact: DataFrame) -> int:
    """Add fact rows above the loaded maximum ``trip_month``; returns the rows added.

    An empty or missing target takes everything.  Otherwise only rows whose
    ``trip_month`` is strictly above the maximum already loaded are added, each
    replacing target rows with the same ``ride_id``.  New rows land in new
    ``trip_month`` partitions (they are all above the mark); the only existing
    partitions rewritten are those holding a replaced ride ID, and they are
    rebuilt from a staged copy rather than from the files being replaced.
    """
    spark = lake.spark
    target = lake.fact()
    mark = merge.high_water_mark(target, "trip_month")
    added = merge.incremental_rows(new_fact, mark, "trip_month").select(*FACT_COLUMNS)
    staged_path = lake.staging("fact-added")
    added.write.parquet(staged_path)
    added = spark.read.parquet(staged_path)
    n_added = added.count()
    if n_added == 0:
        if target is None:  # a first run with nothing to load still creates the table
            added.write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(lake.fact_path)
        return 0
    if mark is not None:
        keys = added.select("ride_id").distinct()
        hit = target.select("ride_id", "trip_month").join(keys, "ride_id", "left_semi")
        months = [r[0] for r in hit.select("trip_month").distinct().collect()]
        if months:
            survivors = (
                target.where(F.col("trip_month").isin(months))
                .join(keys, "ride_id", "left_anti")
                .select(*FACT_COLUMNS)
            )
            kept_path = lake.staging("fact-kept")
            survivors.write.parquet(kept_path)
            survivors = spark.read.parquet(kept_path)
            for month in months:
                merge.replace_partition(survivors.where(F.col("trip_month") == month), lake.fact_path, {"trip_month": month})
    added.write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(lake.fact_path)
    return n_added


def fact_trips_full_refresh(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rebuild the fact table from every Silver row, replacing it in full; read it back."""
    lake = _lake(spark, "fact-full", lake_dir)
    raw = read_trip_records(spark, data_dir)
    fact_full_refresh(lake, cleaning.clean_trips(raw, cleaning.FACT_SOURCE_COLUMNS))
    return lake.read_fact()


def _incremental_lake(spark: SparkSession, data_dir: str, months: Sequence[str], lake_dir: str | None) -> Lake:
    lake = _lake(spark, "fact-incremental", lake_dir)
    raw = read_trip_records(spark, data_dir)
    for month in months:
        fact_incremental_load(
            lake, marts.fact_trips(silver_for_month(raw, month, cleaning.FACT_SOURCE_COLUMNS))
        )
    return lake


def fact_trips_incremental(
    spark: SparkSession, data_dir: str, months: Sequence[str] = DEFAULT_MONTHS, lake_dir: str | None = None
) -> DataFrame:
    """The fact table after loading each month in turn with the high-water-mark rule."""
    return _incremental_lake(spark, data_dir, months, lake_dir).read_fact()


def gold_month_audit(
    spark: SparkSession, data_dir: str, months: Sequence[str] = DEFAULT_MONTHS, lake_dir: str | None = None
) -> DataFrame:
    """Audit the incrementally loaded fact table by region and start month."""
    return analytics.gold_month_audit(_incremental_lake(spark, data_dir, months, lake_dir).read_fact())


def fact_trips_by_month_write(
    spark: SparkSession, data_dir: str, rewrite_month: str = "202606", lake_dir: str | None = None
) -> DataFrame:
    """Write the fact partitioned by trip month, rewrite one month, read back and total per month."""
    lake = _lake(spark, "fact-by-month", lake_dir)
    staged = lake.staging("fact")
    raw = read_trip_records(spark, data_dir)
    marts.fact_trips(cleaning.clean_trips(raw, cleaning.FACT_SOURCE_COLUMNS)).write.parquet(staged)
    fact = spark.read.parquet(staged)
    fact.write.partitionBy(*FACT_PARTITIONS).parquet(lake.fact_path)
    merge.write_partitions(
        fact.where(F.col("trip_month") == F.lit(rewrite_month)), lake.fact_path, FACT_PARTITIONS
    )
    return lake.read_fact().groupBy("trip_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_minutes").cast("bigint").alias("duration_sum"),
    )


# --- checks ------------------------------------------------------------------------------


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six star-schema checks after a full build, reported without raising."""
    silver = cleaning.clean_trips(read_trip_records(spark, data_dir))
    fact = marts.fact_trips(silver)
    stations = marts.dim_station(marts.station_sightings(silver))
    return quality.run_checks(fact, stations)


def orphan_station_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose start or end station is missing from the station dimension."""
    silver = cleaning.clean_trips(read_trip_records(spark, data_dir))
    return quality.orphan_station_refs(
        marts.fact_trips(silver), marts.dim_station(marts.station_sightings(silver))
    )


# --- the CI sample ---------------------------------------------------------------------------


SAMPLE_SALT_BUCKETS = 64


def stratified_sample(silver: DataFrame, per_stratum: int = SAMPLE_ROWS_PER_STRATUM) -> DataFrame:
    """At most ``per_stratum`` Silver rows per (region, source_month), unchanged.

    The rows kept are each stratum's first ``per_stratum`` in a fixed order.  A
    stratum may hold a large share of all rows, so the top-n runs in two
    stages: first per (stratum, salt bucket of the ride ID), then per stratum
    over at most ``per_stratum`` rows from each bucket.  Each stage is a
    ``row_number() <= n`` filter that Spark also pre-limits per task before its
    shuffle.  The result equals a single top-n per stratum, because every row of
    a stratum's top-n is among its own bucket's top-n.
    """
    order = [F.col(c).asc_nulls_first() for c in cleaning.SILVER_COLUMNS if c not in SILVER_PARTITIONS]
    salted = silver.withColumn("_salt", F.pmod(F.xxhash64("ride_id"), F.lit(SAMPLE_SALT_BUCKETS)))
    per_bucket = Window.partitionBy(*SILVER_PARTITIONS, "_salt").orderBy(*order)
    first = salted.withColumn("_n", F.row_number().over(per_bucket)).where(F.col("_n") <= per_stratum)
    per_stratum_w = Window.partitionBy(*SILVER_PARTITIONS).orderBy(*order)
    return (
        first.drop("_n", "_salt")
        .withColumn("_n", F.row_number().over(per_stratum_w))
        .where(F.col("_n") <= per_stratum)
        .drop("_n")
    )


def ci_sample_export(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the stratified sample as one plain Parquet dataset and report stratum sizes."""
    lake = _lake(spark, "ci-sample", lake_dir)
    path = f"{lake.root}/ci_sample"
    sample = stratified_sample(cleaning.clean_trips(read_trip_records(spark, data_dir)))
    # The sample is bounded (per_stratum rows per stratum), so one file is safe.
    sample.select(*cleaning.SILVER_COLUMNS).coalesce(1).write.parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("region", "source_month").agg(F.count(F.lit(1)).alias("sample_rows"))


# --- the monthly job --------------------------------------------------------------------------


def resolve_month(month: str | None, interval_start: _dt.date | None) -> str:
    """The month to load: explicit, else the month of the scheduled interval's start."""
    if month:
        return month
    if interval_start is None:
        raise ValueError("give a month or the start of the scheduled interval")
    return interval_start.strftime("%Y%m")


def run_month(lake: Lake, raw: DataFrame, month: str) -> dict:
    """One monthly run: Silver for the month, incremental fact, station dimension, checks."""
    spark = lake.spark
    silver_m = silver_for_month(raw, month)
    write_silver(lake, silver_m, month)
    silver_rows = lake.read_silver().where(F.col("source_month") == F.lit(month)).count()
    added = fact_incremental_load(lake, marts.fact_trips(lake.read_silver().where(F.col("source_month") == F.lit(month))))
    stations = marts.dim_station(marts.station_sightings(lake.read_silver()))
    stations.write.mode("overwrite").parquet(lake.dim_station_path)
    fact = lake.read_fact()
    dim = lake.read_dim_station()
    checks = quality.run_checks(fact, dim).withColumn("source_month", F.lit(month))
    merge.write_partitions(checks, lake.checks_path, ["source_month"])
    stored = spark.read.schema("check_name string, failures bigint, passed boolean, source_month string").parquet(
        lake.checks_path
    ).where(F.col("source_month") == F.lit(month))
    return {
        "source_month": month,
        "silver_rows": silver_rows,
        "fact_rows_added": added,
        "fact_rows_total": fact.count(),
        "dim_station_rows": dim.count(),
        "failed_checks": stored.where(F.col("failures") > 0).count(),
    }


RUN_LOG_SCHEMA = (
    "source_month string, silver_rows bigint, fact_rows_added bigint, fact_rows_total bigint, "
    "dim_station_rows bigint, failed_checks bigint"
)


def monthly_trip_load(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    interval_start: _dt.date | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the monthly job for each month in order on one lake; one result row per run."""
    lake = _lake(spark, "monthly-load", lake_dir)
    if months is None:
        months = [resolve_month(None, interval_start)] if interval_start else list(DEFAULT_MONTHS)
    raw = read_trip_records(spark, data_dir)
    log = [run_month(lake, raw, m) for m in months]
    return spark.createDataFrame([tuple(r.values()) for r in log], RUN_LOG_SCHEMA)
