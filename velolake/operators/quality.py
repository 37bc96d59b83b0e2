"""Data-quality checks on the star schema.

Six checks: uniqueness and not-NULL of ``dim_station.station_id`` and
``fact_trips.ride_id``, and that the fact's start and end stations exist in
``dim_station`` (NULL IDs pass).  Each check reports a failure count; a
separate strict call turns any failure into an exception.

The relationship checks first count fact rows per station ID (a partial
aggregate), so only one row per station meets the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_NAMES = [
    "unique_dim_station_station_id",
    "not_null_dim_station_station_id",
    "unique_fact_trips_ride_id",
    "not_null_fact_trips_ride_id",
    "relationships_fact_trips_start_station_id",
    "relationships_fact_trips_end_station_id",
]


class QualityCheckError(AssertionError):
    """At least one data-quality check failed."""


def _unique_and_not_null(df: DataFrame, column: str, table: str) -> DataFrame:
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.lit(1))).alias(
            f"unique_{table}_{column}"
        ),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias(f"not_null_{table}_{column}"),
    )


def _relationship(fact: DataFrame, stations: DataFrame, column: str) -> DataFrame:
    per_id = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_id.join(
        stations.select(F.col("station_id").alias(column)), column, "left_anti"
    )
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(f"relationships_fact_trips_{column}")
    )


def run_checks(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per check: ``check_name``, ``failures``, ``passed``."""
    parts = [
        _unique_and_not_null(stations, "station_id", "dim_station"),
        _unique_and_not_null(fact, "ride_id", "fact_trips"),
        _relationship(fact, stations, "start_station_id"),
        _relationship(fact, stations, "end_station_id"),
    ]
    rows = None
    for p in parts:
        long = p.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failures")) for c in p.columns])
            ).alias("r")
        ).select("r.*")
        rows = long if rows is None else rows.unionByName(long)
    return rows.withColumn("passed", F.col("failures") == 0)


def assert_checks_pass(results: DataFrame) -> None:
    """Strict mode: raise when any check has failures."""
    failed = results.where(F.col("failures") > 0).select("check_name", "failures").collect()
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in failed)
        raise QualityCheckError(f"data-quality checks failed: {detail}")


def orphan_station_refs(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Fact rows whose start or end station ID is missing from the dimension, one row per side."""
    sides = fact.select(
        "ride_id",
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("side"), F.col("start_station_id").alias("station_id")),
                F.struct(F.lit("end").alias("side"), F.col("end_station_id").alias("station_id")),
            )
        ),
    ).where(F.col("station_id").isNotNull())
    return sides.join(stations.select("station_id"), "station_id", "left_anti").select(
        "ride_id", "side", "station_id"
    )
