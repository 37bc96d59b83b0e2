"""Silver -> star schema: ``fact_trips``, ``station_sightings``, ``dim_station``, ``dim_date``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.times import minute_boundaries

FACT_COLUMNS = [
    "ride_id",
    "start_date_key",
    "end_date_key",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "rideable_type",
    "member_casual",
    "region",
    "trip_month",
    "duration_minutes",
]

DIM_STATION_COLUMNS = ["station_id", "station_name", "lat", "lng"]

# The calendar dimension covers these days, both ends included.
CALENDAR_FIRST_DAY = _dt.date(2025, 1, 1)
CALENDAR_LAST_DAY = _dt.date(2030, 12, 31)


def fact_trips(silver: DataFrame) -> DataFrame:
    """One fact row per Silver row, with date keys and minute boundaries crossed."""
    return silver.select(
        "ride_id",
        F.to_date("started_at").alias("start_date_key"),
        F.to_date("ended_at").alias("end_date_key"),
        "started_at",
        "ended_at",
        "start_station_id",
        "end_station_id",
        "rideable_type",
        "member_casual",
        "region",
        "trip_month",
        minute_boundaries("started_at", "ended_at").cast("bigint").alias("duration_minutes"),
    )


def station_sightings(silver: DataFrame) -> DataFrame:
    """Each trip's start and end as station sightings, scanning Silver once.

    The two ends become a two-element array that is exploded in place, so the
    Silver plan (and its deduplication shuffle) runs once rather than once per
    side as a union would.
    """
    def side(prefix: str, time_col: str, label: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("station_name"),
            F.col(f"{prefix}_lat").alias("lat"),
            F.col(f"{prefix}_lng").alias("lng"),
            F.col(time_col).alias("event_time"),
            F.lit(label).alias("side"),
        )

    both = silver.select(
        F.inline(F.array(side("start", "started_at", "start"), side("end", "ended_at", "end")))
    )
    return both.where(F.col("station_id").isNotNull())


def _latest_non_null(value: str) -> Column:
    """The value of the latest sighting where it is not NULL; ties go to the greatest value."""
    return (
        F.max(F.when(F.col(value).isNotNull(), F.struct(F.col("event_time"), F.col(value))))
        .getField(value)
        .alias(value)
    )


def dim_station(sightings: DataFrame) -> DataFrame:
    """One row per trip-side station ID, each attribute from its own latest sighting.

    A plain grouped aggregate: partial aggregation on the map side collapses a
    hub station's millions of sightings to one row per task before the shuffle.
    """
    return sightings.groupBy("station_id").agg(
        _latest_non_null("station_name"),
        _latest_non_null("lat"),
        _latest_non_null("lng"),
    )


def dim_date(
    spark: SparkSession,
    first_day: _dt.date = CALENDAR_FIRST_DAY,
    last_day: _dt.date = CALENDAR_LAST_DAY,
) -> DataFrame:
    """The calendar dimension: one row per day, weekday with Sunday = 0."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias(
            "date_key"
        )
    )
    dow = (F.dayofweek("date_key") - 1).cast("bigint")
    return days.select(
        "date_key",
        F.year("date_key").cast("bigint").alias("year"),
        F.month("date_key").cast("bigint").alias("month"),
        F.dayofmonth("date_key").cast("bigint").alias("day"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    )
