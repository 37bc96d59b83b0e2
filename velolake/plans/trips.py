"""Runnable trip-side queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables (``trip_records.parquet`` ...).  Queries on
"the fact table" use the full rebuild of ``fact_trips`` from every source month,
which equals the table written by the full-refresh job.  Where a deployment keeps
that table (``velolake.plans.loads.Lake.read_fact``), panels take it as
``fact_table=`` and skip the rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import analytics, cleaning, forecast, marts
from velolake.session import checkpointed
from velolake.sources.tables import read_trip_records


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every monthly load."""
    return cleaning.clean_trips(read_trip_records(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table rebuilt from all source months, reading only the columns it needs."""
    raw = read_trip_records(spark, data_dir)
    return marts.fact_trips(cleaning.clean_trips(raw, cleaning.FACT_SOURCE_COLUMNS))


def _fact(spark: SparkSession, data_dir: str, fact_table: DataFrame | None) -> DataFrame:
    return fact_table if fact_table is not None else fact(spark, data_dir)


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end station sightings of every Silver trip."""
    return marts.station_sightings(silver(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension built from every sighting."""
    return marts.dim_station(sightings(spark, data_dir))


# --- layers -----------------------------------------------------------------


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: parsed, valid, one row per ride within each monthly load."""
    return silver(spark, data_dir)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact projection of every Silver row."""
    return fact(spark, data_dir)


def station_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver trip's start and end as station sightings."""
    return sightings(spark, data_dir)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip-side station ID with its latest name and coordinates."""
    return stations(spark, data_dir)


# --- dashboard panels ---------------------------------------------------------


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten station names with the most trip starts."""
    s = silver(spark, data_dir)
    return analytics.busiest_stations(marts.fact_trips(s), marts.dim_station(marts.station_sightings(s)))


def trips_by_day(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips per calendar day, through the calendar dimension."""
    return analytics.trips_by_day(_fact(spark, data_dir, fact_table), marts.dim_date(spark))


def rider_split(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips and share of trips for members and casual riders."""
    return analytics.rider_split(_fact(spark, data_dir, fact_table))


def duration_histogram(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trip durations up to 80 minutes in 40 two-minute bins."""
    return analytics.duration_histogram(_fact(spark, data_dir, fact_table))


# --- audits -------------------------------------------------------------------


def hourly_pivot(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips per hour of day for three chosen dates side by side, to spot missing hours."""
    return analytics.hourly_pivot(_fact(spark, data_dir, fact_table))


def daily_trips_by_region(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips per day and region over a date range, to check both regions arrived."""
    return analytics.daily_trips_by_region(_fact(spark, data_dir, fact_table))


def silver_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows by region and actual trip month, exposing rows leaked across months."""
    return analytics.silver_month_audit(silver(spark, data_dir))


def month_leak_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose trip month differs from the monthly load that brought them."""
    return analytics.month_leak_rows(silver(spark, data_dir))


def invalid_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows rejected by the valid-trip rule, each with its reason."""
    return cleaning.invalid_trip_rows(read_trip_records(spark, data_dir))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly load: raw, valid and kept rows, and copies removed."""
    return cleaning.dedup_report(read_trip_records(spark, data_dir))


def bronze_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct rides, unusable times and the span of start times."""
    return cleaning.bronze_file_counts(read_trip_records(spark, data_dir))


def station_rename_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-side stations seen under several names, with the name the dimension keeps."""
    sig = sightings(spark, data_dir)
    return analytics.station_rename_audit(sig, marts.dim_station(sig))


def duplicate_ride_ids(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Ride IDs occurring more than once in the fully built fact table."""
    return analytics.duplicate_ride_ids(_fact(spark, data_dir, fact_table))


# --- demand -------------------------------------------------------------------


def hourly_demand(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips by wall-clock hour of day."""
    return analytics.hourly_demand(_fact(spark, data_dir, fact_table))


def hourly_demand_by_rider(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Trips by hour of day, split by rider type."""
    return analytics.hourly_demand_by_rider(_fact(spark, data_dir, fact_table))


def weekday_weekend_demand(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Average trips per day on weekdays against weekends."""
    return analytics.weekday_weekend_demand(_fact(spark, data_dir, fact_table), marts.dim_date(spark))


def rider_share_by_month(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Member and casual trips and shares per trip month and region."""
    return analytics.rider_share_by_month(_fact(spark, data_dir, fact_table))


def station_daily_flow(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return analytics.station_daily_flow(_fact(spark, data_dir, fact_table))


def top_routes(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """The ten most travelled start-to-end station pairs with their mean duration."""
    return analytics.top_routes(_fact(spark, data_dir, fact_table))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile trip duration."""
    return analytics.approx_trip_duration_quantiles(_fact(spark, data_dir, fact_table))


def approx_active_stations_per_day(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Per day: approximate number of distinct stations used at either trip end."""
    return analytics.approx_active_stations_per_day(_fact(spark, data_dir, fact_table))


def rideable_share_by_month(spark: SparkSession, data_dir: str, fact_table: DataFrame | None = None) -> DataFrame:
    """Classic against electric bikes: trips and share per trip month and region."""
    return analytics.rideable_share_by_month(_fact(spark, data_dir, fact_table))


def daily_ridership_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's trips against the usual for its weekday and region, with rider mix and peak hour."""
    return analytics.daily_ridership_vs_usual(cleaning.clean_trips(read_trip_records(spark, data_dir), ["started_at", "member_casual"]))


def station_demand_forecast(
    spark: SparkSession, data_dir: str, train_from: dt.date = dt.date(2026, 5, 1), week_start: dt.date = dt.date(2026, 7, 25)
) -> DataFrame:
    """Departures per station and hour in the week from ``week_start``, forecast from the trips before it."""
    departures = cleaning.clean_trips(read_trip_records(spark, data_dir), ["started_at", "start_station_id"])
    return forecast.station_demand_forecast(checkpointed(forecast.departures_by_hour(departures)), train_from, week_start)
