"""Trip demand against bike availability, per trip-side station and hour of day.

Trips are New York wall-clock readings; availability windows are UTC instants,
converted to the New York hour of day.  The two sources need not cover the same
dates, so they are related by hour of day.  Both sides are aggregated to one
row per (station, hour) before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.times import local_wallclock


def hourly_demand_per_station(fact: DataFrame) -> DataFrame:
    """Departures per station and hour, and the days from the station's first departure to its last.

    Days without a departure in an hour count for that hour too, so quiet hours don't look busy.
    """
    starts = fact.where(F.col("start_station_id").isNotNull())
    hourly = starts.groupBy(
        F.col("start_station_id").alias("station_id"), F.hour("started_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.min("start_date_key").alias("first_day"),
        F.max("start_date_key").alias("last_day"),
    )
    station = Window.partitionBy("station_id")
    days = F.date_diff(F.max("last_day").over(station), F.min("first_day").over(station)) + 1
    return hourly.select("station_id", "hour", "departures", days.alias("days_in_use"))


def hourly_availability_per_station(availability: DataFrame, bridge: DataFrame) -> DataFrame:
    mapped = availability.join(
        bridge.where(F.col("short_name").isNotNull()).select(
            F.col("gbfs_station_id").alias("station_id"), "short_name"
        ),
        "station_id",
        "inner",
    )
    avg = F.col("avg_bikes_available")
    return mapped.groupBy(
        F.col("short_name").alias("station_id"),
        F.hour(local_wallclock("window_start")).cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(avg).alias("avg_bikes_available"),
        (F.count(F.when(avg == 0, F.lit(1))) / F.count(F.lit(1))).alias("empty_window_share"),
    )


def demand_vs_availability_hourly(fact: DataFrame, availability: DataFrame, bridge: DataFrame) -> DataFrame:
    demand = hourly_demand_per_station(fact)
    supply = hourly_availability_per_station(availability, bridge)
    joined = demand.join(supply, ["station_id", "hour"], "inner")
    return joined.select(
        "station_id",
        "hour",
        "departures",
        (F.col("departures") / F.col("days_in_use")).alias("avg_daily_departures"),
        "windows",
        "avg_bikes_available",
        "empty_window_share",
    )
