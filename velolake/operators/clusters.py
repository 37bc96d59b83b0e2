"""Spatial grouping of chronically empty stations, to plan rebalancing routes.

A feed station is chronically empty when at least ``min_empty_share`` of its
5-minute windows averaged zero bikes.  Stations are placed on a square grid of
``cell_meters`` cells by their latest listed coordinates, and each occupied
cell is one cluster.  Everything is grouped aggregates keyed by station and
then by cell; no pairwise distances are computed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.bridge import distinct_documents

METERS_PER_DEGREE_LAT = 111_320.0


def latest_locations(docs: DataFrame) -> DataFrame:
    """Latest listed coordinates per feed station (listings without both are skipped)."""
    rows = distinct_documents(docs).select(F.col("last_updated"), F.explode("data.stations").alias("s"))
    located = rows.where(
        F.col("s.station_id").isNotNull() & F.col("s.lat").isNotNull() & F.col("s.lon").isNotNull()
    )
    latest = located.groupBy(F.col("s.station_id").alias("station_id")).agg(
        F.max(F.struct("last_updated", F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"))).alias("_l")
    )
    return latest.select("station_id", F.col("_l.lat").alias("lat"), F.col("_l.lon").alias("lon"))


def empty_station_clusters(
    availability: DataFrame,
    docs: DataFrame,
    min_empty_share: float = 0.2,
    cell_meters: float = 1000.0,
) -> DataFrame:
    per_station = availability.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("avg_bikes_available") == 0, F.lit(1))).alias("empty_windows"),
    )
    chronic = per_station.where(
        (F.col("empty_windows") > 0) & (F.col("empty_windows") >= F.col("windows") * F.lit(min_empty_share))
    )
    located = chronic.join(latest_locations(docs), "station_id", "inner")
    lat_step = cell_meters / METERS_PER_DEGREE_LAT
    # One width for all cells of a row, that of its middle, so that columns stay straight within the row.
    middle = F.radians((F.col("cell_y") + 0.5) * lat_step)
    lon_step = lat_step / F.greatest(F.cos(middle), F.lit(math.cos(math.radians(80))))
    cells = located.withColumn("cell_y", F.floor(F.col("lat") / lat_step)).withColumn(
        "cell_x", F.floor(F.col("lon") / lon_step)
    )
    grouped = cells.groupBy("cell_y", "cell_x").agg(
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("empty_windows").cast("bigint").alias("empty_windows"),
        F.sum("windows").cast("bigint").alias("windows"),
        F.sort_array(F.collect_list("station_id")).alias("station_ids"),
    )
    return grouped.select(
        F.format_string("%d:%d", "cell_y", "cell_x").alias("cluster_id"),
        "center_lat",
        "center_lon",
        "stations",
        "empty_windows",
        (F.col("empty_windows") / F.col("windows")).alias("empty_share"),
        F.bround(F.col("empty_windows") * 5 / 60.0, 1).alias("hours_empty"),
        "station_ids",
    )
