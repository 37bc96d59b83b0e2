"""Stations within walking distance of each other, and shortages without an alternative nearby.

Places are points on a sphere, put into cubic cells as wide as the straight line that belongs to the radius.  Two near
places are then in the same or in adjacent cells, also across the poles and the 180th meridian, so only
those are compared by their exact distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.operators.availability import WINDOW_SECONDS, is_empty

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres along the surface of a sphere, by the haversine formula."""
    half_lat, half_lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat, other_lat), (lon, other_lon)))
    h = half_lat * half_lat + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_places(places: DataFrame, radius_m: float) -> DataFrame:
    """Ordered pairs of different places (lat, lon) at most ``radius_m`` apart: lat, lon, near_lat, near_lon."""
    # A margin of a millimetre keeps pairs at the very limit within adjacent cells.
    cell = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2)) + 0.001
    level = F.cos(F.radians("lat"))
    axes = (level * F.cos(F.radians("lon")), level * F.sin(F.radians("lon")), F.sin(F.radians("lat")))
    own = places.select("lat", "lon", *[F.floor(axis * EARTH_RADIUS_M / cell).alias(f"c{i}") for i, axis in enumerate(axes)])
    around = own.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})
    for i in range(3):
        around = around.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"c{i}") + step for step in (-1, 0, 1)])))
    pairs = own.join(around, ["c0", "c1", "c2"])
    different = (F.col("lat") != F.col("near_lat")) | (F.col("lon") != F.col("near_lon"))
    distance = great_circle_m(*[F.col(c) for c in ("lat", "lon", "near_lat", "near_lon")])
    return pairs.where(different & (distance <= radius_m)).select("lat", "lon", "near_lat", "near_lon")


def shortage_without_alternative(availability: DataFrame, locations: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Per station that was ever empty: its empty windows and those in which no station near it had a bike.

    ``locations`` has station_id, lat and lon.  Stations at one place are taken together, as an empty station
    offers no bike itself, so crowded places add no pairs.  Only empty windows are matched with near places.
    """
    placed = availability.join(locations, "station_id", "left")
    per_station = placed.where(is_empty()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("empty_windows"), F.first("lat").alias("lat"), F.first("lon").alias("lon")
    )
    stocked = placed.where((F.col("avg_bikes_available") > 0) & F.col("lat").isNotNull()).select("lat", "lon", "window_start").distinct()
    places = locations.select("lat", "lon").distinct()
    reach = near_places(places, radius_m).unionByName(places.select("lat", "lon", F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")))
    empty_places = placed.where(is_empty() & F.col("lat").isNotNull()).select("lat", "lon", "window_start").distinct()
    offers = stocked.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "window_start")
    helped = empty_places.join(reach, ["lat", "lon"]).join(offers, ["near_lat", "near_lon", "window_start"], "left_semi")
    helped = helped.select("lat", "lon", "window_start").distinct()
    rescued = (
        placed.where(is_empty()).join(helped, ["lat", "lon", "window_start"], "left_semi").groupBy("station_id").agg(F.count(F.lit(1)).alias("helped"))
    )
    stranded = F.when(F.col("lat").isNotNull(), F.col("empty_windows") - F.coalesce("helped", F.lit(0)))
    return per_station.join(rescued, "station_id", "left").select(
        "station_id", "empty_windows", stranded.alias("stranded_windows"), (stranded * (WINDOW_SECONDS // 60) / 60).alias("hours_stranded")
    )
