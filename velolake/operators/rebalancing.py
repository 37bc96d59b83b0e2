"""Rebalancing detection: large jumps in a station's reported bike count.

A station's reports are compared with the one before.  Rather than one window
over a station's whole history (one task per station, however hot), reports
are split into (station, UTC day) slices; each slice is ordered on its own and
the first report of a slice takes its predecessor from the last report of the
station's previous non-empty slice, found on a one-row-per-slice table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86400


def one_report_per_time(decoded: DataFrame) -> DataFrame:
    """One report per ``(station_id, last_reported)``: the latest appended record wins.

    Ties on append time go to the larger partition, then the larger offset.
    """
    usable = decoded.where(
        F.col("station_id").isNotNull()
        & F.col("last_reported").isNotNull()
        & F.col("num_bikes_available").isNotNull()
    )
    latest = usable.groupBy("station_id", "last_reported").agg(
        F.max_by("num_bikes_available", F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")).alias(
            "bikes"
        )
    )
    return latest.select("station_id", "last_reported", "bikes")


def consecutive_reports(reports: DataFrame) -> DataFrame:
    """Each report with the station's previous report (``reported_before``, ``bikes_before``)."""
    sliced = reports.withColumn("_slice", F.floor(F.col("last_reported") / SLICE_SECONDS))
    in_slice = Window.partitionBy("station_id", "_slice").orderBy("last_reported")
    local = sliced.select(
        "station_id",
        "_slice",
        F.col("last_reported").alias("reported_after"),
        F.col("bikes").alias("bikes_after"),
        F.lag("last_reported").over(in_slice).alias("reported_before"),
        F.lag("bikes").over(in_slice).alias("bikes_before"),
    )
    # Last report of every slice, then the previous slice's last for each slice.
    last = sliced.groupBy("station_id", "_slice").agg(F.max(F.struct("last_reported", "bikes")).alias("_l"))
    by_slice = Window.partitionBy("station_id").orderBy("_slice")
    carry = last.select(
        "station_id", "_slice", F.lag("_l").over(by_slice).alias("_p")
    ).where(F.col("_p").isNotNull())
    joined = local.join(carry, ["station_id", "_slice"], "left")
    return joined.select(
        "station_id",
        F.coalesce("reported_before", F.col("_p.last_reported")).alias("reported_before"),
        "reported_after",
        F.coalesce("bikes_before", F.col("_p.bikes")).alias("bikes_before"),
        "bikes_after",
    ).where(F.col("reported_before").isNotNull())


def rebalancing_events(decoded: DataFrame, min_jump: int = 10) -> DataFrame:
    """Consecutive report pairs whose bike count changed by at least ``min_jump``."""
    pairs = consecutive_reports(one_report_per_time(decoded))
    change = (F.col("bikes_after") - F.col("bikes_before")).cast("int")
    return pairs.withColumn("change", change).where(F.abs(F.col("change")) >= min_jump).select(
        "station_id",
        F.col("reported_before").cast("bigint").alias("reported_before"),
        F.col("reported_after").cast("bigint").alias("reported_after"),
        F.col("bikes_before").cast("int").alias("bikes_before"),
        F.col("bikes_after").cast("int").alias("bikes_after"),
        "change",
    )


def rebalancing_by_hour(events: DataFrame) -> DataFrame:
    """Rebalancing events per station and New York hour of day, restocks and drains apart."""
    from velolake.functions.times import local_wallclock

    hour = F.hour(local_wallclock(F.timestamp_seconds("reported_after"))).cast("int")
    return events.groupBy("station_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("change") > 0, F.lit(1))).alias("restocks"),
        F.count(F.when(F.col("change") < 0, F.lit(1))).alias("drains"),
        F.sum(F.abs("change")).cast("bigint").alias("bikes_moved"),
    )


def organic_flow(decoded: DataFrame, max_change: int = 5) -> DataFrame:
    """Bikes taken and returned per station and UTC hour, without changes of more than ``max_change`` at once.

    Those are probably rebalancing trucks and are summed apart, so that returns minus departures plus excluded
    bikes add up to the change in a station's stock.  A change belongs to the hour of the later report.
    """
    pairs = consecutive_reports(one_report_per_time(decoded.where(F.col("event_time").isNotNull())))
    change = F.col("bikes_after").cast("bigint") - F.col("bikes_before")
    hour = F.timestamp_seconds(F.floor(F.col("reported_after") / 3600) * 3600)
    small = F.abs(F.col("change")) <= max_change

    def total(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("bigint")

    return pairs.withColumn("change", change).groupBy("station_id", hour.alias("hour_start")).agg(
        total(-F.col("change"), small & (F.col("change") < 0)).alias("bikes_taken"),
        total(F.col("change"), small & (F.col("change") > 0)).alias("bikes_returned"),
        F.count(F.when(~small, F.lit(1))).alias("excluded_changes"),
        total(F.col("change"), ~small).alias("excluded_bikes"),
    )
