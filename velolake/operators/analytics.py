"""Historical panels and audits over Silver and the star schema.

Every query that joins the fact table to a dimension first aggregates the fact
side down to the join key (map-side partial aggregation), so the join sees one
row per day or station instead of one per trip, and a hub station or busy day
never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.times import month_label
from velolake.operators.ranking import top_k_ranked

# The three dates of the hour-by-date audit pivot, and the inclusive range of the
# daily-by-region audit.
PIVOT_DATES = (_dt.date(2026, 5, 23), _dt.date(2026, 5, 24), _dt.date(2026, 5, 25))
REGION_AUDIT_RANGE = (_dt.date(2026, 5, 23), _dt.date(2026, 5, 27))

# The duration histogram: 40 two-minute bins covering (0, 80] minutes.
HISTOGRAM_BINS = 40
HISTOGRAM_BIN_MINUTES = 2


def trips_by_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per calendar day; trips dated outside the calendar vanish."""
    per_day = fact.groupBy("start_date_key").agg(F.count("ride_id").alias("trip_count"))
    # The calendar is a fixed 2,191-row table, so broadcasting it is size-bounded.
    joined = per_day.join(
        F.broadcast(calendar.select("date_key")),
        per_day["start_date_key"] == F.col("date_key"),
        "inner",
    )
    return joined.select(F.col("date_key").alias("date"), "trip_count")


def busiest_stations(fact: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` station names with the most trip starts; IDs sharing a name merge."""
    per_station = (
        fact.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.count("ride_id").alias("trip_count"))
    )
    named = per_station.join(
        stations.select("station_id", "station_name"),
        per_station["start_station_id"] == F.col("station_id"),
        "inner",
    )
    per_name = named.groupBy("station_name").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    top = top_k_ranked(
        per_name, k, [F.col("trip_count").desc(), F.col("station_name").asc_nulls_last()]
    )
    return top.select("rank", "station_name", "trip_count")


def rider_split(fact: DataFrame) -> DataFrame:
    """Trips and share per rider type; NULL rider types are left out."""
    counts = (
        fact.where(F.col("member_casual").isNotNull())
        .groupBy("member_casual")
        .agg(F.count("ride_id").alias("trip_count"))
    )
    # One row per rider type reaches this window, so the single partition is tiny.
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.select("member_casual", "trip_count", F.try_divide(F.col("trip_count"), total).alias("share"))


def duration_histogram(fact: DataFrame) -> DataFrame:
    """All 40 bins of (2b, 2b+2] minutes with their trip counts, zero when empty."""
    limit = HISTOGRAM_BINS * HISTOGRAM_BIN_MINUTES
    d = F.col("duration_minutes")
    counts = (
        fact.where((d > 0) & (d <= limit))
        .groupBy(((d - 1) / HISTOGRAM_BIN_MINUTES).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    spark = fact.sparkSession
    bins = spark.range(HISTOGRAM_BINS).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") * HISTOGRAM_BIN_MINUTES).cast("int").alias("lower_exclusive"),
        ((F.col("bin") + 1) * HISTOGRAM_BIN_MINUTES).cast("int").alias("upper_inclusive"),
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
    )


def pivot_column_name(day: _dt.date) -> str:
    return "trips_" + day.strftime("%Y_%m_%d")


def hourly_pivot(fact: DataFrame, dates: Sequence[_dt.date] = PIVOT_DATES) -> DataFrame:
    """Trips per wall-clock hour, one column per chosen date, NULL where there is none.

    Written as conditional sums in one hash aggregate rather than ``pivot``:
    the date list is fixed, and ``sum`` of no matching rows is NULL.
    """
    picked = fact.where(F.col("start_date_key").isin(list(dates)))
    cols = [
        F.sum(F.when(F.col("start_date_key") == F.lit(d), F.lit(1))).cast("bigint").alias(
            pivot_column_name(d)
        )
        for d in dates
    ]
    return (
        picked.groupBy(F.hour("started_at").cast("bigint").alias("hour"))
        .agg(*cols)
        .orderBy("hour")
    )


def daily_trips_by_region(
    fact: DataFrame, first: _dt.date = REGION_AUDIT_RANGE[0], last: _dt.date = REGION_AUDIT_RANGE[1]
) -> DataFrame:
    return (
        fact.where(F.col("start_date_key").between(F.lit(first), F.lit(last)))
        .groupBy("start_date_key", "region")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def silver_month_audit(silver: DataFrame) -> DataFrame:
    return silver.groupBy("region", "trip_month").agg(F.count(F.lit(1)).alias("trip_count"))


def gold_month_audit(fact: DataFrame) -> DataFrame:
    return fact.groupBy("region", month_label("started_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def month_leak_rows(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("trip_month") != F.col("source_month"))
        .groupBy("region", "source_month", "trip_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.hour("started_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def hourly_demand_by_rider(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("member_casual").isNotNull())
        .groupBy(F.hour("started_at").cast("int").alias("hour"), "member_casual")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def weekday_weekend_demand(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average daily trips on weekdays against weekends."""
    per_day = fact.groupBy("start_date_key").agg(F.count(F.lit(1)).alias("trips"))
    joined = per_day.join(
        F.broadcast(calendar.select("date_key", "is_weekend")),
        per_day["start_date_key"] == F.col("date_key"),
        "inner",
    )
    return joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("trips").cast("bigint").alias("trip_count"),
        (F.sum("trips") / F.count(F.lit(1))).alias("avg_trips_per_day"),
    )


def rider_share_by_month(fact: DataFrame) -> DataFrame:
    counts = (
        fact.where(F.col("member_casual").isNotNull())
        .groupBy("trip_month", "region", "member_casual")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    total = F.sum("trip_count").over(Window.partitionBy("trip_month", "region"))
    return counts.select(
        "trip_month", "region", "member_casual", "trip_count", (F.col("trip_count") / total).alias("share")
    )


def station_daily_flow(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day, in one grouped pass."""
    ends = fact.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_date_key").alias("date"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.col("end_date_key").alias("date"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    ).where(F.col("station_id").isNotNull())
    flow = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    pairs = (
        fact.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_minutes").alias("avg_duration_minutes"))
    )
    top = top_k_ranked(
        pairs,
        k,
        [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()],
    )
    return top.select("rank", "start_station_id", "end_station_id", "trips", "avg_duration_minutes")


def duplicate_ride_ids(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .where(F.col("occurrences") > 1)
    )


def station_rename_audit(sightings: DataFrame, stations: DataFrame) -> DataFrame:
    """Trip-side stations printed under two or more exact names, with the kept name."""
    per_station = sightings.groupBy("station_id").agg(
        F.countDistinct("station_name").alias("names"), F.count(F.lit(1)).alias("sightings")
    )
    renamed = per_station.where(F.col("names") >= 2)
    return renamed.join(
        stations.select("station_id", F.col("station_name").alias("current_name")), "station_id", "left"
    ).select("station_id", "names", "sightings", "current_name")


def approx_trip_duration_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact trip count and approximate p50/p90/p99 of duration.

    ``percentile_approx`` keeps a bounded-size sketch per day (rank error about
    ``n / accuracy``), merged across tasks, so no day's durations are gathered.
    """
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy("start_date_key")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "start_date_key",
            "trips",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_active_stations_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact trips and a HyperLogLog++ estimate of distinct stations at either end."""
    ends = fact.select(
        "start_date_key",
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("sid"), F.lit(1).alias("is_trip")),
                F.struct(F.col("end_station_id").alias("sid"), F.lit(0).alias("is_trip")),
            )
        ),
    )
    return ends.groupBy("start_date_key").agg(
        F.sum("is_trip").cast("bigint").alias("trips"),
        F.approx_count_distinct("sid", rsd).cast("bigint").alias("active_stations"),
    )


def rideable_share_by_month(fact: DataFrame) -> DataFrame:
    """Trips and share per bike type within each trip month and region (NULL types left out)."""
    counts = (
        fact.where(F.col("rideable_type").isNotNull())
        .groupBy("trip_month", "region", "rideable_type")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    total = F.sum("trip_count").over(Window.partitionBy("trip_month", "region"))
    return counts.select(
        "trip_month", "region", "rideable_type", "trip_count", (F.col("trip_count") / total).alias("share")
    )


def daily_ridership_vs_usual(silver: DataFrame) -> DataFrame:
    """Each region's trips per day against the median of the same weekday, with rider mix and peak hour.

    The days are those of the monthly loads that brought the region rows, also days without trips, so outages show.
    Trips are summed per hour first; all later steps see a few rows per day.
    """
    month_start = F.to_date(F.concat("source_month", F.lit("01")), "yyyyMMdd")
    months = silver.where(F.col("source_month").rlike(r"^\d{4}(0[1-9]|1[0-2])$")).select("region", "source_month").distinct()
    days = months.select("region", F.explode(F.sequence(month_start, F.last_day(month_start))).alias("date"))
    hours = silver.groupBy("region", F.to_date("started_at").alias("date"), F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("member_casual") == "member", 1)).alias("members"), F.count("member_casual").alias("riders")
    )
    found = hours.groupBy("region", "date").agg(
        F.sum("trips").alias("trips"), F.sum("members").alias("members"), F.sum("riders").alias("riders"),
        F.max_by("hour", F.struct("trips", -F.col("hour"))).alias("peak_hour"),
    )
    every = days.join(found, ["region", "date"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))
    # A region has one row per day here, so a weekday's window holds about 52 rows a year.
    usual = F.median("trips").over(Window.partitionBy("region", F.weekday("date")))
    return every.withColumn("usual_trips", usual).select(
        "region", "date", "trips", "usual_trips", (F.try_divide("trips", "usual_trips") - 1).alias("deviation"),
        F.try_divide("members", "riders").alias("member_share"), F.col("peak_hour").cast("int").alias("peak_hour"),
    )
