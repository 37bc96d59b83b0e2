"""Runnable live-side queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

Availability comes from the broker records (``status_messages``), the bridge
from the station information documents (``station_feed_docs``) and station
names from the trip-side dimension.

By default every input is derived from the landed tables.  A deployment that
already keeps the station dimension (written by the monthly load) passes it as
``stations=`` so a dashboard refresh does not rebuild it from every trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.status import event_time
from velolake.operators import availability as av
from velolake.operators import bridge as br
from velolake.operators import clusters, demand, marts, proximity, rebalancing
from velolake.plans import trips
from velolake.session import checkpointed, new_run_dir
from velolake.sources import feeds
from velolake.sources.tables import (
    read_station_feed_docs,
    read_status_messages,
    read_status_snapshots,
)


def decoded_messages(spark: SparkSession, data_dir: str, keep_broker_columns: bool = False) -> DataFrame:
    """Broker records decoded into typed status events."""
    return feeds.decode_messages(read_status_messages(spark, data_dir), keep_broker_columns)


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average available bikes per station per 5-minute window over all records (no watermark)."""
    return av.window_averages(av.usable_events(decoded_messages(spark, data_dir)))


def bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed-ID to trip-ID bridge as left by applying every station information document."""
    return br.current_bridge(read_station_feed_docs(spark, data_dir))


def _stations(spark: SparkSession, data_dir: str, stations: DataFrame | None) -> DataFrame:
    return stations if stations is not None else trips.stations(spark, data_dir)


# --- decoding and flattening ----------------------------------------------------


def status_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker record's JSON value as a typed status event with its event time."""
    return decoded_messages(spark, data_dir)


def status_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status event per station per polled document, stamped with the poll time."""
    return feeds.flatten_snapshots(read_status_snapshots(spark, data_dir))


def station_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bridge row per station listed in each station information document."""
    return feeds.flatten_station_feed(read_station_feed_docs(spark, data_dir))


def snapshot_availability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages straight from the polled documents, without the topic."""
    events = feeds.flatten_snapshots(read_status_snapshots(spark, data_dir)).where(
        F.col("last_reported").isNotNull()
    )
    events = events.withColumn("event_time", event_time("last_reported"))
    return av.window_averages(events)


# --- availability and the live panels ------------------------------------------------


def availability_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the live metric: 5-minute window averages per station."""
    return windows(spark, data_dir)


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent window start over all stations, and how many stations it holds."""
    return av.latest_window(windows(spark, data_dir))


def empty_stations_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stations average zero bikes in the latest window (unmapped ones included)."""
    w = windows(spark, data_dir)
    return av.empty_stations_now(w, av.latest_window(w))


def empty_stations_detail(spark: SparkSession, data_dir: str, stations: DataFrame | None = None) -> DataFrame:
    """The empty stations of the latest window, named through the bridge, with a New York label."""
    w = windows(spark, data_dir)
    return av.empty_stations_detail(
        w, av.latest_window(w), bridge(spark, data_dir), _stations(spark, data_dir, stations)
    )


def lowest_availability(spark: SparkSession, data_dir: str, stations: DataFrame | None = None) -> DataFrame:
    """The ten mapped stations with the fewest bikes (rounded) in the latest window."""
    w = windows(spark, data_dir)
    return av.lowest_availability(
        w, av.latest_window(w), bridge(spark, data_dir), _stations(spark, data_dir, stations)
    )


def highest_availability(spark: SparkSession, data_dir: str, stations: DataFrame | None = None) -> DataFrame:
    """The ten mapped stations with the most bikes (rounded) in the latest window."""
    w = windows(spark, data_dir)
    return av.highest_availability(
        w, av.latest_window(w), bridge(spark, data_dir), _stations(spark, data_dir, stations)
    )


def chronic_shortage(spark: SparkSession, data_dir: str, stations: DataFrame | None = None) -> DataFrame:
    """The ten mapped stations with the most empty windows over all history, with hours empty."""
    return av.chronic_shortage(
        windows(spark, data_dir), bridge(spark, data_dir), _stations(spark, data_dir, stations)
    )


def live_dashboard_snapshot(spark: SparkSession, data_dir: str, stations: DataFrame | None = None) -> DataFrame:
    """Empty count and both top-ten lists from one pinned window, so they agree.

    The pinned window's rows, with bridge and names attached, are computed once
    and checkpointed (one row per reporting station); the three panels are
    derived from that small table instead of each re-reading the history.
    """
    w = windows(spark, data_dir)
    mapped = av.latest_mapped(w, av.latest_window(w), bridge(spark, data_dir), _stations(spark, data_dir, stations))
    return av.dashboard_from_mapped(checkpointed(mapped))


def availability_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and UTC day summarising its windows, for retiring old windows."""
    return av.daily_rollup(windows(spark, data_dir))


# --- late data -------------------------------------------------------------------------


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records tagged with their hourly micro-batch, its watermark and their fate.

    Both passes of the replay (per-hour maximum event time, then each record
    against its watermark) need the decoded records, so they are decoded once
    into a narrow table under the checkpoint folder and read back twice.
    """
    decoded = decoded_messages(spark, data_dir, keep_broker_columns=True)
    tagged = feeds.with_batch_hour(decoded).select("station_id", "num_bikes_available", "event_time", "batch_hour")
    path = new_run_dir(spark, "decoded-records")
    tagged.write.parquet(path)
    narrow = spark.read.schema(
        "station_id string, num_bikes_available int, event_time timestamp, batch_hour timestamp"
    ).parquet(path)
    return av.classify_records(av.with_batch_watermarks(narrow))


def accepted_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages of the records a watermarked stream with hourly micro-batches accepts."""
    accepted = _classified(spark, data_dir).where(F.col("status") == "accepted")
    return av.window_averages(accepted)


def late_records_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly micro-batch: records used, dropped as late, unusable, and the watermark."""
    return av.late_records_report(_classified(spark, data_dir))


# --- the bridge ---------------------------------------------------------------------


def station_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naming history per feed station as validity intervals."""
    return br.station_history(read_station_feed_docs(spark, data_dir))


def id_bridge_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trip-side station IDs the live feed reaches, directly and through the bridge."""
    return br.match_rates(trips.stations(spark, data_dir), windows(spark, data_dir), bridge(spark, data_dir))


def station_id_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten station IDs from each side, to see why the two ID schemes never match."""
    return br.station_id_samples(windows(spark, data_dir), trips.stations(spark, data_dir))


def unmapped_live_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live stations without a bridge row, which vanish from every bridged panel."""
    return br.unmapped_live_stations(windows(spark, data_dir), bridge(spark, data_dir))


def unbridged_trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-side stations no feed station maps to, with their trip starts."""
    s = trips.silver(spark, data_dir)
    return br.unbridged_trip_stations(
        marts.dim_station(marts.station_sightings(s)), marts.fact_trips(s), bridge(spark, data_dir)
    )


# --- station behaviour ---------------------------------------------------------------


def rebalancing_events(spark: SparkSession, data_dir: str, min_jump: int = 10) -> DataFrame:
    """Consecutive reports of a station whose bike count jumped by at least ``min_jump``."""
    return rebalancing.rebalancing_events(decoded_messages(spark, data_dir, keep_broker_columns=True), min_jump)


def empty_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronically empty stations grouped into 1 km grid cells, to plan rebalancing."""
    return clusters.empty_station_clusters(windows(spark, data_dir), read_station_feed_docs(spark, data_dir))


def demand_vs_availability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per trip-side station and hour of day against availability in that hour."""
    return demand.demand_vs_availability_hourly(
        trips.fact(spark, data_dir), windows(spark, data_dir), bridge(spark, data_dir)
    )


def station_empty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed station: how many separate empty stretches it had and the longest one."""
    return av.empty_streaks(windows(spark, data_dir))


def rebalancing_by_hour(spark: SparkSession, data_dir: str, min_jump: int = 10) -> DataFrame:
    """When stations get restocked or drained: rebalancing events per station and New York hour."""
    return rebalancing.rebalancing_by_hour(rebalancing_events(spark, data_dir, min_jump))


def shortage_without_alternative(spark: SparkSession, data_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Per station: its empty windows, and those in which no station within ``radius_m`` had a bike either."""
    stored = checkpointed(windows(spark, data_dir).select("station_id", "window_start", "avg_bikes_available"))
    return proximity.shortage_without_alternative(stored, clusters.latest_locations(read_station_feed_docs(spark, data_dir)), radius_m)


def organic_station_flow(spark: SparkSession, data_dir: str, max_change: int = 5) -> DataFrame:
    """Bikes taken and returned by riders per station and hour, with probable rebalancing set apart."""
    return rebalancing.organic_flow(decoded_messages(spark, data_dir, keep_broker_columns=True), max_change)
