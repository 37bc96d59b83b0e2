"""Station availability: 5-minute window averages and the live panels built on them.

The window average is one function for batch and stream: a grouped aggregate
on ``(window(event_time, 5 min), station_id)``, which Spark computes with
partial aggregation, so a station reporting far more often than the rest does
not concentrate raw rows in one task.

Every latest-window panel takes the pinned window start as a one-row
DataFrame and joins on it, so the empty count and both top-10 lists of one
dashboard refresh read the same window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.times import new_york_label, utc_day
from velolake.operators.ranking import top_k_ranked

WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"
WINDOW_SECONDS = 300
WATERMARK_SECONDS = 600

AVAILABILITY_COLUMNS = ["station_id", "window_start", "window_end", "avg_bikes_available"]


def usable_events(events: DataFrame) -> DataFrame:
    """Events that can join a window: a station ID and an event time."""
    return events.where(F.col("station_id").isNotNull() & F.col("event_time").isNotNull())


def window_averages(events: DataFrame) -> DataFrame:
    """Mean available bikes per station per tumbling 5-minute window (NULL counts ignored)."""
    agg = events.groupBy(F.window("event_time", WINDOW_DURATION).alias("w"), "station_id").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available")
    )
    return agg.select(
        "station_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_bikes_available",
    )


def latest_window(availability: DataFrame) -> DataFrame:
    """One row: the latest window start over all stations and how many stations it holds."""
    per_window = availability.groupBy("window_start").agg(F.count(F.lit(1)).alias("stations"))
    top = per_window.orderBy(F.col("window_start").desc()).limit(1)
    return top.select(F.col("window_start").alias("latest_window_start"), "stations")


def at_latest_window(availability: DataFrame, pinned: DataFrame) -> DataFrame:
    """Rows of the pinned window; ``pinned`` is the one-row result of :func:`latest_window`."""
    return availability.join(
        F.broadcast(pinned.select(F.col("latest_window_start").alias("window_start"))),
        "window_start",
        "inner",
    )


def is_empty() -> Column:
    """The unrounded average is exactly zero (NULL and 0.4 are not empty)."""
    return F.col("avg_bikes_available") == 0


def empty_count(availability: DataFrame, pinned: DataFrame) -> DataFrame:
    """One row: the pinned window start and its number of stations averaging 0 bikes.

    A global aggregate, so the row exists (with 0) even when no window exists.
    """
    return at_latest_window(availability, pinned).agg(
        F.max("window_start").alias("latest_window_start"),
        F.count(F.when(is_empty(), F.lit(1))).cast("bigint").alias("cnt"),
    )


def empty_stations_now(availability: DataFrame, pinned: DataFrame) -> DataFrame:
    """One row: stations whose average is 0 in the pinned window; no bridge join."""
    return empty_count(availability, pinned).select("cnt")


def _mapped(rows: DataFrame, bridge: DataFrame, stations: DataFrame, how: str) -> DataFrame:
    """Join availability rows to the bridge (inner or left) and then to ``dim_station`` (left)."""
    b = bridge.select(
        F.col("gbfs_station_id"), F.col("short_name"), F.col("station_name").alias("feed_name")
    )
    j = rows.join(b, rows["station_id"] == b["gbfs_station_id"], how)
    d = stations.select(F.col("station_id").alias("_dim_id"), F.col("station_name").alias("trip_name"))
    j = j.join(d, j["short_name"] == d["_dim_id"], "left")
    return j.withColumn("display_name", F.coalesce(F.col("trip_name"), F.col("feed_name")))


def _availability_top(
    availability: DataFrame, pinned: DataFrame, bridge: DataFrame, stations: DataFrame, lowest: bool, k: int
) -> DataFrame:
    rows = _mapped(at_latest_window(availability, pinned), bridge, stations, "inner")
    rows = rows.withColumn("rounded", F.round("avg_bikes_available", 0))
    first = F.col("rounded").asc_nulls_last() if lowest else F.col("rounded").desc_nulls_last()
    order = [first, F.col("short_name").asc_nulls_last(), F.col("gbfs_station_id").asc_nulls_last()]
    top = top_k_ranked(rows, k, order)
    return top.select(
        "rank",
        "display_name",
        F.col("short_name").alias("station_id"),
        F.col("rounded").alias("avg_bikes_available"),
        "window_start",
    )


def lowest_availability(availability, pinned, bridge, stations, k: int = 10) -> DataFrame:
    """The ``k`` mapped stations with the fewest bikes (rounded) in the pinned window."""
    return _availability_top(availability, pinned, bridge, stations, True, k)


def highest_availability(availability, pinned, bridge, stations, k: int = 10) -> DataFrame:
    """The ``k`` mapped stations with the most bikes (rounded) in the pinned window."""
    return _availability_top(availability, pinned, bridge, stations, False, k)


def empty_stations_detail(availability, pinned, bridge, stations) -> DataFrame:
    """Empty stations of the pinned window, named through the bridge when mapped."""
    rows = at_latest_window(availability, pinned).where(is_empty())
    named = _mapped(rows, bridge, stations, "left")
    return named.select(
        "station_id",
        "short_name",
        "display_name",
        "window_start",
        new_york_label("window_start").alias("window_label"),
    )


def chronic_shortage(availability, bridge, stations, k: int = 10) -> DataFrame:
    """Mapped stations with the most empty windows over all history, with hours empty.

    Empty windows are counted per feed station first (a partial aggregate), so
    only one row per station meets the bridge and the dimension.
    """
    per_station = (
        availability.where(is_empty()).groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    )
    named = _mapped(per_station, bridge, stations, "inner")
    groups = named.groupBy("display_name", "short_name").agg(
        F.sum("n").cast("bigint").alias("empty_windows")
    )
    top = top_k_ranked(
        groups,
        k,
        [
            F.col("empty_windows").desc(),
            F.col("display_name").asc_nulls_last(),
            F.col("short_name").asc_nulls_last(),
        ],
    )
    return top.select(
        "rank",
        "display_name",
        "empty_windows",
        F.bround(F.col("empty_windows") * 5 / 60.0, 1).alias("hours_empty"),
    )


def latest_mapped(availability: DataFrame, pinned: DataFrame, bridge: DataFrame, stations: DataFrame) -> DataFrame:
    """Every row of the pinned window with its bridge entry and names (NULL when unmapped).

    One row per station that reported in the window: the input every
    latest-window panel can be derived from.
    """
    return _mapped(at_latest_window(availability, pinned), bridge, stations, "left")


def top_from_mapped(mapped: DataFrame, lowest: bool, k: int = 10) -> DataFrame:
    """The lowest or highest list from :func:`latest_mapped` rows (mapped stations only)."""
    rows = mapped.where(F.col("gbfs_station_id").isNotNull()).withColumn(
        "rounded", F.round("avg_bikes_available", 0)
    )
    first = F.col("rounded").asc_nulls_last() if lowest else F.col("rounded").desc_nulls_last()
    order = [first, F.col("short_name").asc_nulls_last(), F.col("gbfs_station_id").asc_nulls_last()]
    return top_k_ranked(rows, k, order).select(
        "rank",
        "display_name",
        F.col("short_name").alias("station_id"),
        F.col("rounded").alias("avg_bikes_available"),
        "window_start",
    )


def dashboard_from_mapped(mapped: DataFrame, k: int = 10) -> DataFrame:
    """The empty count and both top-k lists from one set of pinned-window rows, with one label."""
    empty = mapped.agg(
        F.count(F.when(is_empty(), F.lit(1))).cast("double").alias("value"),
        F.max("window_start").alias("window_start"),
    ).select(
        F.lit("empty_count").alias("panel"),
        F.lit(0).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("display_name"),
        F.lit(None).cast("string").alias("station_id"),
        "value",
        "window_start",
    )

    def panel(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"),
            "rank",
            "display_name",
            "station_id",
            F.col("avg_bikes_available").alias("value"),
            "window_start",
        )

    both = empty.unionByName(panel("lowest", top_from_mapped(mapped, True, k))).unionByName(
        panel("highest", top_from_mapped(mapped, False, k))
    )
    return both.withColumn("window_label", new_york_label("window_start"))


def live_dashboard_snapshot(availability, pinned, bridge, stations, k: int = 10) -> DataFrame:
    """The empty count and both top-k lists from one pinned window, with one label."""
    return dashboard_from_mapped(latest_mapped(availability, pinned, bridge, stations), k)


def daily_rollup(availability: DataFrame) -> DataFrame:
    """One row per station and UTC day of the window start, for retiring old windows."""
    avg = F.col("avg_bikes_available")
    return availability.groupBy("station_id", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(avg == 0, F.lit(1))).alias("empty_windows"),
        F.avg(avg).alias("mean_avg_bikes"),
        F.min(avg).alias("min_avg_bikes"),
        F.max(avg).alias("max_avg_bikes"),
    )


def with_batch_watermarks(records: DataFrame) -> DataFrame:
    """Replay a stream's watermark over records tagged with their micro-batch (``batch_hour``).

    The watermark before a batch is the largest event time seen in all earlier
    batches minus the 10-minute delay (none before the first).  It is computed
    on one row per batch -- a handful of rows however large the batches -- and
    joined back, so the replay stays a distributed batch job.
    """
    per_batch = records.groupBy("batch_hour").agg(F.max("event_time").alias("_max_event"))
    earlier = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_hour",
        (F.max("_max_event").over(earlier) - F.expr(f"INTERVAL {WATERMARK_SECONDS} SECONDS")).alias(
            "watermark"
        ),
    )
    # One row per micro-batch hour: adaptive execution broadcasts it from its measured size.
    return records.join(marks, "batch_hour", "left")


def classify_records(records: DataFrame) -> DataFrame:
    """Label each record ``accepted``, ``dropped_late`` or ``unusable`` against its watermark."""
    # Arithmetic rather than window(): window() in a projection drops rows whose
    # event time is NULL, and those must still be counted as unusable.
    secs = F.unix_seconds("event_time")
    window_end = F.timestamp_seconds((F.floor(secs / WINDOW_SECONDS) + 1) * WINDOW_SECONDS)
    usable = F.col("station_id").isNotNull() & F.col("event_time").isNotNull()
    late = F.col("watermark").isNotNull() & (window_end <= F.col("watermark"))
    return records.withColumn(
        "status",
        F.when(~usable, F.lit("unusable")).when(late, F.lit("dropped_late")).otherwise(F.lit("accepted")),
    )


def late_records_report(classified: DataFrame) -> DataFrame:
    """Per micro-batch: records used, dropped as late, unusable, and the watermark."""
    s = F.col("status")
    return classified.groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(s == "accepted", F.lit(1))).alias("accepted"),
        F.count(F.when(s == "dropped_late", F.lit(1))).alias("dropped_late"),
        F.count(F.when(s == "unusable", F.lit(1))).alias("unusable"),
        F.max("watermark").alias("watermark"),
    )


def empty_streaks(availability: DataFrame) -> DataFrame:
    """Runs of consecutive empty 5-minute windows per feed station (gaps and islands).

    Empty windows of one station that follow each other without a gap share
    ``window index - row number``; each such island is one streak.  The window
    is partitioned by station over already-aggregated windows (at most 288 per
    station and day), and streaks are then reduced per station.
    """
    empty = availability.where(is_empty()).select(
        "station_id",
        "window_start",
        (F.unix_seconds("window_start") / WINDOW_SECONDS).cast("bigint").alias("_idx"),
    )
    order = Window.partitionBy("station_id").orderBy("window_start")
    islands = empty.withColumn("_island", F.col("_idx") - F.row_number().over(order))
    streaks = islands.groupBy("station_id", "_island").agg(
        F.count(F.lit(1)).alias("windows"), F.min("window_start").alias("start")
    )
    per_station = streaks.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("empty_streaks"),
        F.sum("windows").cast("bigint").alias("empty_windows"),
        F.max(F.struct("windows", F.col("start"))).alias("_longest"),
    )
    return per_station.select(
        "station_id",
        "empty_streaks",
        "empty_windows",
        F.col("_longest.windows").cast("bigint").alias("longest_streak_windows"),
        (F.col("_longest.windows") * (WINDOW_SECONDS // 60)).cast("bigint").alias("longest_streak_minutes"),
        F.col("_longest.start").alias("longest_streak_start"),
    )
