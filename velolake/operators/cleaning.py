"""Raw trip rows -> Silver.

Silver keeps the 13 trip columns (times parsed to wall-clock ``TIMESTAMP_NTZ``,
everything else unchanged) plus ``region``, ``trip_month`` and ``source_month``.
Invalid trips are dropped *before* deduplication, so an invalid earlier copy of a
ride can never displace a valid later one.  Deduplication is scoped to one
monthly load: a ride ID repeated in two source months stays in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.times import month_label, parse_wallclock
from velolake.sources.tables import COORDINATE_COLUMNS, TRIP_COLUMNS

SILVER_COLUMNS = TRIP_COLUMNS + ["region", "trip_month", "source_month"]

# The order that picks the surviving copy of a ride: earliest start, then
# earliest end.  Copies tied on both are normally the same trip; of others the
# smallest values stay, and a known value goes before a missing one.  The columns of the fact table come
# first, so deduplicating on a prefix of this order (reading fewer columns)
# keeps exactly the fact values that deduplicating on the whole order keeps.
KEEP_ORDER = [
    "started_at",
    "ended_at",
    "member_casual",
    "start_station_id",
    "end_station_id",
    "rideable_type",
    "source_file",
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
]

# Raw columns the fact table needs (region comes from source_file).
FACT_SOURCE_COLUMNS = KEEP_ORDER[:7]


def file_name(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def region_of(source_file: Column | str) -> Column:
    """``jc`` when the file name (not its folders) contains ``JC``, else ``nyc``."""
    return F.when(file_name(source_file).contains("JC"), F.lit("jc")).otherwise(F.lit("nyc"))


def parse_trip_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse the two time columns and type the coordinates; other text is untouched."""
    cols = []
    for c in TRIP_COLUMNS if columns is None else [c for c in TRIP_COLUMNS if c in set(columns)]:
        if c in ("started_at", "ended_at"):
            cols.append(parse_wallclock(F.col(c).cast("string")).alias(c))
        elif c in COORDINATE_COLUMNS:
            cols.append(F.col(c).try_cast("double").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return raw.select(*cols, F.col("source_file"), F.col("source_month").cast("string"))


def valid_trip() -> Column:
    """Both times present and the end strictly after the start."""
    return (
        F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
        & (F.col("ended_at") > F.col("started_at"))
    )


def invalid_reason() -> Column:
    return (
        F.when(F.col("started_at").isNull(), F.lit("missing_start"))
        .when(F.col("ended_at").isNull(), F.lit("missing_end"))
        .when(F.col("ended_at") <= F.col("started_at"), F.lit("end_not_after_start"))
    )


def keep_order_for(columns: list[str]) -> list[str]:
    """The shortest prefix of :data:`KEEP_ORDER` covering ``columns``."""
    last = max((KEEP_ORDER.index(c) for c in columns if c in KEEP_ORDER), default=1)
    return KEEP_ORDER[: max(last, 1) + 1]


def keep_earliest_per_ride(valid: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per ``(source_month, ride_id)``: the earliest start, then earliest end.

    Planned as a ``row_number() = 1`` filter, which Spark runs as a partial
    top-1 per key before the shuffle (``WindowGroupLimit``), so a ride ID repeated
    many times ships one row per map task rather than all copies.
    """
    order = KEEP_ORDER if order is None else order
    # ride_id leads: its sort prefix discriminates, unlike the few month labels.
    w = Window.partitionBy("ride_id", "source_month").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return valid.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def clean_trips(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw trip rows (13 text columns, ``source_file``, ``source_month``) -> Silver.

    ``columns`` limits Silver to the trip columns a query needs; the choice of
    copy then looks only at the matching prefix of :data:`KEEP_ORDER`, so the scan
    reads only those columns.  Leave it out for full Silver rows.
    """
    wanted = TRIP_COLUMNS if columns is None else [c for c in TRIP_COLUMNS if c in set(columns)]
    order = KEEP_ORDER if columns is None else keep_order_for(list(wanted) + ["source_file"])
    keep = [c for c in TRIP_COLUMNS if c in set(wanted) | set(order) | {"ride_id"}]
    parsed = parse_trip_rows(raw, keep).where(valid_trip())
    kept = keep_earliest_per_ride(parsed, order)
    return kept.select(
        *[c for c in TRIP_COLUMNS if c in set(wanted) | {"ride_id", "started_at", "ended_at"}],
        region_of("source_file").alias("region"),
        month_label("started_at").alias("trip_month"),
        F.col("source_month"),
    )


def invalid_trip_rows(raw: DataFrame) -> DataFrame:
    """Raw rows rejected by the valid-trip rule, each with the first failing reason."""
    parsed = parse_trip_rows(raw)
    return parsed.where(~valid_trip()).select(
        "source_file", "ride_id", "started_at", "ended_at", invalid_reason().alias("reason")
    )


def dedup_report(raw: DataFrame) -> DataFrame:
    """Per source month: raw, valid and kept rows, and how many were removed as copies.

    One grouped pass per ride and a second small one per month; no join back to
    the raw rows.
    """
    parsed = parse_trip_rows(raw).select(
        "source_month", "ride_id", valid_trip().alias("_valid")
    )
    per_ride = parsed.groupBy("source_month", "ride_id").agg(
        F.count(F.lit(1)).alias("_raw"),
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("_valid_rows"),
    )
    return per_ride.groupBy("source_month").agg(
        F.sum("_raw").cast("bigint").alias("raw_rows"),
        F.sum("_valid_rows").cast("bigint").alias("valid_rows"),
        F.count(F.when(F.col("_valid_rows") > 0, F.lit(1))).alias("kept_rows"),
        (F.sum("_valid_rows") - F.count(F.when(F.col("_valid_rows") > 0, F.lit(1))))
        .cast("bigint")
        .alias("duplicates_removed"),
        F.count(F.when(F.col("_valid_rows") > 1, F.lit(1))).alias("repeated_ride_ids"),
    )


def bronze_file_counts(raw: DataFrame) -> DataFrame:
    """Landing audit per source file: rows, distinct rides, unusable times, start span.

    Grouped passes that run as hash aggregates on fixed-width buffers -- per
    (file, month, ride), then per (file, ride) and per file -- so raw rows are
    never sorted; only the small (file, month) table feeds the month label.
    """
    parsed = parse_trip_rows(raw)
    bad = F.col("started_at").isNull() | F.col("ended_at").isNull()
    per_ride = parsed.groupBy("source_file", "source_month", "ride_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(bad, F.lit(1))).alias("bad"),
        F.min("started_at").alias("first"),
        F.max("started_at").alias("last"),
    )
    rides = per_ride.groupBy("source_file", "ride_id").agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    stats = rides.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("ride_id").alias("distinct_ride_ids"),
        F.sum("bad").cast("bigint").alias("bad_times"),
        F.min("first").alias("first_started_at"),
        F.max("last").alias("last_started_at"),
    )
    months = (
        per_ride.select("source_file", "source_month")
        .distinct()
        .groupBy("source_file")
        .agg(F.max("source_month").alias("source_month"))
    )
    return stats.join(months, "source_file").select(
        "source_file",
        "source_month",
        "rows",
        "distinct_ride_ids",
        "bad_times",
        "first_started_at",
        "last_started_at",
    )
