"""The station ID bridge: feed station IDs (UUIDs, 19-digit numbers) to trip-side IDs.

The bridge is maintained from daily station information documents.  Applying
the documents in time order and upserting each on ``gbfs_station_id`` leaves,
per feed station, the values of the latest document listing it; stations that
drop out of later documents keep their last row.  :func:`current_bridge`
computes that end state in one grouped pass, and :func:`upsert_refresh` is the
per-document step of the daily job that maintains it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.sources.feeds import flatten_station_feed

BRIDGE_COLUMNS = ["gbfs_station_id", "short_name", "station_name", "last_refreshed"]


class DuplicateStationError(ValueError):
    """A station information document lists one station ID more than once."""


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Drop exactly repeated documents (a poll fetched twice)."""
    return docs.dropDuplicates()


def document_id() -> "F.Column":
    """Identity of a station information document: its time and a hash of its content."""
    return F.concat_ws(":", F.col("last_updated").cast("string"), F.xxhash64(F.to_json("data")).cast("string"))


def valid_documents(docs: DataFrame) -> DataFrame:
    """Distinct documents whose refresh succeeds: none lists a station ID twice."""
    distinct = distinct_documents(docs).withColumn("_doc", document_id())
    listed = distinct.select("_doc", F.explode("data.stations.station_id").alias("sid")).where(
        F.col("sid").isNotNull()
    )
    bad = listed.groupBy("_doc", "sid").count().where(F.col("count") > 1).select("_doc").distinct()
    return distinct.join(bad, "_doc", "left_anti").drop("_doc")


def current_bridge(docs: DataFrame) -> DataFrame:
    """End state of applying every document in time order: latest listing per feed station.

    Documents whose refresh fails (a station listed twice) change nothing.
    """
    return latest_listing(flatten_station_feed(valid_documents(docs)))


def latest_listing(rows: DataFrame) -> DataFrame:
    """Per feed station the listing of the latest document; of documents with the same time, the greatest listing."""
    latest = rows.groupBy("gbfs_station_id").agg(
        F.max(F.struct("last_refreshed", "short_name", "station_name")).alias("_v")
    )
    return latest.select(
        "gbfs_station_id",
        F.col("_v.short_name").alias("short_name"),
        F.col("_v.station_name").alias("station_name"),
        F.col("_v.last_refreshed").alias("last_refreshed"),
    )


def duplicate_listings(rows: DataFrame) -> DataFrame:
    """Feed station IDs listed twice within one document's rows."""
    return rows.groupBy("gbfs_station_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def upsert_refresh(existing: DataFrame | None, document: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one station information document to the bridge.

    Returns ``(new_table, listed)`` where ``listed`` is the document's flattened
    rows.  Rows of the document replace older rows with the same ``gbfs_station_id``
    (NULLs included); every other existing row is kept unchanged.  Of documents with the same
    time, the greatest listing stays, whichever comes first.  The caller checks ``listed``
    for repeated IDs before publishing.
    """
    listed = flatten_station_feed(document).select(*BRIDGE_COLUMNS)
    if existing is None:
        return listed, listed
    return latest_listing(existing.select(*BRIDGE_COLUMNS).unionByName(listed)), listed


def station_history(docs: DataFrame) -> DataFrame:
    """Naming history per feed station as validity intervals (type 2 history).

    A version starts at a station's first listing and whenever its
    ``(short_name, name)`` differs from its previous listing, NULL equal to NULL.
    Windows are partitioned by feed station, so each task holds one station's
    listings -- one per document, however many trips there are.
    """
    listed = flatten_station_feed(distinct_documents(docs))
    # Two different documents stamped with the same time: keep one listing, the
    # same one the current bridge keeps (the greatest).
    rows = listed.groupBy("gbfs_station_id", "last_refreshed").agg(
        F.max(F.struct("short_name", "station_name")).alias("_v")
    ).select("gbfs_station_id", "last_refreshed", "_v.short_name", "_v.station_name")
    by_station = Window.partitionBy("gbfs_station_id").orderBy("last_refreshed")
    prev_short = F.lag("short_name").over(by_station)
    prev_name = F.lag("station_name").over(by_station)
    first = F.row_number().over(by_station) == 1
    changed = ~(prev_short.eqNullSafe(F.col("short_name")) & prev_name.eqNullSafe(F.col("station_name")))
    starts = rows.withColumn("_start", first | changed).where(F.col("_start"))
    versions = starts.select(
        "gbfs_station_id",
        "short_name",
        "station_name",
        F.col("last_refreshed").alias("valid_from"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("gbfs_station_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", nxt).withColumn("is_current", F.col("valid_to").isNull())


def match_rates(trip_ids: DataFrame, live_ids: DataFrame, bridge: DataFrame) -> DataFrame:
    """How many trip-side station IDs the live feed reaches, directly and via ``short_name``.

    The distinct trip-side IDs are flagged by two left joins against the
    distinct live IDs and bridge short names, counted in one aggregate and
    turned into two rows.
    """
    ids = trip_ids.select("station_id").distinct()
    live = live_ids.select("station_id").distinct().withColumn("_direct", F.lit(1))
    short = (
        bridge.where(F.col("short_name").isNotNull())
        .select(F.col("short_name").alias("station_id"))
        .distinct()
        .withColumn("_bridged", F.lit(1))
    )
    flagged = ids.join(live, "station_id", "left").join(short, "station_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("_direct").alias("direct"),
        F.count("_bridged").alias("bridged"),
    )
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("direct").alias("method"), F.col("direct").alias("matched"), F.col("total")),
                F.struct(F.lit("bridged").alias("method"), F.col("bridged").alias("matched"), F.col("total")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "method",
        F.col("matched").cast("bigint").alias("matched"),
        F.col("total").cast("bigint").alias("total"),
        F.try_divide(F.col("matched"), F.col("total")).alias("match_rate"),
    )


def unmapped_live_stations(availability: DataFrame, bridge: DataFrame) -> DataFrame:
    """Live stations with no bridge row: they vanish from every bridged panel."""
    per_station = availability.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("windows"), F.max("window_start").alias("last_window_start")
    )
    return per_station.join(
        bridge.select(F.col("gbfs_station_id").alias("station_id")), "station_id", "left_anti"
    )


def unbridged_trip_stations(stations: DataFrame, fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Trip-side stations no feed station maps to, with their trip starts."""
    short = bridge.where(F.col("short_name").isNotNull()).select(F.col("short_name").alias("station_id"))
    lonely = stations.join(short, "station_id", "left_anti").select("station_id", "station_name")
    starts = (
        fact.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("starts"))
    )
    return lonely.join(starts, "station_id", "left").select(
        "station_id", "station_name", F.coalesce(F.col("starts"), F.lit(0)).cast("bigint").alias("starts")
    )


def station_id_samples(live_ids: DataFrame, trip_ids: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` distinct IDs from each side, to eyeball why they do not match."""
    def side(name: str, ids: DataFrame) -> DataFrame:
        picked = ids.select("station_id").where(F.col("station_id").isNotNull()).distinct()
        return picked.orderBy("station_id").limit(k).select(F.lit(name).alias("side"), "station_id")

    return side("live", live_ids).unionByName(side("batch", trip_ids))
