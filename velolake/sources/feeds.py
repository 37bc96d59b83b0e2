"""Live feed inputs: broker records, polled status documents, station information documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.status import (
    STATUS_FIELD_NAMES,
    decode_status,
    encode_status,
    event_time,
    station_id_of,
)
from velolake.functions.times import utc_hour_start


def decode_messages(messages: DataFrame, keep_broker_columns: bool = False) -> DataFrame:
    """Broker records -> typed status events keyed by ``(kafka_partition, kafka_offset)``."""
    decoded = messages.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        F.col("msg_value").cast("string").alias("_v"),
        decode_status(F.col("msg_value").cast("string")).alias("_m"),
    )
    cols = [F.col("kafka_partition"), F.col("kafka_offset")]
    if keep_broker_columns:
        cols.append(F.col("kafka_timestamp"))
    cols += [
        station_id_of("_v", F.col("_m.station_id")).alias(n) if n == "station_id" else F.col(f"_m.{n}").alias(n)
        for n in STATUS_FIELD_NAMES
    ]
    cols.append(event_time(F.col("_m.last_reported")).alias("event_time"))
    return decoded.select(*cols)


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One status event per station per polled document, stamped with the poll time.

    Elements without a ``station_id`` are dropped; a document fetched twice
    yields its events twice.
    """
    exploded = snapshots.select(
        F.col("last_updated").alias("fetched_at"), F.explode("data.stations").alias("s")
    )
    return exploded.where(F.col("s.station_id").isNotNull()).select(
        F.col("s.station_id").alias("station_id"),
        F.col("s.num_bikes_available").cast("int").alias("num_bikes_available"),
        F.col("s.num_docks_available").cast("int").alias("num_docks_available"),
        F.col("s.is_renting").cast("int").alias("is_renting"),
        F.col("s.last_reported").cast("bigint").alias("last_reported"),
        F.col("fetched_at").cast("bigint").alias("fetched_at"),
    )


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Polled documents -> keyed JSON messages, one per station, as published to the topic."""
    events = flatten_snapshots(snapshots)
    return events.select(
        F.col("station_id").alias("msg_key"),
        encode_status(*[F.col(n) for n in STATUS_FIELD_NAMES]).alias("msg_value"),
    )


def flatten_station_feed(docs: DataFrame) -> DataFrame:
    """Station information documents -> bridge rows (feed ID, trip-side ID, name, refresh time)."""
    exploded = docs.select(F.col("last_updated"), F.explode("data.stations").alias("s"))
    return exploded.where(F.col("s.station_id").isNotNull()).select(
        F.col("s.station_id").alias("gbfs_station_id"),
        F.col("s.short_name").alias("short_name"),
        F.col("s.name").alias("station_name"),
        F.timestamp_seconds(F.col("last_updated")).alias("last_refreshed"),
    )


def with_batch_hour(messages: DataFrame) -> DataFrame:
    """Tag each broker record with the UTC clock hour it was appended in."""
    return messages.withColumn("batch_hour", utc_hour_start("kafka_timestamp"))
