"""Readers for the landed raw tables.

Each landed table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
declare the columns they need so Catalyst prunes the scan, and keep every ID as
text: trip-side IDs such as ``4410.10`` and 19-digit feed IDs must survive
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_ARCHIVES = "trip_archives"
STATUS_MESSAGES = "status_messages"
STATUS_SNAPSHOTS = "status_snapshots"
STATION_FEED_DOCS = "station_feed_docs"

# The 13 columns of a monthly trip CSV, in the publisher's header order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

RAW_TRIP_SCHEMA = (
    "ride_id string, rideable_type string, started_at string, ended_at string, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, "
    "end_lng double, member_casual string, source_file string, source_month string"
)

STATUS_MESSAGE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
    "msg_key string, msg_value string"
)

STATUS_SNAPSHOT_SCHEMA = (
    "last_updated bigint, ttl int, version string, "
    "data struct<stations: array<struct<station_id: string, num_bikes_available: int, "
    "num_docks_available: int, num_ebikes_available: int, is_renting: int, "
    "is_returning: int, last_reported: bigint>>>"
)

STATION_FEED_SCHEMA = (
    "last_updated bigint, ttl int, version string, "
    "data struct<stations: array<struct<station_id: string, short_name: string, "
    "name: string, lat: double, lon: double, capacity: int, region_id: string>>>"
)

_SCHEMAS = {
    TRIP_RECORDS: RAW_TRIP_SCHEMA,
    STATUS_MESSAGES: STATUS_MESSAGE_SCHEMA,
    STATUS_SNAPSHOTS: STATUS_SNAPSHOT_SCHEMA,
    STATION_FEED_DOCS: STATION_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, with its declared schema when it has one."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_RECORDS)


def read_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATUS_MESSAGES)


def read_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATUS_SNAPSHOTS)


def read_station_feed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_FEED_DOCS)


def read_trip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_ARCHIVES)
