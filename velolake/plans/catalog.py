"""Register the lake as temporary views, so analysts can query it with ``spark.sql``.

Views are lazy: registering costs nothing, and each SQL query plans from the
landed tables down (with pruning and pushdown) when it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import marts
from velolake.plans import live, trips
from velolake.sources import tables


def describe(df: DataFrame) -> DataFrame:
    """Column names and types of a DataFrame, as a DataFrame."""
    return df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, column_type string"
    )


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace views over the landed tables, the star schema and the live tables."""
    views = {
        tables.TRIP_RECORDS: tables.read_trip_records(spark, data_dir),
        tables.STATUS_MESSAGES: tables.read_status_messages(spark, data_dir),
        tables.STATUS_SNAPSHOTS: tables.read_status_snapshots(spark, data_dir),
        tables.STATION_FEED_DOCS: tables.read_station_feed_docs(spark, data_dir),
        "trips_silver": trips.silver(spark, data_dir),
        "fact_trips": trips.fact(spark, data_dir),
        "dim_station": trips.stations(spark, data_dir),
        "dim_date": marts.dim_date(spark),
        "station_rolling_availability": live.windows(spark, data_dir),
        "station_reference": live.bridge(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
