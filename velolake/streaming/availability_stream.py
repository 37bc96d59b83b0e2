"""Live availability as a Structured Streaming job.

Status records are decoded from the topic, watermarked 10 minutes behind the
largest event time seen, and averaged per station per 5-minute tumbling window
in ``update`` mode: an open window is emitted again whenever it receives rows,
and windows that close behind the watermark are evicted from state.

The sink is a keyed table on ``(station_id, window_start)`` kept as Parquet
without a table format.  Each micro-batch writes its emitted rows into its own
``batch_id`` partition with dynamic partition overwrite, so a batch replayed
after a failure replaces exactly what it wrote before; readers keep, per key,
the row of the highest batch.  The table belongs to one checkpoint, since a new
checkpoint restarts batch numbering.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from velolake.functions.status import STATUS_FIELD_NAMES, decode_status, event_time, station_id_of
from velolake.operators.availability import WATERMARK_DELAY, WINDOW_DURATION
from velolake.operators.merge import path_exists
from velolake.session import temporary_settings
from velolake.sources.tables import STATUS_MESSAGE_SCHEMA

KEYED_TABLE_SCHEMA = (
    "station_id string, window_start timestamp, window_end timestamp, "
    "avg_bikes_available double, batch_id bigint"
)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "station_status") -> DataFrame:
    """The status topic as a stream from the earliest offset (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_topic_files(spark: SparkSession, folder: str) -> DataFrame:
    """The status topic as a stream of Parquet files holding broker records."""
    return spark.readStream.schema(STATUS_MESSAGE_SCHEMA).parquet(folder)


def window_updates(records: DataFrame) -> DataFrame:
    """Watermarked 5-minute window averages per station, for ``update`` output.

    The watermark sits directly on the decoded records, before anything is
    filtered out, so every record with an event time advances it -- including
    records without a station ID, which form their own group and are dropped
    by the sink.
    """
    decoded = records.select(
        F.col("msg_value").cast("string").alias("v"),
        decode_status(F.col("msg_value").cast("string")).alias("m"),
    ).select(
        *[
            station_id_of("v", F.col("m.station_id")).alias(n) if n == "station_id" else F.col(f"m.{n}").alias(n)
            for n in STATUS_FIELD_NAMES
        ]
    )
    timed = decoded.withColumn("event_time", event_time("last_reported")).withWatermark(
        "event_time", WATERMARK_DELAY
    )
    agg = timed.groupBy(F.window("event_time", WINDOW_DURATION).alias("w"), "station_id").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available")
    )
    return agg.select(
        "station_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_bikes_available",
    )


class KeyedWindowSink:
    """``foreachBatch`` sink: one ``batch_id`` partition per micro-batch, replaced on replay."""

    def __init__(self, table_path: str):
        self.table_path = table_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("station_id").isNotNull()).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        # State has a fixed number of partitions, often far more than cores, and each would become a task and a file of few rows.
        tasks = batch.sparkSession.sparkContext.defaultParallelism
        # One action per micro-batch.  An empty batch creates no partition.
        (
            rows.coalesce(tasks).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.table_path)
        )


def start(
    records: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    idle_batches: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the availability stream into the keyed table.

    With a single stateful step, records count as late by the watermark that all earlier
    micro-batches gave, also right after a restart.  Spark's extra micro-batches without data only
    evict closed windows sooner, for topics that fall silent; without ``idle_batches`` the next
    records do that.  ``state_partitions`` (by default the session's shuffle partitions) stays as the
    checkpoint's first start sets it.
    """
    writer = (
        window_updates(records)
        .writeStream.outputMode("update")
        .foreachBatch(KeyedWindowSink(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query keeps a copy of the session's settings as they are when it starts.
    with temporary_settings(records.sparkSession, settings):
        return writer.start()


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: per ``(station_id, window_start)``, the row of the highest batch."""
    rows = None
    if path_exists(table_path):
        try:
            rows = spark.read.schema(KEYED_TABLE_SCHEMA).parquet(table_path)
        except AnalysisException:  # a folder without data files yet
            rows = None
    if rows is None:  # the table has no files until a batch emits rows
        rows = spark.createDataFrame([], KEYED_TABLE_SCHEMA)
    # A key appears at most once per batch, so max_by over batch_id never ties; its
    # fixed-width buffers keep this a hash aggregate however long the table grows.
    latest = rows.groupBy("station_id", "window_start").agg(
        F.max_by("window_end", "batch_id").alias("window_end"),
        F.max_by("avg_bikes_available", "batch_id").alias("avg_bikes_available"),
        F.max("batch_id").alias("batch_id"),
    )
    return latest.select("station_id", "window_start", "window_end", "avg_bikes_available")


def compact_keyed_table(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Write the table's current rows (one per key) to ``out_path`` as a single batch.

    Readers of the compacted copy see the same rows as readers of the original,
    without merging every micro-batch again.  The batch id kept is the highest
    one compacted, so later micro-batches still win over it.
    """
    rows = spark.read.schema(KEYED_TABLE_SCHEMA).parquet(table_path)
    latest = rows.groupBy("station_id", "window_start").agg(
        F.max_by("window_end", "batch_id").alias("window_end"),
        F.max_by("avg_bikes_available", "batch_id").alias("avg_bikes_available"),
        F.max("batch_id").alias("batch_id"),
    )
    latest.write.partitionBy("batch_id").parquet(out_path)
    return read_keyed_table(spark, out_path)
