"""The live availability job run against a topic replayed hour by hour.

``status_messages`` holds broker records in append order.  The replay
publishes the records of each UTC clock hour to a topic folder and lets the
streaming query process them, so each hour is one micro-batch.  Two ways:

* :meth:`HourlyReplay.run` keeps one query running; the records are staged
  once, partitioned by hour, and each hour's folder is then moved into the
  topic in one rename, so the query never sees half an hour, and
  ``processAllAvailable`` waits for it.
* :meth:`HourlyReplay.catch_up` starts the query with ``availableNow`` on the
  same checkpoint after each hour -- every step is a restart from the
  checkpoint, which is how recovery is exercised.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators import availability as av
from velolake.plans import refresh, trips
from velolake.session import checkpointed, new_run_dir
from velolake.sources.feeds import with_batch_hour
from velolake.sources.tables import STATUS_MESSAGE_SCHEMA, read_status_messages
from velolake.streaming import availability_stream as stream
from velolake.streaming.compaction import EditionedTable


#: The window state gets one partition for so many bytes of the largest hour's Parquet files, some 40,000 records.
STATE_PARTITION_BYTES = 1 << 20


class HourlyReplay:
    """Folders of one replay: the topic files, the checkpoint and the keyed table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.topic = f"{self.root}/topic"
        self.checkpoint = f"{self.root}/checkpoint"
        self.table = f"{self.root}/station_rolling_availability"
        self.state_partitions: int | None = None

    def hours(self, messages: DataFrame) -> list:
        """The UTC hours holding records, in order (one per micro-batch)."""
        tagged = with_batch_hour(messages)
        return [r[0] for r in tagged.select("batch_hour").distinct().orderBy("batch_hour").collect()]

    def append_hour(self, messages: DataFrame, hour) -> None:
        batch = with_batch_hour(messages).where(F.col("batch_hour") == F.lit(hour)).drop("batch_hour")
        batch.write.mode("append").parquet(self.topic)

    def stage_hours(self, messages: DataFrame) -> list[int]:
        """Write every record once, partitioned by its UTC hour; return the hours in order."""
        from pyarrow import fs as pafs

        from velolake.sources.archives import filesystem_for

        staged = f"{self.root}/staging-all"
        tagged = with_batch_hour(messages).withColumn(
            "hour", (F.unix_seconds("batch_hour") / 3600).cast("long")
        )
        tagged.drop("batch_hour").write.partitionBy("hour").parquet(staged)
        filesystem, base = filesystem_for(staged)
        sizes = Counter()
        for file in filesystem.get_file_info(pafs.FileSelector(base, recursive=True)):
            folder = posixpath.basename(posixpath.dirname(file.path))
            if file.type == pafs.FileType.File and folder.startswith("hour="):
                sizes[int(folder.split("=", 1)[1])] += file.size
        wanted = -(-max(sizes.values(), default=1) // STATE_PARTITION_BYTES)
        self.state_partitions = min(wanted, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return sorted(sizes)

    def release_hour(self, hour: int) -> None:
        """Move one staged hour into the topic folder in a single rename."""
        from velolake.sources.archives import filesystem_for

        filesystem, base = filesystem_for(self.root)
        # By day, so that the stream lists few folders at each level, however long the topic is.
        day = posixpath.join(base, "topic", f"day={hour // 24}")
        filesystem.create_dir(day, recursive=True)
        filesystem.move(posixpath.join(base, "staging-all", f"hour={hour}"), posixpath.join(day, f"hour={hour}"))

    def run(self, messages: DataFrame) -> None:
        """Process every hour as one micro-batch of a single running query.

        The records are read and staged once, partitioned by hour; each step then
        only renames one hour's folder into the topic.
        """
        self.run_hours(self.stage_hours(messages), self.table)

    def run_hours(self, hours: list[int], table: str) -> None:
        """Process staged hours one by one, from where the checkpoint stands, into the folder ``table``."""
        if not hours:
            return
        self.release_hour(hours[0])
        query = stream.start(
            stream.read_topic_files(self.spark, self.topic),
            table,
            self.checkpoint,
            available_now=False,
            processing_time="0 seconds",
            idle_batches=False,
            state_partitions=self.state_partitions,
        )
        try:
            query.processAllAvailable()
            for hour in hours[1:]:
                self.release_hour(hour)
                query.processAllAvailable()
        finally:
            query.stop()

    def drop_topic(self) -> None:
        """Empty the topic folder that this replay filled, as a broker does when its retention runs out."""
        none = self.spark.createDataFrame([], STATUS_MESSAGE_SCHEMA)
        none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.topic)

    def catch_up(self) -> None:
        query = stream.start(stream.read_topic_files(self.spark, self.topic), self.table, self.checkpoint)
        query.awaitTermination()

    def table_now(self) -> DataFrame:
        return stream.read_keyed_table(self.spark, self.table)


def live_availability_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the topic hour by hour through the streaming job; return the keyed table."""
    replay = HourlyReplay(spark, out_dir or new_run_dir(spark, "live-stream"))
    replay.run(read_status_messages(spark, data_dir))
    return replay.table_now()


def availability_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages that the watermarked stream keeps: late records dropped, the state of closed windows evicted."""
    return live_availability_stream(spark, data_dir)


def live_table_compaction(spark: SparkSession, data_dir: str, compact_every: int = 12, out_dir: str | None = None) -> DataFrame:
    """Replay the topic with the stored table compacted after every ``compact_every`` hours and at the end; return the table."""
    replay = HourlyReplay(spark, out_dir or new_run_dir(spark, "live-compacted"))
    table = EditionedTable(spark, replay.table)
    hours = replay.stage_hours(read_status_messages(spark, data_dir))
    for at in range(0, len(hours), compact_every):
        replay.run_hours(hours[at : at + compact_every], table.current())
        table.compact()
    table.empty_before()
    return table.read()


def stored_live_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All live panels from stored tables alone: availability, bridge and station dimension, with the topic's records gone.

    So the shortage history reaches back further than the topic's retention.  The bridge is stored while the stream runs,
    as the small jobs of both leave most cores idle.
    """
    root = out_dir or new_run_dir(spark, "stored-dashboard")
    replay = HourlyReplay(spark, f"{root}/live")
    with ThreadPoolExecutor(1) as beside:
        store_bridge = inheritable_thread_target(spark)(refresh.station_reference_refresh)
        stored = beside.submit(store_bridge, spark, data_dir, f"{root}/reference")
        replay.run(read_status_messages(spark, data_dir))
        bridge = stored.result()
    # Not beside the stream: its start changes the session's shuffle partitions for a moment, and this job reads all trips.
    trips.stations(spark, data_dir).write.parquet(f"{root}/dim_station")
    replay.drop_topic()
    return dashboard_from_tables(replay.table_now(), bridge, spark.read.parquet(f"{root}/dim_station"))


def dashboard_from_tables(availability: DataFrame, bridge: DataFrame, stations: DataFrame) -> DataFrame:
    """The empty count, both top-ten lists and the shortage list, the first three from one latest window."""
    now = av.dashboard_from_mapped(checkpointed(av.latest_mapped(availability, av.latest_window(availability), bridge, stations)))
    none = F.lit(None)
    shortage = av.chronic_shortage(availability, bridge, stations).select(
        F.lit("shortage").alias("panel"), "rank", "display_name", none.cast("string").alias("station_id"),
        F.col("empty_windows").cast("double").alias("value"), "hours_empty", none.cast("timestamp").alias("window_start"),
    )
    return now.select(
        "panel", "rank", "display_name", "station_id", "value", none.cast("double").alias("hours_empty"), "window_start"
    ).unionByName(shortage)
