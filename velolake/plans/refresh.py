"""The daily station reference refresh, and publishing polled status documents to the topic.

The bridge table is written as numbered versions (``version=000001`` ...): each
refresh reads the current version, upserts one document and writes the next
version, so no refresh overwrites files it is reading and a failed refresh
leaves the previous version current.  The bridge holds one row per feed
station, so a version is small however many trips or status records exist.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.status import decode_status
from velolake.operators import bridge as br
from velolake.operators import merge
from velolake.session import new_run_dir
from velolake.sources.feeds import snapshot_messages
from velolake.sources.tables import read_station_feed_docs, read_status_snapshots

BRIDGE_SCHEMA = "gbfs_station_id string, short_name string, station_name string, last_refreshed timestamp"
REFRESH_LOG_SCHEMA = (
    "refresh int, last_updated bigint, elements_listed bigint, rows_upserted bigint, status string"
)


def refresh(
    spark: SparkSession,
    table_root: str,
    version: int,
    current: DataFrame | None,
    document: DataFrame,
    strict: bool = False,
):
    """Apply one document; returns ``(table, log_row)``.

    A document listing a station twice fails its refresh: the table stays as it
    was and the log says so, or, with ``strict``, :class:`DuplicateStationError`
    is raised so a scheduler marks the run failed.
    """
    new_table, listed = br.upsert_refresh(current, document)
    head = document.select(F.coalesce(F.size("data.stations"), F.lit(0)), "last_updated").first()
    elements, stamp = head[0], head[1]
    # One aggregate gives both the rows upserted and whether an ID repeats.
    stats = listed.agg(F.count(F.lit(1)), F.countDistinct("gbfs_station_id")).first()
    rows, distinct_ids = stats[0], stats[1]
    if rows != distinct_ids:
        if strict:
            raise br.DuplicateStationError(f"document of {stamp} lists a station ID twice")
        return current, (version, stamp, elements, 0, "failed: station listed twice")
    path = f"{table_root}/version={version:06d}"
    new_table.select(*br.BRIDGE_COLUMNS).write.parquet(path)
    return spark.read.schema(BRIDGE_SCHEMA).parquet(path), (version, stamp, elements, rows, "ok")


def _existing_versions(table_root: str) -> dict[int, bool]:
    """Version numbers in use, in order, and whether the write of each was completed."""
    from velolake.sources.archives import filesystem_for
    from pyarrow import fs

    filesystem, base = filesystem_for(table_root)
    info = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    folders = sorted((i for i in info if i.type == fs.FileType.Directory and i.base_name.startswith("version=")), key=lambda i: i.base_name)
    marks = filesystem.get_file_info([f"{i.path}/_SUCCESS" for i in folders])
    return {int(i.base_name.split("=", 1)[1]): m.type == fs.FileType.File for i, m in zip(folders, marks)}


def station_reference_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply every station information document in time order; return the final bridge table.

    Resumable: when ``out_dir`` already holds versions, the refresh continues from
    the newest one and skips documents its log records as applied, so a rerun
    after a failure neither repeats nor rewrites earlier refreshes.
    """
    root = out_dir or new_run_dir(spark, "station-reference")
    table_root = f"{root}/station_reference"
    log_root = f"{root}/refresh_log"
    docs = br.distinct_documents(read_station_feed_docs(spark, data_dir)).withColumn("_doc", br.document_id())
    versions = _existing_versions(table_root)
    table, done = None, set()
    complete = [version for version, whole in versions.items() if whole]
    if complete:
        table = spark.read.schema(BRIDGE_SCHEMA).parquet(f"{table_root}/version={complete[-1]:06d}")
        if merge.path_exists(log_root):
            done = {r["doc"] for r in spark.read.parquet(log_root).select("doc").collect()}
    staged = f"{root}/documents-{uuid.uuid4().hex}"
    docs.write.parquet(staged)
    docs = spark.read.parquet(staged)
    # One row per daily document: the refresh schedule, not the data, sets this count.
    order = [
        r["_doc"]
        for r in docs.select("_doc", "last_updated").orderBy("last_updated", "_doc").collect()
        if r["_doc"] not in done
    ]
    version = max(versions, default=0)
    for doc_id in order:
        version += 1
        table, entry = refresh(
            spark, table_root, version, table, docs.where(F.col("_doc") == doc_id).drop("_doc"), strict
        )
        spark.createDataFrame([entry + (doc_id,)], REFRESH_LOG_SCHEMA + ", doc string").write.mode(
            "append"
        ).parquet(log_root)
    if table is None:
        return spark.createDataFrame([], BRIDGE_SCHEMA)
    return table


def status_snapshot_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one keyed JSON message per station per polled document; read back and decode.

    Messages are written to a topic folder (key and value, as a Kafka sink would
    receive them) and the output decodes each value read back from there.
    """
    root = out_dir or new_run_dir(spark, "status-publish")
    topic = f"{root}/topic"
    snapshot_messages(read_status_snapshots(spark, data_dir)).write.mode("append").parquet(topic)
    back = spark.read.schema("msg_key string, msg_value string").parquet(topic)
    decoded = back.select("msg_key", "msg_value", decode_status("msg_value").alias("m"))
    return decoded.select("msg_key", "msg_value", "m.*")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "station_status") -> None:
    """Write keyed messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

