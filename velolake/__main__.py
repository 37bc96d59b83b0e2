"""Command line for scheduled runs, e.g. under ``spark-submit``.

    python -m velolake monthly-load --data-dir /lake/landed --lake-dir /lake/warehouse --month 202607
    python -m velolake monthly-load --data-dir ... --lake-dir ... --interval-start 2026-07-01
    python -m velolake refresh-bridge --data-dir ... --out-dir /lake/station_reference
    python -m velolake stream --topic-dir /lake/topic --table /lake/availability --checkpoint /lake/ckpt
    python -m velolake stream --bootstrap-servers broker:9092 --table /lake/availability --checkpoint /lake/ckpt
    python -m velolake query busiest_stations --data-dir ... --output /lake/reports/busiest

``query`` writes any registered panel or audit to Parquet (or shows it).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from velolake.plans import federated, ingest, live, loads, refresh, retention, stream, trips
from velolake.streaming import availability_stream


def _panels() -> dict:
    """Queries that read the landed tables and return a result table: functions of (spark, data_dir), options aside."""
    found = {}
    for module in (trips, live, loads, ingest, refresh, retention, stream, federated):
        for name in dir(module):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn, eval_str=True)
            options = list(signature.parameters.values())[2:]
            if (
                list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
                and all(o.default is not o.empty for o in options)
            ):
                found.setdefault(name, fn)
    return found


def _topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The status topic as a stream, from the broker or from a folder of its records."""
    if args.bootstrap_servers:
        return availability_stream.read_topic(spark, args.bootstrap_servers, args.topic)
    return availability_stream.read_topic_files(spark, args.topic_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velolake")
    sub = parser.add_subparsers(dest="command", required=True)

    monthly = sub.add_parser("monthly-load", help="land, clean, load the fact, rebuild stations, check")
    monthly.add_argument("--data-dir", required=True)
    monthly.add_argument("--lake-dir", required=True)
    monthly.add_argument("--month", action="append", help="yyyyMM; repeat for several, in order")
    monthly.add_argument("--interval-start", help="start of the scheduled interval, yyyy-mm-dd")
    monthly.add_argument("--strict", action="store_true", help="fail when a data-quality check fails")

    bridge = sub.add_parser("refresh-bridge", help="apply station information documents to the bridge")
    bridge.add_argument("--data-dir", required=True)
    bridge.add_argument("--out-dir", required=True)

    live_table = sub.add_parser("stream", help="keep the availability table up to date from the status topic")
    source = live_table.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka brokers (needs Spark's Kafka connector)")
    source.add_argument("--topic-dir", help="folder of Parquet files with broker records")
    live_table.add_argument("--topic", default="station_status", help="Kafka topic")
    live_table.add_argument("--table", required=True)
    live_table.add_argument("--checkpoint", required=True)
    live_table.add_argument("--trigger", default="30 seconds")
    live_table.add_argument("--available-now", action="store_true")

    query = sub.add_parser("query", help="run a registered panel or audit")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument("--output", help="new Parquet folder to write; shows the rows when omitted")

    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"velolake-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )

    if args.command == "monthly-load":
        start = dt.date.fromisoformat(args.interval_start) if args.interval_start else None
        log = loads.monthly_trip_load(spark, args.data_dir, months=args.month, interval_start=start, lake_dir=args.lake_dir)
        rows = log.collect()
        for r in rows:
            print(r.asDict())
        if args.strict and any(r["failed_checks"] for r in rows):
            return 1
    elif args.command == "refresh-bridge":
        refresh.station_reference_refresh(spark, args.data_dir, out_dir=args.out_dir).show(truncate=False)
    elif args.command == "stream":
        q = availability_stream.start(
            _topic(spark, args),
            args.table,
            args.checkpoint,
            available_now=args.available_now,
            processing_time=args.trigger,
        )
        q.awaitTermination()
    else:
        panels = _panels()
        if args.name not in panels:
            parser.error(f"unknown query {args.name!r}; known: {', '.join(sorted(panels))}")
        df = panels[args.name](spark, args.data_dir)
        if args.output:
            df.write.parquet(args.output)  # fails rather than replace an existing folder
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
