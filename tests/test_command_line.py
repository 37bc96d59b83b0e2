"""What the command line offers, and where its stream reads from."""

from __future__ import annotations

import pytest

from velolake import __main__ as command_line


class Started:
    def awaitTermination(self):
        pass


def test_only_queries_are_offered():
    panels = command_line._panels()
    assert {"busiest_stations", "live_availability_stream", "station_rollup_retention", "late_records_dropped"} <= set(panels)
    assert not {"resolve_month", "run_month", "stratified_sample", "dashboard_from_tables", "HourlyReplay"} & set(panels)


@pytest.mark.parametrize(
    "source,expected",
    [
        (["--bootstrap-servers", "broker:9092"], ("broker", "broker:9092", "station_status")),
        (["--bootstrap-servers", "broker:9092", "--topic", "docks"], ("broker", "broker:9092", "docks")),
        (["--topic-dir", "/lake/topic"], ("folder", "/lake/topic")),
    ],
)
def test_stream_reads_a_broker_or_a_folder(spark, monkeypatch, source, expected):
    started = []
    stream = command_line.availability_stream
    monkeypatch.setattr(stream, "read_topic", lambda _, servers, topic: ("broker", servers, topic))
    monkeypatch.setattr(stream, "read_topic_files", lambda _, folder: ("folder", folder))
    monkeypatch.setattr(stream, "start", lambda records, *args, **options: started.append((records, *args)) or Started())
    assert command_line.main(["stream", *source, "--table", "/lake/t", "--checkpoint", "/lake/c"]) == 0
    assert started == [(expected, "/lake/t", "/lake/c")]


def test_stream_needs_exactly_one_source():
    for source in ([], ["--bootstrap-servers", "b:9092", "--topic-dir", "/lake/topic"]):
        with pytest.raises(SystemExit):
            command_line.main(["stream", *source, "--table", "/lake/t", "--checkpoint", "/lake/c"])
