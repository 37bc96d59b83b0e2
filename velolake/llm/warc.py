"""WARC archives of web pages: writing with revisit records, and reading that salvages damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from velolake.llm.common import read_table
from velolake.session import new_run_dir

#: Where a record can start: a gzip member, or the version line of an uncompressed record.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: A gzip member without content.  It separates records, because Spark's text writer wants a separator.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: What a row of a read archive holds.
COLUMNS = {
    "path": "string", "offset": "long", "length": "long", "problem": "string", "record_type": "string",
    "record_id": "string", "target_uri": "string", "refers_to": "string", "payload_digest": "string",
    "payload_bytes": "long", "payload": "binary",
}


def base32_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hexadecimal digits make four characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@F.pandas_udf(BinaryType())
def gzipped(records: pd.Series) -> pd.Series:
    return records.map(lambda record: gzip.compress(record, compresslevel=4, mtime=0))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 10_000) -> None:
    """Write one record per page (page_id, url, html) to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id becomes a
    response record; the others become revisit records that refer to it, with the HTTP headers but
    no payload.  A null html is an empty payload.  Rows that share the smallest page_id are all responses.
    A page without page_id refers to the first that has one, and where none has, all are responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_digest(F.col("payload")))
    firsts = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F<>]", "_")
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), http)
    record = F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))
    (
        # A string column can hold any bytes; the text writer copies them as they are.
        rows.join(firsts, "digest", "left").select(gzipped(record).cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
        .option("maxRecordsPerFile", records_per_file).text(path)
    )


def unzipped(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``."""
    member, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member cut short")
        chunk = data[at : at + (1 << 16)]
        parts.append(member.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(member.unused_data)


def parsed(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record at ``at`` and its end; a ValueError says which check it fails."""
    head_end = data.obj.find(b"\r\n\r\n", at)
    if not START.match(data, at) or head_end < 0:
        raise ValueError("no version line or headers")
    lines = bytes(data[at:head_end]).decode(errors="replace").split("\r\n")[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not {"warc-type", "warc-record-id"} <= headers.keys():
        raise ValueError("mandatory header missing")
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    end = head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    http, _, payload = bytes(data[head_end + 4 : end]).partition(b"\r\n\r\n")
    digest, kind = headers.get("warc-payload-digest", "").removeprefix("sha1:"), headers.get("warc-type")
    if kind == "response" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError("payload does not match its digest")
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id"), "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"), "payload_digest": digest or None,
        "payload_bytes": int(told[1]) if told and kind == "revisit" else len(payload), "payload": payload,
    }, end + 4


def salvaged(content: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a row with the problem for each stretch of bytes between them.

    After a failed check the search goes on one byte later, at the next gzip member or version line,
    until a record there passes every check.
    """
    data, at, lost, problem = memoryview(content), 0, None, None
    while at < len(data):
        try:
            if data[at : at + 3] == b"\x1f\x8b\x08":
                member, end = unzipped(data, at)
                records, inner = [], 0
                while inner < len(member):
                    record, inner = parsed(memoryview(member), inner)
                    records.append(record)
            else:
                record, end = parsed(data, at)
                records = [record]
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, problem = at, str(error)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if records and lost is not None:
            yield {"offset": lost, "length": at - lost, "problem": problem}
            lost = None
        yield from ({"offset": at, "length": end - at, **record} for record in records)
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "problem": problem}


def read_archives(spark: SparkSession, path: str, rows_at_once: int = 500) -> DataFrame:
    """Records of all archives under ``path``, gzipped by record or not compressed.

    Rows with a ``problem`` are no records but the quarantined byte ranges: file, offset, length and the check that failed.
    An archive is read by one task, so writers should bound its size.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in COLUMNS.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = ({"path": name.as_py(), **row} for row in salvaged(content.as_py()))
                while some := list(itertools.islice(rows, rows_at_once)):
                    yield pa.RecordBatch.from_pylist(some, schema)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and return what the records say of each page."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)

    def page_id(urn: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({urn}, ':([0-9-]+)>', 1) AS BIGINT)")

    return read_archives(spark, path).where("problem IS NULL").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"),
    )
