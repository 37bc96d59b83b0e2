"""Monthly trip archives (ZIP files held as binary rows) -> extracted and landed members.

Unpacking is the one step Spark has no reader for, so it runs in
``mapInPandas`` on the executors: each task opens the archives of its rows,
streams every wanted member to shared storage in chunks (memory stays bounded
by the chunk size, not the member size) and returns one manifest row per
member.  Parsing the CSV lines and aligning columns by header name is done by Spark's
own readers.  For them each trip CSV is written once more, into a folder of all members with the
same header and under a name that spells its source in plain characters.
"""

from __future__ import annotations

import contextlib
import csv as csv_format
import hashlib
import io
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20

MANIFEST_SCHEMA = (
    "archive_path string, member_name string, relative_path string, target_path string, "
    "bytes bigint, is_csv boolean, header array<string>, raw_header array<string>, data_rows bigint, "
    "rows_folder string, problem string"
)
MANIFEST_COLUMNS = [field.split()[0] for field in MANIFEST_SCHEMA.split(", ")]

_MONTH = re.compile(r"(\d{4})(\d{2})")


def archive_month(archive_path: str) -> str | None:
    """``yyyyMM`` from an archive's file name (``JC-202605-...zip`` -> ``202605``)."""
    m = _MONTH.search(posixpath.basename(archive_path))
    return m.group(0) if m else None


def is_trip_csv(member_name: str) -> bool:
    """A trip CSV member: the name ends in ``.csv`` and is not resource-fork junk."""
    return member_name.endswith(".csv") and "__MACOSX" not in member_name


def tree_location(archive_path: str, member_name: str) -> str:
    """``<archive folder>/<archive name without .zip>/<member>``."""
    folder, name = posixpath.split(re.sub(r"^([a-z0-9+]+:)?/+", "", archive_path))
    stem = name[: -len(".zip")] if name.endswith(".zip") else name
    return posixpath.join(folder, stem, member_name)


def landing_location(archive_path: str, member_name: str) -> str | None:
    """``YYYY/MM/<member base name>`` from the month in the archive's file name."""
    month = archive_month(archive_path)
    if month is None:
        return None
    return f"{month[:4]}/{month[4:]}/{posixpath.basename(member_name)}"


def filesystem_for(root: str):
    """A pyarrow filesystem and base path for a local path or a URI (``hdfs://``, ``s3://``)."""
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


_EMPTY_LINE = re.compile(rb"(?<=\n)\r?\n")


class LineCounter:
    """Counts non-empty lines of a byte stream fed in chunks (C-speed per chunk)."""

    def __init__(self) -> None:
        self.lines = 0
        self._carry = b""

    def feed(self, chunk: bytes) -> None:
        buf = self._carry + chunk
        cut = buf.rfind(b"\n")
        if cut < 0:
            self._carry = buf
            return
        complete, self._carry = buf[: cut + 1], buf[cut + 1 :]
        total = complete.count(b"\n")
        # Lines start after a newline; prefixing one makes the first line start alike.
        empty = len(_EMPTY_LINE.findall(b"\n" + complete))
        self.lines += total - empty

    def close(self) -> int:
        if self._carry not in (b"", b"\r"):
            self.lines += 1
        self._carry = b""
        return self.lines


def header_columns(line: bytes) -> tuple[list[str], list[str]]:
    """Column names of a header line, without their quotes and exactly as written; none for an empty line."""
    text = line.rstrip(b"\r\n").decode("utf-8-sig", errors="replace")
    # A comma counts when an even number of quotes follows it.
    return next(csv_format.reader([text]), []), re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', text) if text else []


def spelled(source: str) -> str:
    """``source`` as path segments of letters, digits, dots and dashes, with other bytes as ``_`` and two digits."""
    plain = re.sub(rb"[^A-Za-z0-9.-]", lambda m: b"_%02X" % m[0][0], source.encode()).decode()
    return "/".join("p" + plain[i : i + 200] for i in range(0, len(plain), 200))


def source_of(path: Column) -> Column:
    """The source that a file below a folder of rows was named after by :func:`spelled`."""
    name = F.regexp_extract(path, "/rows-[0-9a-f]{32}/[0-9a-f]{32}/(.*)$", 1)
    return F.url_decode(F.replace(F.regexp_replace(name, "(^|/)p", ""), F.lit("_"), F.lit("%")))


def copy_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, filesystem, targets: list[str], counter: LineCounter | None) -> None:
    """Write a member to all ``targets``, chunk by chunk, and count the lines after its first.

    Each file gets a private name and is renamed into place when whole, so a retried
    or speculative task never leaves a half-written member behind.
    """
    partials = [f"{target}.partial-{uuid.uuid4().hex}" for target in targets]
    for target in targets:
        filesystem.create_dir(posixpath.dirname(target), recursive=True)
    with contextlib.ExitStack() as files:
        source = files.enter_context(archive.open(info))
        outputs = [files.enter_context(filesystem.open_output_stream(p)) for p in partials]
        first = source.readline() if counter else b""
        for output in outputs:
            output.write(first)
        while chunk := source.read(CHUNK_BYTES):
            if counter:
                counter.feed(chunk)
            for output in outputs:
                output.write(chunk)
    for partial, target in zip(partials, targets):
        filesystem.move(partial, target)


def unpack_member(archive_path: str, archive: zipfile.ZipFile, info: zipfile.ZipInfo, root: str, layout: str, rows: str | None) -> dict | None:
    """Write one member and return its manifest row; None if the layout leaves it out."""
    filesystem, base = filesystem_for(root)
    name, csv = info.filename, is_trip_csv(info.filename)
    if not csv and layout != "tree":
        return None
    found = {"archive_path": archive_path, "member_name": name, "bytes": info.file_size, "is_csv": csv}
    targets = []
    if layout != "headers":
        place = tree_location(archive_path, name) if layout == "tree" else landing_location(archive_path, name)
        if place is None:
            raise ValueError(f"no month in the name of archive {archive_path}")
        if place.startswith("/") or ".." in place.split("/"):
            raise ValueError(f"member {name} of {archive_path} would leave the target folder")
        targets.append(posixpath.join(base, place))
        found |= {"relative_path": place, "target_path": targets[0]}
    if csv:
        with archive.open(info) as source:
            found["header"], found["raw_header"] = header_columns(source.readline())
        if rows and found["header"]:
            group = hashlib.md5("\n".join(found["header"]).encode()).hexdigest()
            found["rows_folder"] = f"{root}/{rows}/{group}"
            targets.append(posixpath.join(base, rows, group, spelled(f"{archive_path}/{name}")))
    if targets:
        counter = LineCounter() if csv else None
        copy_member(archive, info, filesystem, targets, counter)
        found["data_rows"] = counter.close() if counter else None
    return found


def unpack_archives(archives: DataFrame, root: str, layout: str = "tree", readable: bool = True, report_problems: bool = False) -> DataFrame:
    """Write archive members under ``root`` and return the manifest, one row per member.

    ``layout="tree"`` writes every file member to its :func:`tree_location`;
    ``layout="landing"`` writes only trip CSV members to :func:`landing_location`
    (replacing an earlier file there); ``layout="headers"`` writes nothing.  With ``readable``, the CSV members are also laid
    out for :func:`velolake.plans.ingest.read_members_by_header`.  With ``report_problems``, an archive that cannot be read gives a
    row with its ``problem`` instead of an error.  The manifest is persisted by the caller if it is used more than
    once, since re-running it rewrites the files.
    """
    if layout not in ("tree", "landing", "headers"):
        raise ValueError(f"unknown layout {layout!r}")
    rows = f"rows-{uuid.uuid4().hex}" if readable else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = []
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        members = [info for info in archive.infolist() if not info.is_dir()]
                        if report_problems and (damaged := archive.testzip()):
                            raise zipfile.BadZipFile(f"member {damaged} is damaged")
                        found = [unpack_member(path, archive, info, root, layout, rows) for info in members]
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError) as error:
                    if not report_problems:
                        raise
                    found = [{"archive_path": path, "problem": str(error)}]
                yield pd.DataFrame([row for row in found if row], columns=MANIFEST_COLUMNS).astype(object).replace({float("nan"): None})

    return archives.select("path", "content").mapInPandas(run, MANIFEST_SCHEMA)
