"""Compaction of the stream's keyed table, with a switch that readers and the stream follow in one step.

The table is a row of editions, ``edition=0``, ``edition=1`` and so on.  The stream appends its micro-batches to the newest complete
one.  Compacting writes the current rows, one per station and window, as the first batch of the next edition.  Spark marks a
folder as complete only after all its files are in place, so until then everybody keeps to the edition before, and a
compaction that was cut off is simply written anew by the next one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.sources.archives import filesystem_for
from velolake.streaming.availability_stream import KEYED_TABLE_SCHEMA, read_keyed_table

#: Batch of the compacted rows: below every micro-batch, so that one replayed after a failure neither replaces them nor loses to them.
COMPACTED = -1


class EditionedTable:
    """The keyed availability table under ``root``, compacted from edition to edition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folder(self, edition: int) -> str:
        return f"{self.root}/edition={edition}"

    def editions(self) -> dict[int, bool]:
        """Every edition's number, and whether it still holds batches, for those that are complete or the first."""
        from pyarrow import fs

        filesystem, base = filesystem_for(self.root)
        found = {0: False}
        for entry in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True)):
            number = entry.base_name.removeprefix("edition=")
            if entry.type == fs.FileType.Directory and number.isdigit():
                names = {e.base_name for e in filesystem.get_file_info(fs.FileSelector(posixpath.join(base, entry.base_name)))}
                if number == "0" or "_SUCCESS" in names:
                    found[int(number)] = any(name.startswith("batch_id=") for name in names)
        return found

    def current(self) -> str:
        """Folder of the newest complete edition: what readers read and the stream writes to."""
        return self.folder(max(self.editions()))

    def read(self) -> DataFrame:
        """One row per station and window, that of the latest micro-batch which emitted it."""
        return read_keyed_table(self.spark, self.current())

    def compact(self) -> None:
        """Start the next edition with the current rows; call it between micro-batches, with the stream stopped.

        The edition before stays for readers that have begun with it, and older ones are emptied.
        """
        newest = max(self.editions())
        self.empty_before(newest)
        rows = read_keyed_table(self.spark, self.folder(newest)).withColumn("batch_id", F.lit(COMPACTED).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(self.folder(newest + 1))

    def empty_before(self, edition: int | None = None) -> None:
        """Remove the superseded rows of all editions before ``edition`` (by default the current one) from storage."""
        found = self.editions()
        for number, filled in found.items():
            if filled and number < (max(found) if edition is None else edition):
                none = self.spark.createDataFrame([], KEYED_TABLE_SCHEMA)
                none.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.folder(number))
