"""Keyed loads without a table format: partition overwrite, incremental appends, upserts.

Parquet has no ``MERGE``; these helpers express keyed loads as anti-joins and
unions and write them so that each run touches only the partitions it owns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, values: dict[str, str]) -> None:
    """Replace one partition of the table at ``path`` by the rows of ``df``, also where there are none.

    Dynamic overwrite leaves a partition as it was when nothing is written to it.
    """
    folder = "/".join(f"{column}={value}" for column, value in values.items())
    df.drop(*values).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table with a declared schema, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def path_exists(path: str) -> bool:
    """Whether a folder or file exists (local path or filesystem URI)."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        filesystem, base = fs.FileSystem.from_uri(path)
    else:
        filesystem, base = fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None when it has not been written yet."""
    if not path_exists(path):
        return None
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException:
        return None


def high_water_mark(target: DataFrame | None, column: str) -> str | None:
    """The largest value of ``column`` in the target, or None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def incremental_rows(source: DataFrame, mark: str | None, column: str) -> DataFrame:
    """Rows strictly above the high-water mark; everything when there is no mark."""
    if mark is None:
        return source
    return source.where(F.col(column) > F.lit(mark))

