"""Archive ingestion: landed ZIP archives -> extracted members -> raw trip rows -> Silver.

CSV members are parsed by Spark's CSV reader.  Spark aligns CSV columns by
position, and members differ in column order and in which columns they carry,
so unpacking puts members with the same header into one folder.  Each folder is read
with its own all-text schema, and the parts are unioned by column name; a trip column missing
from a part is NULL.  The number of parts is the number of distinct headers, not of files, and each
row's source is spelled in the path of its file.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velolake.operators import cleaning
from velolake.plans.loads import RUN_LOG_SCHEMA, SILVER_PARTITIONS, SILVER_SCHEMA, Lake, run_month
from velolake.session import new_run_dir
from velolake.sources.archives import MANIFEST_SCHEMA, source_of, unpack_archives
from velolake.sources.tables import TRIP_COLUMNS, read_trip_archives

RAW_TEXT_COLUMNS = ["source_file"] + TRIP_COLUMNS


def extract(archives: DataFrame, root: str, layout: str, **options: bool) -> DataFrame:
    """Unpack archives under ``root/files`` and return the manifest, written once per run."""
    manifest_path = f"{root}/manifest-{uuid.uuid4().hex}"
    unpack_archives(archives, f"{root}/files", layout, **options).write.parquet(manifest_path)
    return archives.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def archive_tree_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every file member of every archive, written under a folder named after its archive."""
    root = out_dir or new_run_dir(spark, "archive-tree")
    manifest = extract(read_trip_archives(spark, data_dir), root, "tree", readable=False)
    return manifest.select(F.col("relative_path").alias("extracted_path"), "bytes")


def archive_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trip CSV members landed at ``YYYY/MM/<name>``, with a manifest of what was landed."""
    root = out_dir or new_run_dir(spark, "archive-landing")
    manifest = extract(read_trip_archives(spark, data_dir), root, "landing", readable=False)
    return manifest.select(
        F.col("relative_path").alias("landed_key"),
        "archive_path",
        "member_name",
        "bytes",
        "data_rows",
    )


def csv_header_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per column of every trip CSV member's header line."""
    root = out_dir or new_run_dir(spark, "csv-headers")
    manifest = extract(read_trip_archives(spark, data_dir), root, "headers", readable=False)
    return manifest.select(
        F.concat_ws("/", "archive_path", "member_name").alias("source_file"),
        F.posexplode("raw_header").alias("pos", "column_name"),
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def read_members_by_header(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """All data lines of the CSV members as the 13 trip columns in text, aligned by name."""
    parts = []
    # One row per distinct header.
    for group in manifest.where(F.col("rows_folder").isNotNull()).select("rows_folder", "header").distinct().collect():
        names = [f"_{i}" for i in range(len(group.header))]
        rows = (
            spark.read.schema(StructType([StructField(n, StringType(), True) for n in names]))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", True)
            .csv(group.rows_folder)
        )
        # A name that occurs twice means its first column.
        columns = [F.col(names[group.header.index(c)]) if c in group.header else F.lit(None).cast("string") for c in TRIP_COLUMNS]
        parts.append(rows.select(source_of(F.col("_metadata.file_path")).alias("source_file"), *[c.alias(n) for c, n in zip(columns, TRIP_COLUMNS)]))
    if not parts:
        return spark.createDataFrame([], StructType([StructField(c, StringType(), True) for c in RAW_TEXT_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)


def csv_union_by_name(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data line of every trip CSV member as the 13 trip columns in text, aligned by header name."""
    root = out_dir or new_run_dir(spark, "csv-union")
    return read_members_by_header(spark, extract(read_trip_archives(spark, data_dir), root, "tree"))


def raw_trips_from_archives(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Raw trip rows with ``source_month`` from each archive's file name."""
    rows = read_members_by_header(spark, manifest)
    archive = F.substring_index(F.substring_index("source_file", ".zip/", 1), "/", -1)
    return rows.withColumn("source_month", F.regexp_extract(archive, r"(\d{6})", 1))


def archive_trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archives to Silver, written partitioned by region and source month, read back."""
    root = out_dir or new_run_dir(spark, "archive-ingest")
    manifest = extract(read_trip_archives(spark, data_dir), root, "tree")
    silver = cleaning.clean_trips(raw_trips_from_archives(spark, manifest))
    path = f"{root}/silver"
    (
        silver.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*cleaning.SILVER_COLUMNS)


ARCHIVE_LOG_SCHEMA = RUN_LOG_SCHEMA.replace("source_month string", "source_month string, landed_files bigint, raw_rows bigint")


def load_archives(lake: Lake, archives: DataFrame, month: str) -> dict:
    """One monthly run from archives to checks: CSV files landed, Silver, fact table, station dimension.

    Archives that cannot be opened are left out, logged and kept in the lake's list of problems.  Every
    data line counted while unpacking must arrive as a row, or the run stops before Silver is touched.
    """
    spark = lake.spark
    manifest = extract(archives, f"{lake.root}/landed", "landing", report_problems=True)
    report_problems(lake, manifest.where(F.col("problem").isNotNull()).select("archive_path", "problem"))
    landed, lines = manifest.where("is_csv").agg(F.count(F.lit(1)), F.coalesce(F.sum("data_rows"), F.lit(0))).first()
    staged = lake.staging("raw-trips")
    raw_trips_from_archives(spark, manifest).write.parquet(staged)
    raw = spark.read.parquet(staged)
    # Members without a header have no lines either.
    if (found := raw.count()) != lines:
        raise RuntimeError(f"{lines} data lines were landed for {month}, but {found} rows were read")
    return {"source_month": month, "landed_files": landed, "raw_rows": lines} | run_month(lake, raw, month)


def report_problems(lake: Lake, problems: DataFrame) -> None:
    """Log archives that were left out and add them to the lake's ``archive_problems`` table."""
    problems.write.mode("append").parquet(f"{lake.root}/archive_problems")
    for row in problems.limit(100).collect():
        logging.getLogger(__name__).warning("left out %s: %s", row.archive_path, row.problem)


def archive_monthly_load(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None, lake_dir: str | None = None) -> DataFrame:
    """The monthly job from landed archives to data checks, for each month in order on one lake; one row per run."""
    lake = Lake(spark, lake_dir or new_run_dir(spark, "archive-load"))
    named = F.regexp_extract(F.substring_index("path", "/", -1), r"\d{6}", 0)
    archives = read_trip_archives(spark, data_dir).withColumn("month", named)
    undated = archives.where("month = ''").select(F.col("path").alias("archive_path"), F.lit("no month in its name").alias("problem"))
    report_problems(lake, undated)
    if months is None:
        months = [r.month for r in archives.where("month != ''").select("month").distinct().orderBy("month").collect()]
    log = [load_archives(lake, archives.where(F.col("month") == month), month) for month in months]
    return spark.createDataFrame([tuple(r.values()) for r in log], ARCHIVE_LOG_SCHEMA)
