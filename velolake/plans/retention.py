"""Retention of availability windows: old ones are rolled up per station and day, then dropped.

Both tables are partitioned by UTC day, and a day belongs to exactly one of them.  Its rollup is written first and appears
as a whole; from then on readers ignore the day's windows, whether they are dropped already or not.  So a run that
stops at any point loses and doubles nothing, and the next one drops what was left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.times import utc_day
from velolake.operators.availability import AVAILABILITY_COLUMNS, daily_rollup
from velolake.operators.merge import read_or_none, replace_partition, write_partitions
from velolake.plans import live
from velolake.session import new_run_dir

WINDOW_SCHEMA = "station_id string, window_start timestamp, window_end timestamp, avg_bikes_available double, day date"
ROLLUP_SCHEMA = (
    "station_id string, windows bigint, empty_windows bigint, mean_avg_bikes double, min_avg_bikes double, max_avg_bikes double, day date"
)


class AvailabilityHistory:
    """Recent windows and older daily rollups under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.window_path, self.rollup_path = spark, f"{root}/windows", f"{root}/daily"

    def table(self, path: str, schema: str) -> DataFrame:
        found = read_or_none(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def store(self, windows: DataFrame) -> None:
        """Write windows, replacing those of the same days."""
        write_partitions(windows.select(*AVAILABILITY_COLUMNS, utc_day("window_start").alias("day")), self.window_path, ["day"])

    def rollups(self) -> DataFrame:
        return self.table(self.rollup_path, ROLLUP_SCHEMA)

    def windows(self) -> DataFrame:
        """Windows of the days that are not rolled up."""
        return self.table(self.window_path, WINDOW_SCHEMA).join(self.rollups().select("day").distinct(), "day", "left_anti")

    def roll_up(self, keep_days: int) -> None:
        """Write the rollups of all days that are ``keep_days`` or more before the last one."""
        windows = self.windows()
        last = windows.agg(F.max("day")).first()[0]
        if last is not None:
            old = windows.where(F.col("day") <= F.date_sub(F.lit(last), keep_days))
            write_partitions(daily_rollup(old.select(*AVAILABILITY_COLUMNS)), self.rollup_path, ["day"])

    def drop_rolled_up(self) -> None:
        """Remove the windows of rolled-up days from storage."""
        stored = self.table(self.window_path, WINDOW_SCHEMA)
        left = stored.select("day").distinct().join(self.rollups().select("day").distinct(), "day", "left_semi")
        # One row per day since the last run.
        for row in left.orderBy("day").collect():
            replace_partition(stored.limit(0), self.window_path, {"day": str(row.day)})

    def retain(self, keep_days: int) -> None:
        self.roll_up(keep_days)
        self.drop_rolled_up()

    def read(self) -> DataFrame:
        """The whole history: a row per recent window and per older station and day."""
        average = F.col("avg_bikes_available")
        figures = ["windows", "empty_windows", "mean_avg_bikes", "min_avg_bikes", "max_avg_bikes"]
        recent = self.windows().select(
            "station_id", F.lit("window").alias("grain"), F.col("window_start").alias("period_start"), F.lit(1).cast("bigint").alias("windows"),
            F.when(average == 0, 1).otherwise(0).cast("bigint").alias("empty_windows"), *[average.alias(name) for name in figures[2:]],
        )
        midnight = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400)
        return recent.unionByName(self.rollups().select("station_id", F.lit("day").alias("grain"), midnight.alias("period_start"), *figures))


def station_rollup_retention(spark: SparkSession, data_dir: str, keep_days: int = 1, out_dir: str | None = None) -> DataFrame:
    """Store all availability windows, roll up and drop those older than ``keep_days``, and return the whole history."""
    history = AvailabilityHistory(spark, out_dir or new_run_dir(spark, "availability-history"))
    history.store(live.windows(spark, data_dir))
    history.retain(keep_days)
    return history.read()
