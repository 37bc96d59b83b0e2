"""What the training-data operators share: reading, staging and running offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.session import new_run_dir

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later plans start from the files, so a lost executor costs a re-read, not a
    recomputation, and values that depend on row order stay as first computed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_offset(df: DataFrame, keys: list[str], order: list[str], amount: Column, name: str,
                        spread: int = 4096) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys`` that come before.

    The order is by a hash of the ``order`` columns, then by those columns.  Sums are
    taken in two steps, over ``spread`` hash slices of each key and then within a
    slice, so that a key with most of the rows is still shared among many tasks.
    Rows equal in all ``order`` columns get distinct offsets.
    """
    sliced = df.withColumns({"__slice": F.pmod(F.xxhash64(*order), F.lit(spread)), "__amount": amount})
    totals = sliced.groupBy(*keys, "__slice").agg(F.sum("__amount").alias("__total"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        F.col("__slice").alias("__of_slice"),
        F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__start"),
    )
    same = F.col("__slice") == F.col("__of_slice")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__key{i}"))
    within = Window.partitionBy(*keys, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("__within", F.coalesce(F.sum("__amount").over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("__start") + F.col("__within"))
        .drop("__slice", "__amount", "__within", "__of_slice", "__start", *[f"__key{i}" for i in range(len(keys))])
    )
