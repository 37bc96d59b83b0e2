"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by digest.  A batch is reduced to
one row per digest, anti-joined with the index by sort-merge (the index side needs
no shuffle) and what is new is appended, so a later batch never repeats a text
that an earlier one brought.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.common import read_table, staged
from velolake.session import new_run_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; a null text counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


class DigestIndex:
    """Digests seen so far, with the document that stays for each and the batch that brought it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open the index at ``path``, or start an empty one there.

        ``buckets`` has to stay the same for the life of an index; size it so that one bucket of
        digests sorts within a task.  By default there are as many as the session has shuffle partitions.
        """
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.buckets, self.name = spark, buckets, f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, rows: DataFrame, batch: str) -> None:
        """Append the digests of ``rows`` (doc_id, digest) that the index lacks; the smallest doc_id stays."""
        firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        fresh = firsts.hint("merge").join(self.table().select("digest"), "digest", "left_anti")
        # Staged first: Spark refuses to append to a table that the same plan reads.
        fresh = staged(fresh.withColumn("batch", F.lit(batch)), "fresh-digests")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """One row per document: which document of its group stays, and whether it is this one.

    Returns doc_id, keep_id, group_size (rows of this batch with that text), kept and
    text_sha256.  Running a batch again under its name gives the same verdicts, also
    after a run that was cut off.  Rows that share both text and doc_id share their
    verdict; where all rows of a text lack a doc_id, none can be named, keep_id is
    null and all of them are kept.  An empty batch gives an empty result.
    """
    rows = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index.add(rows, batch)
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = index.table().join(sizes, "digest")
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("batch") == batch)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents whose text neither the index nor an earlier row of the batch has, all columns kept.

    Exactly one row of each new text stays, the one with the smallest doc_id (null
    last), also where rows repeat in full.
    """
    index.add(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), batch)
    new = index.table().where(F.col("batch") == batch).select(F.col("digest").alias("__digest"))
    first = Window.partitionBy("__digest").orderBy(F.col("doc_id").asc_nulls_last())
    return (
        docs.withColumn("__digest", text_digest(F.col("text")))
        # Spark keeps the first row of each digest before the shuffle as well, so a large group never moves.
        .withColumn("__row", F.row_number().over(first))
        .where("__row = 1")
        .join(new, "__digest", "left_semi")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the copies among all documents, as the first batch of a new index."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return mark_copies(read_table(spark, data_dir, "documents"), index, "documents")
