"""Session-level helpers: where jobs may write their own tables.

Jobs that materialise tables (Silver, the fact table, stream checkpoints) write
them under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
a local-mode session without that setting gets a private temporary folder, which
is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) "
                "for jobs that write tables on a cluster"
            )
        root = tempfile.mkdtemp(prefix="velolake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job; nothing else writes there."""
    return f"{checkpoint_root(spark)}/velolake/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint folder, with its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


MAX_SHUFFLE_PARTITIONS = 100_000


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 1 << 30) -> dict[str, str]:
    """Settings that size shuffles and input splits for a job reading ``input_bytes``.

    Shuffle partitions are chosen so each holds about ``target_partition_bytes``
    of the input (at least two per core, at most ``MAX_SHUFFLE_PARTITIONS`` so the
    map x reduce block count stays manageable); adaptive execution then
    coalesces small ones and splits skewed ones at run time.  Input splits stay
    at 128 MB so a task's decoded rows fit comfortably in executor memory.
    """
    wanted = -(-input_bytes // target_partition_bytes)
    partitions = min(max(2 * cores, wanted), max(MAX_SHUFFLE_PARTITIONS, 2 * cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session with ``settings``, put back to what it had before at the end."""
    before = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(spark, settings)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
