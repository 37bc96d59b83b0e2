"""Shards of near equal size from groups that must stay whole, by Karmarkar-Karp differencing.

A partial partition holds one sum per shard.  Two of them combine with the largest sums
of one on the smallest of the other.  The pair with the largest spread combines first, until
one partition is left.  Tasks do so for a slice of the groups each; the partitions
of all slices, a few sums per slice, then combine in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.common import read_table, staged, with_running_offset


def combined(partitions: np.ndarray) -> np.ndarray:
    """The shard for each sum of each partial partition (one per row, one column per shard)."""
    n, shards = partitions.shape
    order = np.argsort(partitions, axis=1, kind="stable")
    sums = list(np.take_along_axis(partitions, order, axis=1))
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        by_size = both.argsort(kind="stable")
        merges.append((a, b, by_size.astype(np.uint16)))
        sums[a], sums[b] = both[by_size], None
        heapq.heappush(heap, (int(sums[a][0] - sums[a][-1]), a))
    # Backwards from the last partition: where each sum of the two that were combined has ended.
    places = np.empty((n, shards), np.uint16)
    if n:
        places[heap[0][1]] = np.arange(shards)
    for a, b, by_size in reversed(merges):
        joint = np.empty(shards, np.uint16)
        joint[by_size] = places[a]
        places[a], places[b] = joint, joint[::-1]
    result = np.empty_like(places)
    np.put_along_axis(result, order, places, axis=1)
    return result


def balanced(groups: DataFrame, shards: int, slice_groups: int = 100_000, least_slices: int = 64) -> DataFrame:
    """digest and shard (0 .. shards - 1) for groups with columns digest and bytes.

    ``slice_groups`` bounds the groups that one task holds.  A group larger than an even share
    stays whole all the same.
    """
    slices = max(least_slices, -(-groups.count() // slice_groups))

    def within(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "digest"], ascending=False, ignore_index=True)
        single = np.zeros((len(part), shards), np.int64)
        single[:, 0] = part["bytes"]
        return part.assign(part=combined(single)[:, 0].astype("int32"))

    def across(parts: pd.DataFrame) -> pd.DataFrame:
        sums = parts.pivot(index="slice", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0)
        shard = pd.DataFrame(combined(sums.to_numpy(np.int64)).astype("int32"), sums.index)
        return shard.rename_axis(columns="part").stack().rename("shard").reset_index()

    parts = staged(
        groups.select("digest", "bytes", F.pmod(F.xxhash64("digest"), F.lit(slices)).cast("int").alias("slice"))
        .groupBy("slice").applyInPandas(within, "digest binary, bytes long, slice int, part int"),
        "shard-parts",
    )
    sums = parts.groupBy("slice", "part").agg(F.sum("bytes").alias("bytes"))
    places = sums.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(across, "slice int, part int, shard int")
    return parts.join(places, ["slice", "part"]).select("digest", "shard")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put each document into a shard; equal texts share one, and the shards are near equal in bytes.

    Returns doc_id, size (UTF-8 bytes of the text and 16 for the rest), text_crc32, law ("bytes"), shard,
    slot (place within the shard, without gaps) and grown_shard, which is null as one
    more shard moves documents everywhere.  A null text counts as empty.  Repeated rows are
    rows like others and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ), "document-sizes")
    groups = staged(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "text-groups")
    placed = rows.join(balanced(groups, shards), "digest")
    return with_running_offset(placed, ["shard"], ["doc_id", "digest"], F.lit(1).cast("long"), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
