"""Near-duplicate documents by BagMinHash signatures, banding and exact multiset overlap.

A text is the multiset of its runs of five words.  Each run of weight w owns the levels
1 to w, which are cut into stretches (0, 1], (1, 2], (2, 4], (4, 8] and so on.  A stretch has a
Poisson process of its own, whose points fall into the places of the signature in the order of their times;
points above w are discarded.  The earliest point of each place makes the signature, so two texts
agree in a place with the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.common import WORD, read_table, staged

SHINGLE = 5
BANDS, ROWS = 25, 5
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct run of five words; a shorter text is one run.

    ``words`` holds the word hashes of all texts, one after another, and ``ends`` where each text ends.
    """
    starts = np.concatenate(([0], ends[:-1]))
    text = np.repeat(np.arange(len(ends)), ends - starts)
    at = np.arange(len(words))
    first = (at + SHINGLE <= ends[text]) | (at == starts[text])
    at, text = at[first], text[first]
    runs = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        within = at + k < ends[text]
        runs = mixed(runs + STEP) ^ np.where(within, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    places = np.flatnonzero(new)
    return text[places], runs[places], np.diff(places, append=len(runs))


def signatures(text: np.ndarray, runs: np.ndarray, weight: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Time of the earliest point in each place, for each text; infinite where a text has no words."""
    stretches = np.ceil(np.log2(weight)).astype(int) + 1
    item = np.repeat(np.arange(len(runs)), stretches)
    stretch = np.arange(len(item)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    text, weight = text[item], weight[item]
    below = np.where(stretch == 0, 0, 1 << np.maximum(stretch - 1, 0))
    width = np.maximum(below, 1)
    state = mixed(runs[item] + STEP * stretch.astype(np.uint64))
    time = np.zeros(len(item))
    earliest = np.full(texts * places, np.inf)
    while len(text):
        state = state + STEP
        draw = mixed(state)
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width
        draw = mixed(draw)
        level = below + ((draw & np.uint64(0xFFFFFFFF)).astype(np.int64) * width >> 32) + 1
        place = text * places + ((draw >> np.uint64(32)) % np.uint64(places)).astype(np.int64)
        counts = level <= weight
        np.minimum.at(earliest, place[counts], time[counts])
        # A stretch is done once its next point comes too late for every place of its text.
        active = time < earliest.reshape(texts, places).max(axis=1)[text]
        text, weight, below, width, state, time = (x[active] for x in (text, weight, below, width, state, time))
    return earliest.reshape(texts, places)


def band_keys(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One key per band for each text."""
    sketch = signatures(*shingles(words, ends), len(ends), BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), sketch.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys + STEP) ^ sketch[:, :, row]
    return mixed(keys).view(np.int64)


def batched(lists: pa.ListArray, words_at_once: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values and ends of the lists, a bounded number of values at a time (or one longer list)."""
    offsets, values = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().view(np.uint64)
    at = 0
    while at < len(lists):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + words_at_once, side="right")) - 1)
        yield values[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        at = to


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text, and its band keys (none for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, ends in batched(batch["words"]):
                keys = band_keys(words, ends)
                keys = [k if n else [] for k, n in zip(keys, np.diff(ends, prepend=0))]
                rows = batch.slice(at, len(ends))
                at += len(ends)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["digest"], pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return docs.select("doc_id", digest.alias("digest"), word_hashes(F.col("text")).alias("words")).mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>"
    )


def numbered_runs(texts: DataFrame) -> DataFrame:
    """digest and runs: one number for each run of five words, its repeats numbered apart, for texts with digest and text.

    So the overlap of two multisets is that of two sets.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, ends in batched(batch["words"]):
                text, runs, count = shingles(words, ends)
                repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                numbers = mixed(np.repeat(runs, count) + STEP * repeat.astype(np.uint64)).view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(np.bincount(text, count, len(ends))))).astype(np.int32)
                digests = batch["digest"].slice(at, len(ends))
                at += len(ends)
                yield pa.RecordBatch.from_arrays([digests, pa.ListArray.from_arrays(offsets, numbers)], ["digest", "runs"])

    return texts.select("digest", word_hashes(F.col("text")).alias("words")).mapInArrow(number, "digest binary, runs array<long>")


def linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (text, leader) whose word runs overlap by ``least`` or more; ``texts`` has digest and runs."""
    own, leading = (texts.select(F.col("digest").alias(key), F.col("runs").alias(runs)) for key, runs in (("text", "own"), ("leader", "leading")))
    shared = F.size(F.array_intersect("own", "leading"))
    # shared / (all - shared) >= least, with the costly side named once; the margin is for rounding.
    enough = shared * (1 + least) >= (F.size("own") + F.size("leading")) * least - 1e-9
    return pairs.join(own, "text").join(leading, "leader").where(enough).select("text", "leader")


def components(links: DataFrame) -> DataFrame:
    """text and class (its smallest member) for every text that has a link.

    Each pass hands the smallest class on to all neighbours and then follows it to its own class, so
    chains of links shorten by more than half.  Nothing but a count reaches the driver.
    """
    ends = staged(links.select("text", F.col("leader").alias("other")).union(links.select(F.col("leader"), F.col("text"))).distinct(), "link-ends")
    classes = staged(ends.groupBy("text").agg(F.least("text", F.min("other")).alias("class")), "classes")
    while True:
        of_other = classes.select(F.col("text").alias("other"), F.col("class").alias("reached"))
        nearest = ends.join(of_other, "other").groupBy("text").agg(F.min("reached").alias("reached"))
        onward = classes.select(F.col("text").alias("reached"), F.col("class").alias("onward"))
        moved = staged(
            classes.join(nearest, "text").withColumn("reached", F.least("class", "reached")).join(onward, "reached")
            .select("text", F.least("reached", "onward").alias("class"), (F.least("reached", "onward") != F.col("class")).alias("moved")),
            "classes",
        )
        classes = moved.select("text", "class")
        if moved.where("moved").isEmpty():
            return classes


def spanning(links: DataFrame) -> DataFrame:
    """Fewer links that join the same texts: each text with one of its leaders, and that one with the others.

    A text has no more leaders than its buckets offer in all rounds, however large its group is.
    """
    near = links.groupBy("text").agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    own = near.select("text", F.get("leaders", F.lit(0)).alias("leader"))
    # Members of a family often have the same leaders.
    across = near.select("leaders").distinct().select(F.explode("leaders").alias("text"), F.get("leaders", F.lit(0)).alias("leader"))
    return staged(own.union(across.where("text != leader").distinct()), "spanning-links")


def links_between(groups: DataFrame, texts: DataFrame, least: float, step: float = 0.01) -> DataFrame:
    """All links of at least ``least`` between texts of different classes; ``groups`` has text and class.

    Two texts that overlap by ``least`` lack only so many of each other's runs, a ninth for 0.8 and equal sizes.  With the runs of all
    texts in one order, rarest first, they therefore share one among that many, and one more, of each.  A copy too far from its
    original has more runs of its own than that, so members of a large family rarely meet here.  How many runs count depends on
    both sizes: texts are put in classes of sizes that differ by ``step``, and a run stands for the partners' classes for which it counts.
    """
    sized = texts.join(groups, F.col("digest") == F.col("text")).select("text", "class", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    holders = sized.groupBy("run").agg(F.count("*").alias("texts"), (F.min("class") != F.max("class")).alias("between"))
    rarest = Window.partitionBy("text").orderBy("texts", "run")
    first = sized.join(holders, "run").withColumn("rank", F.row_number().over(rarest)).where("between")
    # Of sizes x and y, an overlap of ``least`` means least / (1 + least) * (x + y) common runs, and as many places are left for the first.
    largest = (F.col("size") - F.col("rank") + 1) * (1 + least) / least - F.col("size") + 1e-6

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size + 1e-6) / math.log1p(step)).cast("int")

    first = first.where(largest >= F.col("size") * least).select("text", "class", "size", "rank", "run", largest.alias("largest"))
    first = staged(first, "rarest-runs")
    shared = first.groupBy("run").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("run")
    partners = F.sequence(size_class(F.col("size") * least), size_class(F.least("largest", F.col("size") / least)))
    meeting = first.join(shared, "run").select("text", "class", "size", "largest", "run", size_class(F.col("size")).alias("own"), F.explode(partners).alias("partner"))
    place = ["run", "low", "high"]
    meeting = staged(meeting.withColumns({"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}), "meetings")
    # The largest class of each place stands on one side only, so that its members don't meet each other.
    counts = meeting.groupBy(*place, "class").agg(F.count("*").alias("texts"))
    top = counts.groupBy(*place).agg(F.max(F.struct("texts", "class"))["class"].alias("top"), F.count("*").alias("classes")).where("classes > 1")
    one = meeting.join(top.drop("classes"), place).where("class != top")
    other = meeting.select(
        *place, F.col("text").alias("leader"), F.col("class").alias("other_class"), F.col("size").alias("other_size"),
        F.col("largest").alias("other_largest"), F.col("partner").alias("other_partner"),
    )
    apart = (F.col("class") < F.col("other_class")) | (F.col("other_class") == F.col("top")) & (F.col("class") != F.col("top"))
    fits = (F.col("own") == F.col("other_partner")) & (F.col("size") <= F.col("other_largest")) & (F.col("other_size") <= F.col("largest"))
    return linked(staged(one.join(other, place).where(apart & fits).select("text", "leader").distinct(), "pairs-between"), texts, least)


def near_links(docs: DataFrame, rows: DataFrame, least: float, leaders_at_once: int = 8, rounds: int = 3) -> DataFrame:
    """Links between different texts with an overlap of at least ``least``, enough of them to join each class.

    Texts that share a band key form a bucket.  Its leaders are the texts that meet most others over all buckets,
    as an original among its edited copies does.  Every text is compared with the leaders ranked above it.  What
    matches one leaves with it, and the rest of the bucket takes new leaders, for at most ``rounds`` rounds.
    So a small bucket is compared in full, and one of many copies costs a few comparisons per text.  Two neighbouring
    bands together make finer buckets, where even texts of a large group meet their closest relatives.
    The texts of the buckets that were too large for that are then searched for all links between the classes found.
    """
    finer = F.transform(F.sequence(F.lit(0), F.size("bands") - 1), lambda i: F.xxhash64(F.get("bands", i), F.get("bands", (i + 1) % BANDS)))
    every = F.when(F.size("bands") > 0, F.concat("bands", finer))
    keys = rows.dropDuplicates(["digest"]).select("digest", F.explode(every).alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    members = staged(keys.join(shared, "band"), "buckets")
    large = members.where(F.col("texts") > leaders_at_once).select("digest").distinct()
    meets = members.groupBy("digest").agg(F.sum("texts").alias("meets"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    texts = staged(numbered_runs(texts.join(meets.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])), "bucket-texts")
    members = staged(members.join(meets, "digest").select("band", F.struct("meets", "digest").alias("text")), "members")
    ranked = Window.partitionBy("band").orderBy(F.desc("text"))
    found = None
    for last in [False] * (rounds - 1) + [True]:
        # Spark keeps the first rows of each bucket before the shuffle as well, so a large bucket never moves whole.
        leaders = members.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= leaders_at_once)
        leaders = leaders.groupBy("band").agg(F.collect_list("text").alias("leaders"))
        compared = staged(members.join(leaders, "band"), "compared")
        above = F.filter("leaders", lambda leader: leader > F.col("text"))
        # Texts of a large group meet the same leaders in many of their buckets.
        met = compared.select("text", above["digest"].alias("met"))
        met = met.groupBy(F.col("text.digest").alias("text")).agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"))
        pairs = met.select("text", F.explode("met").alias("leader"))
        links = staged(linked(pairs, texts, least), "links")
        found = links if found is None else found.union(links)
        if last or links.isEmpty():
            break
        # One row per text and bucket, however many of the leaders there it matches.
        matches = links.groupBy(F.col("text").alias("digest")).agg(F.collect_set("leader").alias("matches"))
        rest = compared.where(~F.array_contains("leaders", F.col("text"))).join(matches, F.col("text.digest") == F.col("digest"), "left")
        matched = F.coalesce(F.arrays_overlap("leaders.digest", "matches"), F.lit(False))
        members = staged(rest.where(~matched).select("band", "text"), "members")
    found = spanning(found)
    if large.isEmpty():
        return found
    groups = large.withColumnRenamed("digest", "text").join(components(found), "text", "left")
    groups = staged(groups.select("text", F.coalesce("class", "text").alias("class")), "groups")
    return found.union(staged(links_between(groups, texts, least), "links"))


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, digest of its text, class_id (smallest doc_id of its class), class_size and kept (whether it is that one).

    Documents are in one class if links of at least ``least`` connect them; equal texts always are, null and
    empty ones too.  A text of fewer than five words counts as one run.  Rows that repeat a doc_id and its text share a verdict.
    A class in which no row has a doc_id has a null class_id and keeps all its rows.
    """
    rows = staged(signed(docs), "signatures")
    classes = components(near_links(docs, rows, least)).withColumnRenamed("text", "digest")
    member = rows.select("doc_id", "digest").join(classes, "digest", "left").select("doc_id", "digest", F.coalesce("class", "digest").alias("class"))
    member = staged(member, "class-members")
    first = member.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return member.join(first, "class").select("doc_id", "digest", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, all columns kept.  Rows go by doc_id and text, so those without a doc_id are told apart."""
    dropped = near_copies(docs).where("NOT kept").select(F.col("doc_id").alias("__dropped"), F.col("digest").alias("__digest"))
    same = F.col("doc_id").eqNullSafe(F.col("__dropped")) & (F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("__digest"))
    return docs.join(dropped, same, "left_anti")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_copies(read_table(spark, data_dir, "documents")).drop("digest")
