"""Mixing sources to target weights, block by block.

The words of each source are packed into blocks of fixed length.  Each slot of the
mix draws its source; a pseudorandom permutation of the source's block numbers then
says which block fills the slot.  Slots and blocks meet in a join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.common import WORD, let, read_table, staged, with_running_offset


def shuffled(index: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 .. size - 1 chosen by ``key``.

    In each round a number and its mirror image about a random point swap places or
    stay, as a hash of the pair decides, so no two numbers ever meet.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        swap = F.xxhash64(key, turn, F.greatest(x, mirrored)) % 2 == 0
        return F.when(swap, mirrored).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def source_targets(sizes: DataFrame, weights: list[float], most_repeats: int) -> DataFrame:
    """Per source: number, words, and target words.

    The sources in code-point order (null last) take ``weights`` in turn.  A target never
    exceeds ``most_repeats`` times the source; what is cut goes to the others by weight.
    So each target is weight times one common level, or the source's limit where
    that is less.  The level comes from the sources sorted by how soon they reach the limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "source_no")
    full_before = F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(turn, F.col("source_no") % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(most_repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("words") - F.coalesce(full_before, F.lit(0))) / weight_left)
        .withColumn("reached", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
        .withColumn("level", F.min("reached").over(everything)["level"])
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_no", "source_size", "target")
    )


class Mix:
    """The plan of one mix: which pieces of which documents fill which slots.

    ``docs`` needs the columns row (unique), doc_id, source and size in words; the plan reads it
    several times, so it should be a stored table.  ``block_words`` trades the length of
    unbroken text against how closely small sources meet their targets.  The sources are
    few enough to list, as each has a weight.
    """

    def __init__(self, docs: DataFrame, weights: list[float], most_repeats: int = 3, block_words: int = 128,
                 shards: int = 64, seed: int = 0):
        self.block_words, self.shards, self.seed = block_words, shards, seed
        per_block = F.col("source_size") / F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1))
        before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
        self.sources = staged(
            source_targets(docs, weights, most_repeats)
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("slots", F.when(F.col("source_size") > 0, F.round(F.col("target") / per_block)).otherwise(0).cast("long"))
            .withColumn("first_slot", F.coalesce(F.sum("slots").over(before), F.lit(0))),
            "mix-sources",
        )
        named = self.sources.withColumnRenamed("source", "__source")
        self.docs = docs.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    def slots(self) -> DataFrame:
        """One row per slot of the mix: shard, slot (of the whole mix), source_no and block.

        The draws of all slots are one permutation of as many numbers, of which each source owns
        its share.  So the source counts of a shard are multinomial draws without
        replacement: they vary by chance, and over all shards they add up to the targets.
        """
        sources = self.sources.orderBy("source_no").collect()
        total = sum(s.slots for s in sources)
        first, blocks = (F.array(*[F.lit(s[c]) for s in sources]).cast("array<bigint>") for c in ("first_slot", "blocks"))

        def filling(drawn: Column) -> Column:
            source = F.size(F.filter(first, lambda start: start <= drawn)) - 1
            return let(source, lambda s: let(F.get(blocks, s), lambda n: F.struct(
                s.alias("source_no"), shuffled((drawn - F.get(first, s)) % n, n, F.xxhash64(F.lit(self.seed), s)).alias("block")
            )))

        slot = F.col("slot")
        return (
            self.sources.sparkSession.range(total).withColumnRenamed("id", "slot")
            .withColumn("shard", F.floor(slot * self.shards / F.lit(max(total, 1))).cast("int"))
            .withColumn("filling", let(shuffled(slot, F.lit(total), F.lit(self.seed)), filling))
            .select("shard", "slot", "filling.source_no", "filling.block")
        )

    def pieces(self) -> DataFrame:
        """One row per document and block that it reaches into: row, source_no, block, start (word of the document) and words."""
        length = self.block_words
        placed = with_running_offset(self.docs.where("size > 0"), ["source_no"], ["doc_id", "size"], F.col("size"), "offset")
        start = F.greatest(F.col("offset"), F.col("block") * length)
        end = F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * length)
        reached = F.sequence(F.floor(F.col("offset") / length), F.floor((F.col("offset") + F.col("size") - 1) / length))
        return placed.withColumn("block", F.explode(reached)).select(
            "row", "source_no", "block", (start - F.col("offset")).alias("start"), (end - start).alias("words")
        )

    def words_taken(self) -> DataFrame:
        """doc_id, size, source_size, target and taken: the words that the mix takes from each document, repeats counted."""
        times = self.slots().groupBy("source_no", "block").agg(F.count("*").alias("times"))
        taken = (
            self.pieces().join(times, ["source_no", "block"])
            .groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        )
        return self.docs.join(taken, "row", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
        )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_texts(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix as texts: the columns of ``docs``, one row per piece of a document in a slot.

    White space stays with the word before it, so pieces of a document join up to its words
    as written.  A source above its share loses some of its blocks, one below it repeats
    some.  Documents without a word (null and empty texts too) fill no slot.
    n_chars, where there is such a column, is that of the piece.
    """
    stored = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), word_count(F.col("text")).alias("size"), F.struct("*").alias("doc")
    ), "mix-documents")
    mix = Mix(stored.select("row", "size", "doc.doc_id", "doc.source"), weights, **options)
    spans = (
        mix.pieces().join(mix.slots(), ["source_no", "block"])
        .groupBy("row").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    )
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = let(words, lambda all_words: F.transform(
        "spans", lambda span: F.array_join(F.slice(all_words, (span["start"] + 1).cast("int"), span["words"].cast("int")), "")
    ))
    changed = {"text": F.col("piece"), "n_chars": F.length("piece").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return (
        stored.join(spans, "row").select("doc", F.explode(cut).alias("piece"))
        .select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
    )


#: Weights that the sources take in turn.
WEIGHTS = [5, 2, 1]


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix as large as the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    return Mix(staged(docs, "word-counts"), WEIGHTS).words_taken()
