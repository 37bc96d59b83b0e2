"""Likelihood of documents under a subword unigram model, summed over all segmentations.

The pieces come from an existing vocabulary, their probabilities from how that
vocabulary cuts the training words.  No piece reaches over white space, so the probability of a text is the
product over its words.  Each distinct word of all texts gets its lattice once, and the texts then add up what their words have.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.bpe import read_vocabulary
from velolake.llm.common import read_table, staged

#: The mark that the vocabulary puts before a word.
WORD_START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Words in UTF-8 with A to Z in lower case; bytes know no other letters and no other white space."""
    return (text or "").encode().lower().split()


@functools.lru_cache(maxsize=2)
def processor(vocabulary: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


def word_counts(docs: DataFrame, words_at_once: int = 200_000) -> DataFrame:
    """word (UTF-8) and n, its count over the texts marked as ``training``; words of other texts alone have 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def taken() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return rows

        for batch in batches:
            for text, training in zip(batch["text"], batch["training"].to_pylist()):
                words = words_of(text.as_py())
                if training:
                    found.update(words)
                else:
                    found.update(dict.fromkeys(words, 0))
                if len(found) >= words_at_once:
                    yield taken()
        yield taken()

    return docs.select("text", "training").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often the vocabulary's own segmentation of the ``words`` (word, n) uses each piece."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = processor(vocabulary)
        total = np.zeros(cutter.vocab_size(), np.int64)
        for batch in batches:
            pieces = cutter.encode([w.decode(errors="replace") for w in batch["word"].to_pylist()], num_threads=1)
            times = np.repeat(batch["n"].to_numpy(), [len(p) for p in pieces])
            np.add.at(total, np.fromiter((i for p in pieces for i in p), np.int64, len(times)), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["piece", "n"])

    counts = np.zeros(processor(vocabulary).vocab_size())
    for row in words.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] = row.n
    return counts


class Lattice:
    """Log probability of words over all ways to cut them into pieces."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray, texts: int):
        cutter = processor(vocabulary)
        logs = np.log(counts + 0.5) - math.log(counts.sum() + texts + 0.5 * (len(counts) + 1))
        ids = range(len(counts))
        self.pieces = {cutter.id_to_piece(i): float(logs[i]) for i in ids if not (cutter.is_control(i) or cutter.is_unknown(i) or cutter.is_byte(i))}
        self.bytes = [float(logs[i]) for i in ids if cutter.is_byte(i)]
        #: The scores again, with 0 for the beginnings of pieces that are none themselves.
        self.grown = {piece[:n]: 0.0 for piece in self.pieces for n in range(1, len(piece))} | self.pieces
        #: The end of a text is a token too.
        self.end = math.log(texts + 0.5) - math.log(counts.sum() + texts + 0.5 * (len(counts) + 1))

    def __getitem__(self, word: bytes) -> float:
        """Forward recursion over the lattice: each place sums all ways to reach it, in log space."""
        text, known = WORD_START + word.decode(errors="replace"), self.grown.get
        ways: list[list[float]] = [[] for _ in text] + [[]]
        reached = 0.0
        for start, character in enumerate(text):
            if character not in self.pieces:
                ways[start + 1].append(reached + sum(self.bytes[b] for b in character.encode()))
            for end in range(start + 1, len(text) + 1):
                score = known(text[start:end])
                if score is None:
                    break
                if score:
                    ways[end].append(reached + score)
            here = ways[start + 1]
            best = max(here)
            reached = best if len(here) == 1 else best + math.log(sum([math.exp(w - best) for w in here]))
        return reached


def word_scores(words: DataFrame, lattice: Lattice) -> DataFrame:
    """Add ``log``, the log probability of each distinct word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = pa.array(map(lattice.__getitem__, batch["word"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], logs], ["word", "n", "log"])

    return words.mapInArrow(score, "word binary, n long, log double")


def likelihoods(docs: DataFrame, training: Column, vocabulary: bytes, frequent_words: int = 500_000) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score of every document (doc_id, text), learned where ``training`` holds.

    ``score`` is the log10 probability under the subword lattice, ``base_score`` that of smoothed word counts; both
    take the end of the text as a token.  A null text counts as empty.  Words that make up one in ``frequent_words`` of all tokens or
    more, which can't be more than that many, go to every task with their scores.  All others meet theirs in a join, where none of them is hot.
    """
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    words = staged(word_counts(marked), "word-counts")
    texts = marked.where("training").count()
    known = words.where("n > 0")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + texts
    scale = math.log10(tokens + 0.1 * (distinct + (texts > 0) + 1))
    lattice = Lattice(vocabulary, piece_counts(known, vocabulary), texts)
    words = staged(word_scores(words, lattice), "word-scores")
    often = words.where((F.col("n") > 0) & (F.col("n") * frequent_words >= total) & (F.octet_length("word") <= 64))
    # Per word: its own part of both scores.
    frequent = {bytes(r.word): (math.log10(r.n + 0.1) - scale, r.log) for r in often.collect()}
    end_base, end_score = math.log10(texts + 0.1) - scale, lattice.end
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
        ("log", pa.float64()), ("rare", pa.list_(pa.binary())), ("times", pa.list_(pa.int64())),
    ])

    def score(batches: Iterator[pa.RecordBatch], rows_at_once: int = 500) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                some, rows = batch.slice(at, rows_at_once), []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    found, base, log, seen, rare = Counter(words_of(text)), end_base, end_score, int(texts > 0), []
                    for word, times in found.items():
                        scores = frequent.get(word)
                        if scores:
                            base += times * scores[0]
                            log += times * scores[1]
                            seen += times
                        else:
                            rare.append(word)
                    rows.append((doc_id, sum(found.values()) + 1, seen, base, log, rare, [found[w] for w in rare]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    scored = docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, log double, rare array<binary>, times array<long>"
    )
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "scored-words")
    rare = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("item"))
        .select("row", F.col("item.rare").alias("word"), F.col("item.times").alias("times"))
        .join(words, "word")
        .groupBy("row").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) - scale)).alias("rare_score"),
            F.sum(F.col("times") * F.col("log")).alias("rare_log"),
        )
    )
    zero = F.lit(0)
    return scored.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", zero)).alias("base_score"),
        ((F.col("log") + F.coalesce("rare_log", zero)) / math.log(10)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents; one without doc_id is not among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document, learned from nine tenths of them."""
    vocabulary = read_vocabulary("piece_bpe_32k.model", tokenizer_dir)
    scores = likelihoods(read_table(spark, data_dir, "documents"), ~held_out(F.col("doc_id")), vocabulary)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
