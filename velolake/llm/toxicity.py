"""Toxicity by the nearest labelled examples, found exactly through a block-max inverted index.

Documents are TF-IDF vectors over the terms that mark toxic examples, and all other words together as one more term.
So a long text with one such term is nearer to clean examples than a text that is full of them.
The index keeps, for each term, its weight in each example and its largest weight in
each block of examples.  A search opens the blocks in the order of the most that any of their
examples could score and stops when no further block can reach the nearest ones found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from velolake.llm.common import read_table, staged

WORDS = re.compile(r"\w+")
VERDICT = StructType([
    StructField("score", DoubleType()),
    StructField("evidence", ArrayType(StructType([StructField("doc_id", LongType()), StructField("similarity", DoubleType())]))),
])


def terms(word: str) -> set[str]:
    """A lower-case word and its beginnings, so that inflected forms share terms."""
    return {word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)}


#: Stands for all words without a term of the index.  Nearly every text has some, which sets its weight.
OTHERS, OTHERS_IDF = "", math.log(2)


class Neighbours:
    """Examples as normalised vectors, with postings by term and the maxima of each block."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, list[str], int]], nearest: int = 15, block: int = 32):
        """``examples``: doc_id, label, the words with terms of each labelled text, and the number of its other words."""
        self.idf, self.nearest, self.block = idf | {OTHERS: OTHERS_IDF}, nearest, block
        self.found: dict[str, tuple[str, ...]] = {}
        vectors = [(doc_id, label, self.vector(words, others)) for doc_id, label, words, others in examples]
        silent = [label for _, label, vector in vectors if not vector]
        #: Share of label 1 among texts without any term; it also steadies votes of distant neighbours.
        self.prior = (sum(silent) + 0.5) / (len(silent) + 5)
        # Texts without any term are all equally near, so as many as can vote stand for the rest, with the share of all.
        plain = [(e[0], self.prior, {OTHERS: 1.0}) for e, v in zip(examples, vectors) if e[3] and not v[2]][:nearest]
        # Examples with the same leading terms stand together, so that few blocks can hold near ones.
        vectors = sorted([v for v in vectors if v[2]] + plain, key=lambda v: (sorted(v[2], key=v[2].get, reverse=True), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], float)
        blocks = -(-len(vectors) // block)
        self.postings = {t: np.zeros(blocks * block) for t in self.idf}
        for i, (_, _, vector) in enumerate(vectors):
            for term, weight in vector.items():
                self.postings[term][i] = weight
        self.maxima = {t: weights.reshape(blocks, block).max(axis=1) for t, weights in self.postings.items()}

    def vector(self, words: list[str], others: int = 0) -> dict[str, float]:
        """Weights of the terms in ``words`` and ``others`` more words; empty without any term."""
        found = Counter()
        for word, n in Counter(words).items():
            known = self.found.get(word)
            if known is None:
                if len(self.found) > 500_000:
                    self.found.clear()
                known = self.found[word] = tuple(t for t in sorted(terms(word)) if t in self.idf)
            for term in known:
                found[term] += n
            others += 0 if known else n
        if found and others:
            found[OTHERS] = others
        weights = {t: math.sqrt(n) * self.idf[t] for t, n in found.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def search(self, vector: dict[str, float]) -> list[tuple[float, int]]:
        """Cosine and place of the nearest examples, nearest first; of equally near ones the earlier in the index."""
        bounds = sum(w * self.maxima[t] for t, w in vector.items())
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == self.nearest and bounds[b] < -best[-1][0] - 1e-12:
                break
            part = slice(b * self.block, (b + 1) * self.block)
            scores = sum(w * self.postings[t][part] for t, w in vector.items())
            best = sorted(best + [(-s, i) for i, s in enumerate(scores.tolist(), part.start) if s > 0])[: self.nearest]
        return [(-s, i) for s, i in best]

    def verdict(self, text: str | None) -> dict:
        near = self.search(v) if (v := self.vector(WORDS.findall((text or "").lower()))) else []
        votes = sum(s * self.labels[i] for s, i in near)
        return {
            "score": float((self.prior + votes) / (1 + sum(s for s, _ in near))),
            "evidence": [{"doc_id": int(self.ids[i]), "similarity": s} for s, i in near],
        }


def learned(docs: DataFrame, labels: DataFrame, max_examples: int = 6_000, strictness: float = 3.3) -> Neighbours:
    """An index of at most ``max_examples`` labelled texts.

    ``labels`` has doc_id and toxic; rows with a null are left out.  The terms are all those whose
    presence tells of toxicity, however rare their language.  Their log-likelihood ratio has to reach ``strictness``
    times the logarithm of the examples: more examples bring more terms, of which some stand out by chance.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # At most max_examples rows of two numbers are broadcast.
    examples = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "examples"
    )

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                found = set().union(*map(terms, set(WORDS.findall(text.lower()))))
                if found:
                    yield pd.DataFrame({"term": sorted(found), "toxic": toxic})

    n, ones = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0)

    toxic, clean, share = F.col("toxic"), F.col("n") - F.col("toxic"), ones / max(n, 1)
    telling = (
        examples.select("text", "toxic").mapInPandas(present, "term string, toxic long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .withColumn("gain", part(toxic, F.col("n") * share) + part(clean, F.col("n") * (1 - share)))
        .where((F.col("gain") >= strictness * math.log(max(n, 1))) & (toxic > F.col("n") * share))
        .orderBy("term").collect()
    )
    idf = {row.term: math.log(1 + n / row.n) for row in telling}

    def matching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [WORDS.findall(t.lower()) for t in batch["text"]]
            words = [[w for w in text if not idf.keys().isdisjoint(terms(w))] for text in texts]
            others = [len(text) - len(found) for text, found in zip(texts, words)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "words": words, "others": others})

    rows = examples.mapInPandas(matching, "doc_id long, toxic int, words array<string>, others long").collect()
    return Neighbours(idf, sorted((r.doc_id, r.toxic, list(r.words), r.others) for r in rows))


def toxicity(model: Neighbours, text: Column) -> Column:
    """Struct of the score (0 to 1) and the labelled documents that voted; null and empty texts get the rate without evidence."""

    @F.pandas_udf(VERDICT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.verdict(text) for text in texts], columns=["score", "evidence"])

    return judge(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_from_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> Neighbours:
    return learned(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents")
    verdict = toxicity(learned_from_labels(spark, docs, data_dir), F.col("text"))
    return docs.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "verdict.score",
        F.when(F.col("verdict.score") >= 0.3, 1).otherwise(0).alias("predicted"), "verdict.evidence",
    )


def without_toxic(docs: DataFrame, model: Neighbours, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, all columns kept."""
    return docs.where(toxicity(model, F.col("text"))["score"] < threshold)
