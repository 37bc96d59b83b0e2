"""From raw documents to token ids: toxicity filter, exact and near deduplication, source mix, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velolake.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from velolake.llm.common import read_table, staged
from velolake.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    return toxicity.without_toxic(docs, toxicity.learned_from_labels(spark, docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each text, checked against a new digest index."""
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return exact_dedup.drop_copies(docs, index, "pipeline")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in the proportions of the source weights."""
    return mixing.mixed_texts(docs, mixing.WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every piece."""
    return bpe.encode_documents(docs, bpe.read_vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
